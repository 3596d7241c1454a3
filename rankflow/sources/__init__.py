"""Reading the raw inputs and scanning days, hours and snapshots of them."""

from rankflow.sources.scans import (
    hour_range,
    closing_snapshot,
    date_range,
    day_hours,
    day_partition,
)
from rankflow.sources.tables import Inputs, read_input, read_inputs

__all__ = [
    "Inputs",
    "closing_snapshot",
    "date_range",
    "day_hours",
    "day_partition",
    "hour_range",
    "read_input",
    "read_inputs",
]
