"""Column expressions built from Spark's own functions.

Everything here returns a ``Column`` and stays inside whole-stage code
generation: no Python runs per row.
"""

from rankflow.functions.keys import (
    closing_hour,
    day_hour_bounds,
    hour_to_day,
)
from rankflow.functions.parsing import (
    content_id,
    one_based_position,
    pay_day,
    pay_time_text,
    valid_pay_time,
)
from rankflow.functions.ranks import (
    footrule_normalizer,
    impute_rank,
    spu_or_title,
)

__all__ = [
    "closing_hour",
    "content_id",
    "day_hour_bounds",
    "footrule_normalizer",
    "hour_to_day",
    "impute_rank",
    "one_based_position",
    "pay_day",
    "pay_time_text",
    "spu_or_title",
    "valid_pay_time",
]
