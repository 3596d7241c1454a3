"""Day and hour keys: ``yyyyMMdd`` and ``yyyyMMddHH`` stored as longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSING_HOUR = 23  # the snapshot hour that stands for the whole day


def hour_to_day(hour: Column | str) -> Column:
    """``yyyyMMddHH`` -> ``yyyyMMdd``: the first eight digits, as a long."""
    col = F.col(hour) if isinstance(hour, str) else hour
    return F.floor(col / F.lit(100)).cast("long")


def closing_hour(day: Column | str) -> Column:
    """The closing snapshot hour of a day: ``day * 100 + 23``."""
    col = F.col(day) if isinstance(day, str) else day
    return col * F.lit(100) + F.lit(CLOSING_HOUR)


def day_hour_bounds(first_day: int, last_day: int) -> tuple[int, int]:
    """Inclusive hour-key bounds that cover every hour of the day range.

    A range on the raw hour column prunes hour partitions and pushes into
    the Parquet reader, which an expression on it would not.
    """
    return int(first_day) * 100, int(last_day) * 100 + CLOSING_HOUR
