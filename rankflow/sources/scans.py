"""Day, hour, snapshot and range scans.

Each scan is a filter on a raw key column with literal bounds, so Spark can
prune partitions and push the predicate into the Parquet reader. ``None``
for a bound leaves that end of a range open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.keys import CLOSING_HOUR, day_hour_bounds, hour_to_day


def day_partition(table: DataFrame, day: int) -> DataFrame:
    """Rows of a day-partitioned table that landed on ``day``."""
    return table.where(F.col("imp_date") == F.lit(int(day)))


def date_range(table: DataFrame, first_day: int | None, last_day: int | None) -> DataFrame:
    """Rows of a day-keyed table with ``imp_date`` in an inclusive range."""
    out = table
    if first_day is not None:
        out = out.where(F.col("imp_date") >= F.lit(int(first_day)))
    if last_day is not None:
        out = out.where(F.col("imp_date") <= F.lit(int(last_day)))
    return out


def hour_range(log: DataFrame, first_day: int | None, last_day: int | None) -> DataFrame:
    """Rows of an hourly table whose hour key falls in an inclusive day range.

    Membership is by the hour key only, so late rows of earlier days that
    landed in these hours are included.
    """
    out = log
    if first_day is not None:
        out = out.where(F.col("imp_hour") >= F.lit(day_hour_bounds(first_day, first_day)[0]))
    if last_day is not None:
        out = out.where(F.col("imp_hour") <= F.lit(day_hour_bounds(last_day, last_day)[1]))
    return out


def day_hours(log: DataFrame, day: int) -> DataFrame:
    """All hour partitions of one day of an hourly log."""
    return hour_range(log, day, day)


def closing_snapshot(title_dim: DataFrame, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """The content catalog as of each day's closing hour: (imp_date, cid, b_title).

    A day without a closing-hour snapshot contributes no rows; other hours
    never stand in for it. Repeated snapshot rows are kept.
    """
    return (
        hour_range(title_dim, first_day, last_day)
        .where((F.col("imp_hour") % F.lit(100)) == F.lit(CLOSING_HOUR))
        .select(hour_to_day("imp_hour").alias("imp_date"), "cid", "b_title")
    )
