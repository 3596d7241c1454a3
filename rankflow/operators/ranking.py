"""Dense 1..n numbering of items within groups (``row_number``).

Every ordering ends in explicit tie-breakers, so a ranking never depends on
row order or partition count.

A window gives a whole group to one task. With ``split`` the rows are sorted by
group and order across the cluster instead: each task numbers its own range, and
what earlier ranges hold of the same group is added. ``sized`` tells which of the
two some rows need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.sinks.scratch import stored

#: Rows that one task may number by itself.
TASK_ROWS = 1_000_000


def sized(df: DataFrame, many_tasks: bool = True) -> tuple[DataFrame, bool]:
    """The rows, written to the shared folder, and whether they are too many for one task.

    Without ``many_tasks`` nothing runs: the rows come back as they are, to be
    numbered by a window.
    """
    if not many_tasks:
        return df, False
    df = stored(df)
    return df, df.count() > TASK_ROWS


def sum_before(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], value: Column, name: str, split: bool = False
) -> DataFrame:
    """Adds ``name`` = the sum of ``value`` over the rows that precede this one in its group; 0 for the first."""
    if split:
        return _sum_before_in_ranges(df, by, order, value, name)
    earlier = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(value).over(earlier), F.lit(0)).cast("long"))


def _sum_before_in_ranges(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: Column, name: str) -> DataFrame:
    columns = df.columns
    groups = [F.col(c).asc_nulls_first() for c in by]
    # written, so that the ranges cannot change between the two readings below
    ranged = stored(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy("_range", *by).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("_range").alias("_start_range"),
        *(F.col(c).alias(f"_start_{k}") for k, c in enumerate(by)),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"),
    )
    same = F.col("_range") == F.col("_start_range")
    for k, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_start_{k}"))
    within = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return local.join(starts, same).select(*columns, (F.col("_start") + F.col("_local")).cast("long").alias(name))


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    name: str = "rank_num",
    split: bool = False,
) -> DataFrame:
    """Adds ``name`` = 1..n within each group of ``by`` in the given order, as a long."""
    return sum_before(df, by, order, F.lit(1), name, split).withColumn(name, F.col(name) + 1)


def rank_ascending(df: DataFrame, by: Sequence[str], score: str, tie_break: str = "spu", split: bool = False) -> DataFrame:
    """Lowest score first; NULL scores first; ties by ``tie_break``."""
    return rank_within(df, by, [F.col(score).asc_nulls_first(), F.col(tie_break).asc_nulls_first()], split=split)


def rank_descending(df: DataFrame, by: Sequence[str], score: str, tie_break: str = "spu", split: bool = False) -> DataFrame:
    """Highest score first; NULL scores last; ties by ``tie_break``."""
    return rank_within(df, by, [F.col(score).desc_nulls_last(), F.col(tie_break).asc_nulls_first()], split=split)
