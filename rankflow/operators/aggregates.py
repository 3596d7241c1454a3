"""Grouped measures of the ranking jobs.

Each is one ``groupBy().agg()`` of built-in aggregates, so Spark combines
partial results on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("imp_date", "cid_title", "spu")
DAY_TITLE = ("imp_date", "cid_title")


def weighted_position(pos_sum: str = "pos_sum", slots: str = "slots", title: str = "cid_title"):
    """Mean display position: total position over counted slots, one division.

    NULL when the title is NULL, when no slot parsed, or when none was counted.
    """
    score = F.try_divide(F.sum(pos_sum), F.sum(slots))
    return F.when(F.col(title).isNotNull(), score)


def group_size_and_missing(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Per group: ``length`` = rows, ``null_num`` = rows with a NULL column."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("length"),
        F.count_if(F.col(column).isNull()).cast("long").alias("null_num"),
    )


def with_group_size_and_missing(df: DataFrame, by: Sequence[str], column: str, split: bool = False) -> DataFrame:
    """Every row with its group's ``length`` and ``null_num``.

    A window finds them in one pass, with each group in one task. With ``split``
    they are an aggregate joined back (NULL keys match), which gathers no group
    but reads the rows twice.
    """
    if not split:
        w = Window.partitionBy(*by)
        missing = F.count_if(F.col(column).isNull()).over(w).cast("long")
        return df.withColumn("length", F.count(F.lit(1)).over(w)).withColumn("null_num", missing)
    stats = group_size_and_missing(df, by, column)
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by))
    stats = stats.withColumnsRenamed({c: f"_of_{c}" for c in by})
    return df.join(stats, same).select(*df.columns, "length", "null_num")


def distinct_days(df: DataFrame, day: str = "imp_date") -> DataFrame:
    """The days present, ascending."""
    return df.select(day).distinct().orderBy(day)


def rank_displacement(aligned: DataFrame, by: Sequence[str] = DAY_TITLE) -> DataFrame:
    """Raw Spearman footrule per group: total |difference| for each pair of ranks."""
    return aligned.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs(F.col("r1") - F.col("r2"))).alias("d12"),
        F.sum(F.abs(F.col("r2") - F.col("r3"))).alias("d23"),
        F.sum(F.abs(F.col("r1") - F.col("r3"))).alias("d13"),
    )
