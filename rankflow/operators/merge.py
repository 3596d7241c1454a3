"""Putting rankings side by side and aligning them for comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.aggregates import DAY_TITLE, with_group_size_and_missing
from rankflow.operators.ranking import rank_within, sized


def full_merge(placement: DataFrame, sales: DataFrame) -> DataFrame:
    """Placement and sales ranks on one row where (imp_date, cid_title, spu) all match.

    A full outer join on plain equality: NULL keys match nothing, so rows
    with a NULL title never merge. The placement side's own keys are kept as
    ``a_*`` so that a later join can be anchored to them.
    """
    a = placement.select(
        F.col("imp_date").alias("a_date"),
        F.col("cid_title").alias("a_title"),
        F.col("spu").alias("a_spu"),
        F.col("rank_num").alias("r1_operation"),
    )
    b = sales.select(
        F.col("imp_date").alias("b_date"),
        F.col("cid_title").alias("b_title"),
        F.col("spu").alias("b_spu"),
        F.col("rank_num").alias("r2_product_num"),
    )
    cond = (
        (F.col("a_date") == F.col("b_date"))
        & (F.col("a_title") == F.col("b_title"))
        & (F.col("a_spu") == F.col("b_spu"))
    )
    return a.join(b, cond, "full")


def anchored_merge(merged: DataFrame, preference: DataFrame, keep_type: bool = False) -> DataFrame:
    """Adds the preference rank, matched on the placement side's keys only.

    ``prefer_name`` stands for the title. The sales side's keys take no part,
    so an item sold and recommended but not placed gives two rows, and a
    name under both preference types gives one row per type.

    Items sold but not placed have no key here and match nothing. ``a_spread``
    deals them over all partitions, where NULL keys would meet in one.
    """
    placed = F.col("a_date").isNotNull() & F.col("a_title").isNotNull() & F.col("a_spu").isNotNull()
    other_keys = F.xxhash64("a_title", "a_spu", "b_date", "b_title", "b_spu")
    merged = merged.withColumn("a_spread", F.when(placed, F.lit(0).cast("long")).otherwise(other_keys))
    c = preference.select(
        F.col("imp_date").alias("c_date"),
        F.col("prefer_name").alias("c_title"),
        F.col("spu").alias("c_spu"),
        F.col("rank_num").alias("r3_recommendation"),
        F.col("prefer_type"),
        F.lit(0).cast("long").alias("c_spread"),
    )
    cond = (
        (F.col("a_date") == F.col("c_date"))
        & (F.col("a_title") == F.col("c_title"))
        & (F.col("a_spu") == F.col("c_spu"))
        & (F.col("a_spread") == F.col("c_spread"))
    )
    joined = merged.join(c, cond, "full")
    cols = [
        F.coalesce("a_date", "b_date", "c_date").alias("imp_date"),
        F.coalesce("a_title", "b_title", "c_title").alias("cid_title"),
        F.coalesce("a_spu", "b_spu", "c_spu").alias("spu"),
        "r1_operation",
        "r2_product_num",
        "r3_recommendation",
    ]
    if keep_type:
        cols.append("prefer_type")
    return joined.select(*cols)


def merged_keys(merged: DataFrame) -> DataFrame:
    """The two-way merge with its keys resolved to the first non-NULL side."""
    return merged.select(
        F.coalesce("a_date", "b_date").alias("imp_date"),
        F.coalesce("a_title", "b_title").alias("cid_title"),
        F.coalesce("a_spu", "b_spu").alias("spu"),
        "r1_operation",
        "r2_product_num",
    )


def align(collection: DataFrame, many_tasks: bool = False) -> DataFrame:
    """Re-ranks shown-or-sold collection rows so the three ranks can be compared.

    Per (imp_date, cid_title) with n rows of which m lack a placement rank:

    - ``r1``: 1..n by the placement rank, a missing one filled with n / m;
      ties by spu, then by the three source ranks.
    - ``r2``: the sales rank, a missing one filled with n; not re-ranked.
    - ``r3``: n where the preference rank is missing, else the row's
      position 1..n when all n rows are ordered by preference rank with
      NULLs first, ties by ``r1``.

    The input must already be limited to rows with a title and a placement
    or sales rank.
    """
    collection, split = sized(collection, many_tasks)
    stats = with_group_size_and_missing(collection, DAY_TITLE, "r1_operation", split)
    n = F.col("length")
    filled = stats.withColumn("r1_filled", F.coalesce(F.col("r1_operation").cast("double"), F.try_divide(n, F.col("null_num"))))
    by_placement = ("r1_filled", "spu", "r1_operation", "r2_product_num", "r3_recommendation")
    placed = rank_within(filled, DAY_TITLE, [F.col(c).asc_nulls_first() for c in by_placement], "r1", split)
    by_preference = ("r3_recommendation", "r1")
    ranked = rank_within(placed, DAY_TITLE, [F.col(c).asc_nulls_first() for c in by_preference], "r3", split)
    return ranked.select(
        "imp_date",
        "cid_title",
        "spu",
        "r1",
        F.coalesce("r2_product_num", n).cast("long").alias("r2"),
        F.when(F.col("r3_recommendation").isNull(), n).otherwise(F.col("r3")).cast("long").alias("r3"),
    )
