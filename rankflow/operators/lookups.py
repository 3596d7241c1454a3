"""Dimension lookups: show title, listing title and product family.

All are equi-joins with plain ``=``, so NULL keys never match. How a dimension
is joined is left to Spark, which knows the measured size of the filtered
table at run time: it broadcasts a small one, and splits the skewed partitions
of a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.ranks import spu_or_title


def with_show_title(facts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Adds ``cid_title`` from the day's closing snapshot, matched on (imp_date, cid).

    Each matching snapshot row gives a copy of the fact; facts without a
    match, or with a NULL cid, stay once with a NULL title.
    """
    snap = snapshot.select(
        F.col("imp_date").alias("_snap_day"), F.col("cid").alias("_snap_cid"), F.col("b_title").alias("cid_title")
    )
    cond = (F.col("imp_date") == F.col("_snap_day")) & (F.col("cid") == F.col("_snap_cid"))
    return facts.join(snap, cond, "left").drop("_snap_day", "_snap_cid")


def with_listing_title(facts: DataFrame, goods_dim: DataFrame) -> DataFrame:
    """Adds ``title`` from the same day's listing snapshot, matched on (imp_date, goods_id).

    Snapshot rows without a title are ignored and facts without a titled
    row are dropped; a repeated snapshot row multiplies the fact.
    """
    goods = goods_dim.where(F.col("title").isNotNull()).select(
        F.col("imp_date").alias("_g_day"), F.col("goods_id").alias("_g_id"), "title"
    )
    cond = (F.col("imp_date") == F.col("_g_day")) & (F.col("goods_id") == F.col("_g_id"))
    return facts.join(goods, cond, "inner").drop("_g_day", "_g_id")


def with_spu(facts: DataFrame, spu_map: DataFrame, title_column: str, distinct_map: bool = False) -> DataFrame:
    """Adds ``spu_title`` and ``spu`` by looking the listing title up in the map.

    Every map row with ``product_title`` equal to the title gives a copy; with
    ``distinct_map`` repeated map entries count once. No match leaves one row
    with a NULL ``spu_title``. ``spu`` falls back to the title itself.
    """
    mapping = spu_map.select("spu_title", F.col("product_title").alias("_p_title"))
    if distinct_map:
        mapping = mapping.distinct()
    joined = facts.join(mapping, F.col(title_column) == F.col("_p_title"), "left").drop("_p_title")
    return joined.withColumn("spu", spu_or_title("spu_title", title_column))
