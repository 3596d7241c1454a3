"""Jobs that compute the rankings, their comparison and every step in between.

Each takes ``(spark, input_dir)``, reads the raw tables and returns a lazy
DataFrame. The four daily jobs store their result first; only days are collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.functions.ranks import footrule_normalizer
from rankflow.operators import aggregates as agg
from rankflow.operators import filters, lookups, merge
from rankflow.operators.ranking import sized
from rankflow.plans import batch, compare, rankings
from rankflow.plans.jobs import DEFAULT_RUN
from rankflow.sinks.day_tables import TableStore, create_day_table, fresh_store, read_day_table
from rankflow.sources.tables import Inputs, read_inputs


def _rankings(i: Inputs, first_day=None, last_day=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        rankings.placement_rank(i.impressions, i.title_dim, i.goods_dim, i.spu_map, first_day, last_day),
        rankings.sales_rank(i.order_lines, i.title_dim, i.spu_map, first_day, last_day),
        rankings.preference_rank(i.preferences, first_day, last_day),
    )


def collection_of(i: Inputs, first_day=None, last_day=None, keep_type: bool = False) -> DataFrame:
    """The rank collection computed from the raw inputs for a day range."""
    p, s, r = _rankings(i, first_day, last_day)
    return compare.rank_collection(p, s, r, first_day, last_day, keep_type=keep_type)


def month_rankings(i: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The placement, sales and preference ranking of the analysis month."""
    return _rankings(i, DEFAULT_RUN.first_day, DEFAULT_RUN.last_day)


def _month_collection(i: Inputs) -> DataFrame:
    return collection_of(i, DEFAULT_RUN.first_day, DEFAULT_RUN.last_day)


# ------------------------------------------------------------ the pipeline


def _store_ranking(spark: SparkSession, i: Inputs, store: TableStore, table: str) -> list[int]:
    """Computes and stores a ranking for every day its input holds; returns the days."""
    source, day = {
        "placement_rank": (i.impressions, F.floor(F.col("imp_hour") / 100)),
        "sales_rank": (i.order_lines, F.col("imp_date")),
        "preference_rank": (i.preferences, F.col("imp_date")),
    }[table]
    days = [int(r[0]) for r in source.select(day.alias("day")).distinct().where("day is not null").collect()]
    batch.store_rankings(spark, i, store, table, days)
    return days


def _stored_ranking(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    store = fresh_store(spark)
    create_day_table(spark, store, table)
    _store_ranking(spark, read_inputs(spark, input_dir), store, table)
    return read_day_table(spark, store, table)


def placement_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stores the daily SPU rank per show title by mean display position, every day, and reads it back."""
    return _stored_ranking(spark, input_dir, "placement_rank")


def sales_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stores the daily SPU rank per show title by units paid that day, every day, and reads it back."""
    return _stored_ranking(spark, input_dir, "sales_rank")


def preference_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stores the daily SPU rank per show or franchise by recommender grade, every day, and reads it back."""
    return _stored_ranking(spark, input_dir, "preference_rank")


def rank_collection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stores the three rankings, then the collection built from them, every day, and reads it back."""
    i, store = read_inputs(spark, input_dir), fresh_store(spark)
    for table in (*batch.RANKINGS, batch.COLLECTION):
        create_day_table(spark, store, table)
    days = {day for table in batch.RANKINGS for day in _store_ranking(spark, i, store, table)}
    batch.store_collection(spark, store, days)
    return read_day_table(spark, store, batch.COLLECTION)


def rank_alignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aligned ranks of every title over the analysis month."""
    i = read_inputs(spark, input_dir)
    return compare.rank_alignment(_month_collection(i), DEFAULT_RUN.first_day, DEFAULT_RUN.last_day, many_tasks=True)


def footrule_distance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily footrule distances of every title over the analysis month."""
    return compare.footrule_distance(rank_alignment(spark, input_dir))


# ----------------------------------------------------------- scoring steps


def weighted_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Placement scores before ranking, every day."""
    i = read_inputs(spark, input_dir)
    return rankings.weighted_positions(i.impressions, i.title_dim, i.goods_dim, i.spu_map)


def units_sold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales totals before ranking, every day."""
    i = read_inputs(spark, input_dir)
    return rankings.units_sold(i.order_lines, i.title_dim, i.spu_map)


def position_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Card impressions with a slot per day, title, SPU and display position."""
    i = read_inputs(spark, input_dir)
    m = rankings.placement_measures(i.impressions, i.title_dim, i.goods_dim, i.spu_map, by_position=True)
    return m.groupBy(*agg.GROUP, "pos").agg(F.sum("slots").alias("num"))


def impression_total(spark: SparkSession, input_dir: str) -> DataFrame:
    """Card impressions with a slot per day, title and SPU; the NULL title included."""
    i = read_inputs(spark, input_dir)
    m = rankings.placement_measures(i.impressions, i.title_dim, i.goods_dim, i.spu_map)
    return m.groupBy(*agg.GROUP).agg(F.sum("slots").alias("tot"))


def position_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of each SPU's impressions shown at each position, per day and title.

    The family total comes from a window over the position counts rather than
    a second pass over the log; it is NULL for the NULL-title group.
    """
    i = read_inputs(spark, input_dir)
    m = rankings.placement_measures(i.impressions, i.title_dim, i.goods_dim, i.spu_map, by_position=True)
    counts = m.groupBy(*agg.GROUP, "pos").agg(F.sum("slots").alias("num"))
    tot = F.when(F.col("cid_title").isNotNull(), F.sum("num").over(Window.partitionBy(*agg.GROUP)))
    return counts.withColumn("tot", tot).withColumn(
        "share", F.try_divide(F.col("num"), F.col("tot")).cast("double")
    )


# -------------------------------------------------------------- lookups


def title_snapshot_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each order line with the show title of its day's closing snapshot."""
    i = read_inputs(spark, input_dir)
    from rankflow.sources.scans import closing_snapshot

    lines = i.order_lines.select("order_id", "imp_date", "cid", "product_title", "product_num")
    out = lookups.with_show_title(lines, closing_snapshot(i.title_dim))
    return out.withColumnRenamed("cid_title", "b_title")


def goods_title_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Card impressions with their listing title; untitled ones dropped."""
    i = read_inputs(spark, input_dir)
    return rankings.titled_cards(i.impressions, i.goods_dim)


def spu_map_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Titled card impressions with their family from the raw map; repeats fan out."""
    i = read_inputs(spark, input_dir)
    return rankings.mapped_cards(i.impressions, i.goods_dim, i.spu_map)


def distinct_spu_map_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each order line with its family from the de-duplicated map."""
    i = read_inputs(spark, input_dir)
    lines = i.order_lines.select("order_id", "imp_date", "product_title", "product_num")
    return lookups.with_spu(lines, i.spu_map, "product_title", distinct_map=True)


# --------------------------------------------------------------- merging


def placement_sales_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Placement and sales ranks merged on day, title and SPU, every day."""
    i = read_inputs(spark, input_dir)
    p, s, _ = _rankings(i)
    return merge.merged_keys(merge.full_merge(p, s))


def collection_with_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """The rank collection with the preference type each row matched."""
    return collection_of(read_inputs(spark, input_dir), keep_type=True)


def collection_day_as_written(spark: SparkSession, input_dir: str) -> DataFrame:
    """One day of the collection built by merging every day, then filtering the merged day.

    Equal to the collection of that day alone; kept to show the two agree.
    The day filter cannot reach the scans through the full joins, so this
    reads all history.
    """
    i = read_inputs(spark, input_dir)
    return filters.coalesced_key(collection_of(i), ["imp_date"], DEFAULT_RUN.day)


def shown_or_sold_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collection rows with a placement or sales rank, every day, NULL titles kept."""
    return filters.any_rank(collection_of(read_inputs(spark, input_dir)))


def group_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shown-or-sold collection rows of the month with their group's size and missing count."""
    i = read_inputs(spark, input_dir)
    rows = compare.shown_or_sold(_month_collection(i), DEFAULT_RUN.first_day, DEFAULT_RUN.last_day)
    rows, split = sized(rows)
    return agg.with_group_size_and_missing(rows, agg.DAY_TITLE, "r1_operation", split)


def null_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per day and title of the month: shown-or-sold items and how many lack a placement rank."""
    i = read_inputs(spark, input_dir)
    rows = compare.shown_or_sold(_month_collection(i), DEFAULT_RUN.first_day, DEFAULT_RUN.last_day)
    return agg.group_size_and_missing(rows, agg.DAY_TITLE, "r1_operation")


def imputed_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group-stat rows with the placement and sales ranks filled in before re-ranking."""
    stats = group_stats(spark, input_dir)
    return stats.withColumn(
        "r1_filled",
        F.coalesce(F.col("r1_operation").cast("double"), F.try_divide(F.col("length"), F.col("null_num"))),
    ).withColumn("r2_filled", F.coalesce(F.col("r2_product_num"), F.col("length")).cast("long"))


def rank_displacement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw footrule per day and title over the month."""
    return agg.rank_displacement(rank_alignment(spark, input_dir))


def title_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days of the month on which the headline title has aligned rankings, ascending.

    A day has aligned rows exactly when it has shown-or-sold rows for the
    title, so the days are read off those rows without running the windows.
    """
    i = read_inputs(spark, input_dir)
    rows = compare.shown_or_sold(
        _month_collection(i), DEFAULT_RUN.first_day, DEFAULT_RUN.last_day, DEFAULT_RUN.title
    )
    return agg.distinct_days(rows)


def distinct_spu_map(spark: SparkSession, input_dir: str) -> DataFrame:
    """The listing-title to family map without repeated entries."""
    return read_inputs(spark, input_dir).spu_map.distinct()


# ------------------------------------------------------ reports and windows


def placement_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """The placement ranking ordered for reading: by day, title, then rank."""
    return placement_rank(spark, input_dir).orderBy(
        F.col("imp_date").asc_nulls_first(), F.col("cid_title").asc_nulls_first(), F.col("rank_num").asc()
    )


def collection_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """The collection ordered by day, title and placement rank, missing ranks first."""
    return rank_collection(spark, input_dir).orderBy(
        F.col("imp_date").asc_nulls_first(), F.col("cid_title").asc_nulls_first(), F.col("r1_operation").asc_nulls_first()
    )


def placement_reranked(spark: SparkSession, input_dir: str) -> DataFrame:
    """The month's placement ranks turned into 1..n per day and title, missing ones imputed first."""
    return rank_alignment(spark, input_dir).select("imp_date", "cid_title", "spu", "r1")


def preference_reranked(spark: SparkSession, input_dir: str) -> DataFrame:
    """The month's preference ranks re-ranked over all n rows; missing ones get n."""
    return rank_alignment(spark, input_dir).select("imp_date", "cid_title", "spu", "r1", "r3")


def footrule_normalizers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per day and title of the month: item count n and the largest footrule floor(n * n / 2)."""
    n = agg.rank_displacement(rank_alignment(spark, input_dir)).select("imp_date", "cid_title", "n")
    return n.withColumn("max_distance", footrule_normalizer("n"))


def whole_spu_map(spark: SparkSession, input_dir: str) -> DataFrame:
    """The undated listing-title to family map, read whole, repeats included."""
    return read_inputs(spark, input_dir).spu_map
