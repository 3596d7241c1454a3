"""Data-quality reports on the raw inputs of the rankings.

Each report groups pre-aggregated facts, so the hot listings and the hit
show's content id reach every shuffle as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.keys import hour_to_day
from rankflow.operators.filters import impression_events, not_null
from rankflow.plans.rankings import card_impressions
from rankflow.sinks.day_tables import TableStore
from rankflow.sources.scans import closing_snapshot


def late_arrivals(impressions: DataFrame) -> DataFrame:
    """Card impressions per (event_day, arrival_day) where the two days differ.

    ``event_day`` is the calendar date of the client time, ``arrival_day`` the
    day of the log hour; clock-skewed rows (event after arrival) count too.
    """
    cards = impression_events(impressions)
    event_day = F.date_format("event_ts", "yyyyMMdd").cast("long")
    return (
        cards.select(event_day.alias("event_day"), hour_to_day("imp_hour").alias("arrival_day"))
        .where(F.col("event_day") != F.col("arrival_day"))
        .groupBy("event_day", "arrival_day")
        .agg(F.count(F.lit(1)).alias("impressions"))
    )


def unmapped_listing_titles(impressions: DataFrame, goods_dim: DataFrame, spu_map: DataFrame) -> DataFrame:
    """Listing titles shown on the goods list that the family map lacks.

    Per title: ``listings`` = distinct listing ids, ``impressions`` = card
    impressions joined to that title (a repeated snapshot row counts twice).
    """
    shown = card_impressions(impressions).groupBy("imp_date", "goods_id").agg(F.count(F.lit(1)).alias("n"))
    goods = not_null(goods_dim, "title").select(F.col("imp_date").alias("_d"), F.col("goods_id").alias("_g"), "title")
    titled = shown.join(goods, (F.col("imp_date") == F.col("_d")) & (F.col("goods_id") == F.col("_g")), "inner")
    mapped = spu_map.select(F.col("product_title").alias("_p")).distinct()
    unmapped = titled.join(mapped, F.col("title") == F.col("_p"), "left_anti")
    per_listing = unmapped.groupBy("title", "goods_id").agg(F.sum("n").alias("n"))
    return per_listing.groupBy("title").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("n").cast("long").alias("impressions")
    )


def spu_map_conflicts(spu_map: DataFrame) -> DataFrame:
    """Listing titles mapped to two or more families, with the families sorted."""
    return (
        spu_map.groupBy("product_title")
        .agg(
            F.sort_array(F.collect_set("spu_title")).alias("spus"),
            F.count(F.lit(1)).alias("entries"),
        )
        .where(F.size("spus") >= 2)
    )


def calendar(spark: SparkSession, first_day: int, last_day: int) -> DataFrame:
    """Every ``yyyyMMdd`` day of an inclusive range, as rows of ``imp_date``."""
    days = F.sequence(
        F.to_date(F.lit(str(first_day)), "yyyyMMdd"), F.to_date(F.lit(str(last_day)), "yyyyMMdd"), F.expr("INTERVAL 1 DAY")
    )
    return spark.range(1).select(F.explode(days).alias("d")).select(
        F.date_format("d", "yyyyMMdd").cast("long").alias("imp_date")
    )


def closing_snapshot_gaps(spark: SparkSession, title_dim: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Per day of a range, how complete the closing-hour content snapshot is.

    ``closing_rows`` (repeats included), distinct ``cids``, ``repeated_cids``
    (in more than one row) and ``null_titles``; zeros for a missing snapshot.
    """
    per_cid = (
        closing_snapshot(title_dim, first_day, last_day)
        .groupBy("imp_date", "cid")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("b_title").isNull()).alias("nulls"))
    )
    per_day = per_cid.groupBy("imp_date").agg(
        F.sum("n").cast("long").alias("closing_rows"),
        F.count(F.lit(1)).alias("cids"),
        F.count_if(F.col("n") > 1).cast("long").alias("repeated_cids"),
        F.sum("nulls").cast("long").alias("null_titles"),
    )
    return (
        calendar(spark, first_day, last_day)
        .join(per_day, "imp_date", "left")
        .select("imp_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("closing_rows", "cids", "repeated_cids", "null_titles")])
    )


def untitled_content_traffic(impressions: DataFrame, title_dim: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Card impressions per day and content id that no closing snapshot titles.

    A NULL content id, or one absent from its day's closing-hour snapshot,
    lands in the NULL-title group of every ranking; this measures that.
    """
    per_cid = card_impressions(impressions, first_day, last_day).groupBy("imp_date", "cid").agg(
        F.count(F.lit(1)).alias("impressions")
    )
    snap = closing_snapshot(title_dim, first_day, last_day).select(F.col("imp_date").alias("_d"), F.col("cid").alias("_c"))
    return per_cid.join(snap, (F.col("imp_date") == F.col("_d")) & (F.col("cid") == F.col("_c")), "left_anti")


def store_checked(spark: SparkSession, checked: DataFrame, store: TableStore, name: str) -> tuple[str, str]:
    """Writes checked rows once, split into a clean and a quarantine table.

    One pass over the input: each row goes to ``<name>/verdict=clean`` or
    ``<name>/verdict=quarantined``. The quarantine table is registered over
    its folder with the reasons; the clean table is a view over the other
    folder with the input's own columns only. Returns their names.
    """
    folder = store.location(name)
    (
        checked.withColumn("verdict", F.when(F.size("reasons") > 0, "quarantined").otherwise("clean"))
        .write.mode("overwrite")
        .partitionBy("verdict")
        .parquet(folder)
    )
    columns = ",\n  ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in checked.schema.fields)
    data_cols = ", ".join(f"`{c}`" for c in checked.columns if c != "reasons")
    clean_name, bad_name = store.name(f"{name}_clean"), store.name(f"{name}_quarantine")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {bad_name} (\n  {columns}\n) USING parquet LOCATION '{folder}/verdict=quarantined'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {store.name(name + '_passed')} (\n  {columns}\n) USING parquet LOCATION '{folder}/verdict=clean'")
    spark.sql(f"CREATE OR REPLACE VIEW {clean_name} AS SELECT {data_cols} FROM {store.name(name + '_passed')}")
    return clean_name, bad_name


# ----------------------------------------------------------- client retries


def unique_events(log: DataFrame) -> DataFrame:
    """One row per event of a keyed log: retries differ in nothing but ``imp_hour``.

    The earliest hour is kept and ``sends`` counts the rows. NULL equals NULL. Events
    that share an id but differ elsewhere stay apart, as do equal ones with
    different ids, which are real repeated views.
    """
    same = [c for c in log.columns if c != "imp_hour"]
    counted = log.groupBy(*same).agg(F.min("imp_hour").alias("imp_hour"), F.count(F.lit(1)).alias("sends"))
    return counted.select(*log.columns, "sends")


def store_events(log: DataFrame, store: TableStore, table: str = "impressions") -> DataFrame:
    """Stores the unique events sorted by hour, as a log the placement ranking can read; returns it."""
    events = unique_events(log)
    path = store.location(f"{table}.parquet")
    # sorted, so that a range of hours reads few row groups
    events.repartitionByRange("imp_hour", "event_id").sortWithinPartitions("imp_hour").write.parquet(path)
    return log.sparkSession.read.schema(events.schema).parquet(path)
