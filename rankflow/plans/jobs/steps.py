"""Jobs for the single steps of the rankings: scans, filters and parsing.

Each takes ``(spark, input_dir)`` and returns a lazy DataFrame over the raw
tables, so every step can be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.keys import hour_to_day
from rankflow.functions.parsing import content_id, one_based_position, pay_day, pay_time_text
from rankflow.functions.ranks import spu_or_title
from rankflow.operators import filters
from rankflow.plans.jobs import DEFAULT_RUN
from rankflow.sources import scans
from rankflow.sources.tables import read_input

# ------------------------------------------------------------------ scans


def order_lines_of_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """The paid order lines that landed on the sample day."""
    return scans.day_partition(read_input(spark, input_dir, "order_lines"), DEFAULT_RUN.day)


def impressions_of_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """All hour partitions of the sample day of the impression log."""
    return scans.day_hours(read_input(spark, input_dir, "impressions"), DEFAULT_RUN.day)


def closing_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """The content catalog at each closing hour of the month."""
    title_dim = read_input(spark, input_dir, "title_dim")
    return scans.closing_snapshot(title_dim, DEFAULT_RUN.first_day, DEFAULT_RUN.last_day)


# ---------------------------------------------------------------- filters


def card_impression_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw log rows that are product-card impressions on the goods list."""
    return filters.impression_events(read_input(spark, input_dir, "impressions"))


def paid_same_day_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw order lines flagged paid today whose pay time is dated the day they landed."""
    return filters.paid_same_day(read_input(spark, input_dir, "order_lines"))


def ranked_preference_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw preference rows of the two types the rankings use."""
    return filters.ranked_preferences(read_input(spark, input_dir, "preferences"))


def titled_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Listing snapshot rows that have a title."""
    return filters.not_null(read_input(spark, input_dir, "goods_dim"), "title")


# ---------------------------------------------------------------- parsing


def content_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """The content id of every log row, from its JSON context."""
    log = read_input(spark, input_dir, "impressions")
    return log.select("imp_hour", "udf_kv", content_id("udf_kv").alias("cid"))


def log_rows_per_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Log rows per day key cut from the hour key, late partitions included."""
    log = read_input(spark, input_dir, "impressions")
    return log.groupBy(hour_to_day("imp_hour").alias("imp_date")).agg(F.count(F.lit(1)).alias("rows"))


def slot_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct slot text with the display position it parses to."""
    log = read_input(spark, input_dir, "impressions")
    return log.select("item_idx").distinct().select("item_idx", one_based_position("item_idx").alias("pos"))


def pay_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct pay-time text with its strictly parsed value."""
    lines = read_input(spark, input_dir, "order_lines")
    return lines.select("order_pay_time").distinct().select(
        "order_pay_time", pay_time_text("order_pay_time").alias("pay_time")
    )


def pay_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct pay-time text with the yyyyMMdd day it is dated."""
    lines = read_input(spark, input_dir, "order_lines")
    return lines.select("order_pay_time").distinct().select(
        "order_pay_time", pay_day("order_pay_time").alias("pay_day")
    )


def listing_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each listing title with each family the map gives it, else the title itself."""
    titles = (
        filters.not_null(read_input(spark, input_dir, "goods_dim"), "title").select("title").distinct()
    )
    mapping = read_input(spark, input_dir, "spu_map").select(
        "spu_title", F.col("product_title").alias("_p_title")
    ).distinct()
    joined = titles.join(mapping, F.col("title") == F.col("_p_title"), "left").drop("_p_title")
    return joined.select("title", "spu_title", spu_or_title("spu_title", "title").alias("spu"))
