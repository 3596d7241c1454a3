"""Jobs of the data-quality checks and reports on the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankflow.plans import quality
from rankflow.plans.jobs import DEFAULT_RUN
from rankflow.sinks.day_tables import fresh_store
from rankflow.sources import validate
from rankflow.sources.tables import read_input


def quarantine_impressions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Splits the impression log into clean and quarantined rows; returns the quarantine."""
    store = fresh_store(spark)
    checked = validate.impression_reasons(read_input(spark, input_dir, "impressions"))
    _, bad = quality.store_checked(spark, checked, store, "impressions")
    return spark.table(bad)


def quarantine_order_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Splits the order lines into clean and quarantined lines; returns the quarantine."""
    store = fresh_store(spark)
    checked = validate.order_line_reasons(read_input(spark, input_dir, "order_lines"))
    _, bad = quality.store_checked(spark, checked, store, "order_lines")
    return spark.table(bad)


def late_arrivals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Card impressions that reached the log on a later (or earlier) day than they happened."""
    return quality.late_arrivals(read_input(spark, input_dir, "impressions"))


def unmapped_listing_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shown listing titles without a family mapping."""
    return quality.unmapped_listing_titles(
        read_input(spark, input_dir, "impressions"),
        read_input(spark, input_dir, "goods_dim"),
        read_input(spark, input_dir, "spu_map"),
    )


def spu_map_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Listing titles the map assigns to several families."""
    return quality.spu_map_conflicts(read_input(spark, input_dir, "spu_map"))


def closing_snapshot_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Completeness of the closing-hour content snapshot per day of the month."""
    return quality.closing_snapshot_gaps(
        spark, read_input(spark, input_dir, "title_dim"), DEFAULT_RUN.first_day, DEFAULT_RUN.last_day
    )


def untitled_content_traffic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Card impressions of the month per day and content id that get no show title."""
    return quality.untitled_content_traffic(
        read_input(spark, input_dir, "impressions"),
        read_input(spark, input_dir, "title_dim"),
        DEFAULT_RUN.first_day,
        DEFAULT_RUN.last_day,
    )
