"""Jobs of the stored daily batch.

Each writes into a new store (a catalog database over a new folder under
the shared ``spark.checkpoint.dir``) and returns what it stored, read back
by table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.plans import batch
from rankflow.plans.jobs import DEFAULT_RUN
from rankflow.plans.rankings import sales_rank
from rankflow.sinks.day_tables import fresh_store, read_day_table, replace_days
from rankflow.plans.jobs.rankings import collection_of
from rankflow.sources.scans import date_range
from rankflow.sources.tables import read_inputs
from rankflow.sources.views import aligned_title


def publish_sample_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """The daily batch for the sample day; returns that day of the stored collection."""
    store = fresh_store(spark)
    return batch.publish_day(spark, read_inputs(spark, input_dir), store, DEFAULT_RUN.day)


def backfill_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """The daily batch for every day of the month; returns the stored collection."""
    store = fresh_store(spark)
    return batch.backfill_days(
        spark, read_inputs(spark, input_dir), store, DEFAULT_RUN.first_day, DEFAULT_RUN.last_day
    )


def refresh_late_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """After a backfill, rewrites the partitions that late impressions and orders affect.

    The late input: impression hours of 20251110 and order lines of 20251120.
    Returns the rewritten (table_name, imp_date) partitions.
    """
    inputs = read_inputs(spark, input_dir)
    store = fresh_store(spark)
    batch.backfill_days(spark, inputs, store, DEFAULT_RUN.first_day, DEFAULT_RUN.last_day)
    changes = batch.ChangedInputs(
        impressions_hours=tuple(2025111000 + h for h in range(24)),
        order_lines_days=(20251120,),
        stored_days=tuple(batch.stored_days(spark, store)),
    )
    return batch.late_day_refresh(spark, inputs, store, changes)


def headline_title_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily footrule distances of the headline title, from a stored month."""
    store = fresh_store(spark)
    batch.backfill_days(
        spark, read_inputs(spark, input_dir), store, DEFAULT_RUN.first_day, DEFAULT_RUN.last_day, days_per_run=31
    )
    return batch.title_footrule_report(spark, store, DEFAULT_RUN.first_day, DEFAULT_RUN.last_day, DEFAULT_RUN.title)


def headline_title_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """The headline title's alignment over the month, queried through a named view."""
    store = fresh_store(spark)
    batch.backfill_days(
        spark, read_inputs(spark, input_dir), store, DEFAULT_RUN.first_day, DEFAULT_RUN.last_day, days_per_run=31
    )
    collection = read_day_table(spark, store, batch.COLLECTION)
    return aligned_title(
        spark, collection, f"{store.database}_collection", DEFAULT_RUN.first_day, DEFAULT_RUN.last_day, DEFAULT_RUN.title
    )


def collection_range_of_title(spark: SparkSession, input_dir: str) -> DataFrame:
    """The collection of the headline title over 20251110 to 20251120."""
    first, last = 20251110, 20251120
    rows = date_range(collection_of(read_inputs(spark, input_dir), first, last), first, last)
    return rows.where(F.col("cid_title") == F.lit(DEFAULT_RUN.title))


def overwrite_one_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stores the month's sales ranking, rewrites the sample day, empties the next day.

    Returns the whole table read back.
    """
    inputs = read_inputs(spark, input_dir)
    store = fresh_store(spark)
    first, last, day = DEFAULT_RUN.first_day, DEFAULT_RUN.last_day, DEFAULT_RUN.day
    month = batch.day_range(first, last)
    replace_days(spark, sales_rank(inputs.order_lines, inputs.title_dim, inputs.spu_map, first, last), store, "sales_rank", month)
    replace_days(spark, sales_rank(inputs.order_lines, inputs.title_dim, inputs.spu_map, day, day), store, "sales_rank", [day])
    next_day = batch.day_range(day, last)[1]
    empty = sales_rank(inputs.order_lines, inputs.title_dim, inputs.spu_map, day, day).limit(0)
    replace_days(spark, empty, store, "sales_rank", [next_day])
    return read_day_table(spark, store, "sales_rank")


