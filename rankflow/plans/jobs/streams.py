"""Jobs that keep the stored rankings current from streamed inputs.

Each starts a stream over the input folder, processes every file available
(a finite run of the same query a scheduler would keep running) and
returns the stored table it maintains.

All files that wait form one micro-batch. Its days are then ranked once, where
a batch per file would join them to the catalog, and rank them, again for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankflow.schemas import INPUTS
from rankflow.sinks.day_tables import create_day_table, fresh_store, read_day_table
from rankflow.sources.tables import Inputs, read_input, stream_input
from rankflow.streaming.rankings import Dimensions, catalog_stream, footrule_stream, placement_stream, sales_stream


def _dims(spark: SparkSession, input_dir: str) -> Dimensions:
    return Dimensions(
        read_input(spark, input_dir, "title_dim"),
        read_input(spark, input_dir, "goods_dim"),
        read_input(spark, input_dir, "spu_map"),
    )


def streamed_placement(spark: SparkSession, input_dir: str) -> DataFrame:
    """The placement ranking kept current from the streamed impression log."""
    store = fresh_store(spark)
    create_day_table(spark, store, "placement_rank")
    impressions = stream_input(spark, input_dir, "impressions")
    placement_stream(spark, impressions, _dims(spark, input_dir), store, available_now=True).finish()
    return read_day_table(spark, store, "placement_rank")


def streamed_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """The sales ranking kept current from streamed paid order lines."""
    store = fresh_store(spark)
    create_day_table(spark, store, "sales_rank")
    lines = stream_input(spark, input_dir, "order_lines")
    sales_stream(spark, lines, _dims(spark, input_dir), store, available_now=True).finish()
    return read_day_table(spark, store, "sales_rank")


def streamed_footrule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily footrule distances kept current from the three streamed inputs."""
    store = fresh_store(spark)
    create_day_table(spark, store, "footrule_distance")
    stream = footrule_stream(
        spark,
        stream_input(spark, input_dir, "impressions"),
        stream_input(spark, input_dir, "order_lines"),
        stream_input(spark, input_dir, "preferences"),
        _dims(spark, input_dir),
        store,
        available_now=True,
    )
    stream.finish()
    return read_day_table(spark, store, "footrule_distance")


def streamed_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """The rank collection kept right while all six tables, the catalog included, arrive as streams."""
    store = fresh_store(spark)
    create_day_table(spark, store, "rank_collection")
    streams = {name: stream_input(spark, input_dir, name) for name in INPUTS}
    catalog_stream(spark, Inputs(**streams), store, available_now=True).finish()
    return read_day_table(spark, store, "rank_collection")
