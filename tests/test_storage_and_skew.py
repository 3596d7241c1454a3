"""Stored daily jobs, streams over multi-file tables, and the spread of rows without a placement."""

from pyspark.sql import functions as F

from rankflow.operators import lookups, merge
from rankflow.plans import batch
from rankflow.plans.jobs import rankings, streams
from rankflow.sinks.day_tables import fresh_store
from rankflow.sources.tables import read_inputs
from tests.oracle import data_dir


def test_lookups_run_no_job_and_give_no_hint(spark):
    i = read_inputs(spark, data_dir("sf0.001"))
    joined = lookups.with_listing_title(i.impressions.withColumn("imp_date", F.lit(1)), i.goods_dim)
    assert "hint" not in joined._jdf.queryExecution().analyzed().toString().lower()


def test_items_sold_but_not_placed_spread_over_partitions(spark):
    sold = spark.range(4000).select(
        F.lit(1).cast("long").alias("imp_date"), F.lit("T").alias("cid_title"), F.col("id").cast("string").alias("spu"), F.col("id").alias("rank_num")
    )
    liked = sold.limit(0).select("imp_date", F.col("cid_title").alias("prefer_name"), "spu", "rank_num", F.lit("x").alias("prefer_type"))
    rows = merge.anchored_merge(merge.full_merge(sold.limit(0), sold), liked.hint("shuffle_merge"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_collection_job_is_stored_and_equals_the_lazy_one(spark):
    folder = data_dir("sf0.001")
    stored, lazy = rankings.rank_collection(spark, folder), rankings.collection_of(read_inputs(spark, folder))
    assert stored.inputFiles()
    assert stored.exceptAll(lazy.select(stored.columns)).count() == 0 and stored.count() == lazy.count()


def test_changed_map_refreshes_every_stored_day(spark):
    inputs, store = read_inputs(spark, data_dir("sf0.001")), fresh_store(spark)
    batch.publish_days(spark, inputs, store, [20251103, 20251104])
    done = batch.late_day_refresh(spark, inputs, store, batch.ChangedInputs(spu_map_changed=True)).collect()
    assert {(r.table_name, r.imp_date) for r in done} == {
        (t, d) for t in ("placement_rank", "sales_rank", "rank_collection") for d in (20251103, 20251104)
    }


def test_sales_stream_reads_a_table_of_several_files(spark, tmp_path):
    inputs = read_inputs(spark, data_dir("sf0.001"))
    for name in ("order_lines", "title_dim", "goods_dim", "spu_map"):
        getattr(inputs, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    streamed, batched = streams.streamed_sales(spark, str(tmp_path)), rankings.sales_rank(spark, data_dir("sf0.001"))
    assert streamed.count() == batched.count() > 0
    assert streamed.exceptAll(batched.select(streamed.columns)).count() == 0
