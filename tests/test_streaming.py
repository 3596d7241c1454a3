"""Streaming upkeep ends equal to the batch ranking, across file arrivals and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rankflow import schemas
from rankflow.plans import rankings
from rankflow.plans.jobs import streams
from rankflow.plans.jobs.rankings import collection_of
from rankflow.sinks import fresh_store, read_day_table
from rankflow.sources.tables import Inputs, read_input, stream_input
from rankflow.streaming import footrule_stream, placement_stream
from rankflow.streaming import rankings as streaming
from rankflow.streaming.rankings import Dimensions
from tests.oracle import data_dir, normalise, spark_rows


def split_log(spark, src, folder, name, day_groups, first_file=0):
    """Writes the table as one new file per group of days, in arrival order."""
    df = read_input(spark, src, name)
    key = (F.col("imp_hour") / 100).cast("long") if name == "impressions" else F.col("imp_date")
    for n, (lo, hi) in enumerate(day_groups, start=first_file):
        part = df.where(key.between(lo, hi)).coalesce(1)
        tmp = os.path.join(folder, f"_tmp_{name}_{n}")
        part.write.mode("overwrite").parquet(tmp)
        (f,) = [x for x in os.listdir(tmp) if x.endswith(".parquet")]
        os.rename(os.path.join(tmp, f), os.path.join(folder, f"{name}_{n:02d}.parquet"))


def dims(spark, src):
    return Dimensions(read_input(spark, src, "title_dim"), read_input(spark, src, "goods_dim"), read_input(spark, src, "spu_map"))


def test_placement_stream_survives_restart(spark):
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    groups = [(20251101, 20251110), (20251111, 20251120), (20251121, 20251231)]
    split_log(spark, src, folder, "impressions", groups[:2])
    store = fresh_store(spark, "test_stream")
    placement_stream(spark, stream_input(spark, folder, "impressions", 1), dims(spark, src), store, available_now=True).finish()
    # a later file lands, with late rows of earlier days; the query restarts from its checkpoint
    split_log(spark, src, folder, "impressions", groups[2:], first_file=2)
    placement_stream(spark, stream_input(spark, folder, "impressions", 1), dims(spark, src), store, available_now=True).finish()
    i = read_input(spark, src, "impressions")
    want = rankings.placement_rank(i, *[read_input(spark, src, t) for t in ("title_dim", "goods_dim", "spu_map")])
    assert normalise(spark_rows(read_day_table(spark, store, "placement_rank"))) == normalise(spark_rows(want))


def test_footrule_stream_matches_batch(spark):
    from rankflow.plans import compare

    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("impressions", "order_lines", "preferences"):
        split_log(spark, src, folder, name, [(20251101, 20251115), (20251116, 20251231)])
    store = fresh_store(spark, "test_stream")
    footrule_stream(
        spark,
        stream_input(spark, folder, "impressions", 1),
        stream_input(spark, folder, "order_lines", 1),
        stream_input(spark, folder, "preferences", 1),
        dims(spark, src),
        store,
        available_now=True,
    ).finish()
    t = {n: read_input(spark, src, n) for n in schemas.INPUTS}
    p = rankings.placement_rank(t["impressions"], t["title_dim"], t["goods_dim"], t["spu_map"])
    s = rankings.sales_rank(t["order_lines"], t["title_dim"], t["spu_map"])
    r = rankings.preference_rank(t["preferences"])
    want = compare.footrule_distance(compare.rank_alignment(compare.rank_collection(p, s, r)))
    assert normalise(spark_rows(read_day_table(spark, store, "footrule_distance"))) == normalise(spark_rows(want))


def _land(spark, folder, name, rows, number):
    """Adds a file to an input table in ``folder``."""
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows.coalesce(1).write.mode("overwrite").parquet(tmp)
    (f,) = [x for x in os.listdir(tmp) if x.endswith(".parquet")]
    os.rename(os.path.join(tmp, f), os.path.join(folder, f"{name}_{number:02d}.parquet"))


def test_catalog_rows_correct_stored_days_in_any_order(spark, monkeypatch):
    """Facts land before the catalog that explains them, each step in a restarted stream."""
    monkeypatch.setattr(streaming, "MOST_DELTAS", 1)  # deltas are merged all the time
    src, folder = data_dir("odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = {n: read_input(spark, src, n) for n in schemas.INPUTS}
    half = {n: [df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == k) for k in (0, 1)] for n, df in t.items()}
    steps = [
        {"impressions": 0, "spu_map": 0, "preferences": 0},
        {"order_lines": 0, "goods_dim": 0, "title_dim": 1},
        {"impressions": 1, "preferences": 1, "goods_dim": 1},
        {"order_lines": 1, "title_dim": 0},
        {"spu_map": 1},
    ]
    store = fresh_store(spark, "test_stream")
    for number, step in enumerate(steps):
        for name, part in step.items():
            _land(spark, folder, name, half[name][part], number)
        streams = Inputs(**{n: stream_input(spark, folder, n, 1) for n in schemas.INPUTS})
        streaming.catalog_stream(spark, streams, store, available_now=True).finish()
    want = collection_of(Inputs(**t))
    assert normalise(spark_rows(read_day_table(spark, store, "rank_collection"))) == normalise(spark_rows(want))


def test_files_read_stay_bounded_and_replays_exact(spark):
    store, day, name = fresh_store(spark, "test_stream"), 20251101, streaming.ORDER_DELTAS
    row = spark.createDataFrame([("c", "t", 1, day), (None, None, None, day)], "cid string, product_title string, units long, imp_date long").coalesce(1)
    for batch_id in range(40):
        for _ in range(1 + (batch_id % 10 == 9)):  # now and then a batch is replayed
            streaming._write_deltas(spark, row, store, name, batch_id)
        live = streaming._live_deltas(spark, store, name, day)
        assert len(live) <= streaming.MOST_DELTAS + 2
    total = streaming._read_deltas(spark, store, name, [day]).groupBy("cid").agg(F.sum("units").alias("n")).collect()
    assert {r.cid: r.n for r in total} == {"c": 40, None: None}


@pytest.mark.parametrize(
    "job, checkpoint",
    [
        (streams.streamed_catalog, "catalog"),
        (streams.streamed_footrule, "footrule"),
        (streams.streamed_placement, "placement"),
        (streams.streamed_sales, "sales"),
    ],
)
def test_waiting_files_are_ranked_together(spark, monkeypatch, job, checkpoint):
    """However many files wait, each day is ranked once, with the rows one file would give."""
    src, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("impressions", "order_lines", "preferences"):
        split_log(spark, src, folder, name, [(20251101, 20251108), (20251109, 20251116), (20251117, 20251124), (20251125, 20251231)])
    for name in ("title_dim", "goods_dim", "spu_map"):
        os.symlink(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    store = fresh_store(spark, "test_stream")
    monkeypatch.setattr(streams, "fresh_store", lambda spark: store)
    rows = normalise(spark_rows(job(spark, folder)))
    commits = os.listdir(f"{store.root.removeprefix('file:')}/_checkpoints/{checkpoint}/commits")
    assert [c for c in commits if c.isdigit()] == ["0"]
    monkeypatch.undo()
    assert rows == normalise(spark_rows(job(spark, src)))
