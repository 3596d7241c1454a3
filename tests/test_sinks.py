"""Stored tables: reruns change nothing, other days survive, empty results
clear their day, a stopped backfill resumes, and a late refresh equals a
full recompute."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from rankflow.plans import batch, rankings
from rankflow.sinks import fresh_store, read_day_table, replace_days
from rankflow.sources.tables import Inputs, read_inputs
from tests.oracle import data_dir, normalise, spark_rows

TABLES = ("placement_rank", "sales_rank", "preference_rank", "rank_collection")


def snapshot(spark, store, table):
    return normalise(spark_rows(read_day_table(spark, store, table)))


@pytest.fixture(scope="module")
def inputs(spark):
    return read_inputs(spark, data_dir("sf0.001"))


def test_replace_days_keeps_other_days_and_clears_empty(spark, inputs):
    store = fresh_store(spark, "test_sink")
    month = batch.day_range(20251101, 20251130)
    full = rankings.sales_rank(inputs.order_lines, inputs.title_dim, inputs.spu_map, 20251101, 20251130)
    replace_days(spark, full, store, "sales_rank", month)
    before = snapshot(spark, store, "sales_rank")
    assert before == normalise(spark_rows(full))

    written = replace_days(spark, full.where(F.col("imp_date") == 20251115), store, "sales_rank", [20251115])
    assert written == [20251115]
    assert snapshot(spark, store, "sales_rank") == before

    replace_days(spark, full.limit(0), store, "sales_rank", [20251116])
    after = snapshot(spark, store, "sales_rank")
    assert after == normalise(spark_rows(full.where(F.col("imp_date") != 20251116)))
    days = {r[0] for r in read_day_table(spark, store, "sales_rank").select("imp_date").distinct().collect()}
    assert 20251116 not in days and 20251115 in days


def test_rows_outside_named_days_are_not_written(spark, inputs):
    store = fresh_store(spark, "test_sink")
    full = rankings.sales_rank(inputs.order_lines, inputs.title_dim, inputs.spu_map, 20251101, 20251130)
    replace_days(spark, full, store, "sales_rank", [20251110])
    days = {r[0] for r in read_day_table(spark, store, "sales_rank").select("imp_date").distinct().collect()}
    assert days <= {20251110}


def test_publish_day_rerun_is_identical(spark, inputs):
    store = fresh_store(spark, "test_sink")
    first = normalise(spark_rows(batch.publish_day(spark, inputs, store, 20251115)))
    tables = {t: snapshot(spark, store, t) for t in TABLES}
    second = normalise(spark_rows(batch.publish_day(spark, inputs, store, 20251115)))
    assert first == second
    assert tables == {t: snapshot(spark, store, t) for t in TABLES}


def test_backfill_resumes_after_stop(spark, inputs):
    whole = fresh_store(spark, "test_sink")
    batch.backfill_days(spark, inputs, whole, 20251101, 20251110, days_per_run=3)

    stopped = fresh_store(spark, "test_sink")
    batch.backfill_days(spark, inputs, stopped, 20251101, 20251110, days_per_run=3, stop_after_runs=2)
    assert batch.finished_days(spark, stopped) == set(batch.day_range(20251101, 20251106))
    early = snapshot(spark, stopped, "rank_collection")
    batch.backfill_days(spark, inputs, stopped, 20251101, 20251110, days_per_run=3)
    assert batch.finished_days(spark, stopped) == set(batch.day_range(20251101, 20251110))
    for t in TABLES:
        assert snapshot(spark, stopped, t) == snapshot(spark, whole, t), t
    assert set(early) <= set(snapshot(spark, stopped, "rank_collection"))


def test_backfill_runs_share_the_cluster(spark, inputs, monkeypatch):
    together, store = Barrier(2, timeout=60), fresh_store(spark, "test_sink")
    publish_days = batch.publish_days

    def both_started(*args):
        together.wait()
        publish_days(*args)

    monkeypatch.setattr(batch, "publish_days", both_started)
    # the inputs have no rows of December, so both runs also empty days of the same tables
    batch.backfill_days(spark, inputs, store, 20251129, 20251208, days_per_run=5)
    assert batch.finished_days(spark, store) == set(batch.day_range(20251129, 20251208))
    one_run = fresh_store(spark, "test_sink")
    monkeypatch.undo()
    batch.backfill_days(spark, inputs, one_run, 20251129, 20251208, days_per_run=10)
    for t in TABLES:
        assert snapshot(spark, store, t) == snapshot(spark, one_run, t), t


def test_late_refresh_equals_full_recompute(spark, inputs):
    late_hours = tuple(2025111000 + h for h in range(24))
    early_inputs = Inputs(
        impressions=inputs.impressions.where(~F.col("imp_hour").isin(list(late_hours[12:]))),
        order_lines=inputs.order_lines.where(F.col("imp_date") != 20251120),
        preferences=inputs.preferences,
        title_dim=inputs.title_dim,
        goods_dim=inputs.goods_dim,
        spu_map=inputs.spu_map,
    )
    store = fresh_store(spark, "test_sink")
    batch.backfill_days(spark, early_inputs, store, 20251101, 20251130, days_per_run=31)
    untouched = {t: [r for r in snapshot(spark, store, t) if r[0] not in (20251110, 20251120)] for t in TABLES}
    changes = batch.ChangedInputs(
        impressions_hours=late_hours, order_lines_days=(20251120,), stored_days=tuple(batch.stored_days(spark, store))
    )
    rewritten = sorted(tuple(r) for r in batch.late_day_refresh(spark, inputs, store, changes).collect())
    assert rewritten == sorted(
        [("placement_rank", 20251110), ("sales_rank", 20251120), ("rank_collection", 20251110), ("rank_collection", 20251120)]
    )
    full = fresh_store(spark, "test_sink")
    batch.backfill_days(spark, inputs, full, 20251101, 20251130, days_per_run=31)
    for t in TABLES:
        assert snapshot(spark, store, t) == snapshot(spark, full, t), t
        assert [r for r in snapshot(spark, store, t) if r[0] not in (20251110, 20251120)] == untouched[t]


def test_affected_days_rules():
    changes = batch.ChangedInputs(
        title_dim_hours=(2025111222, 2025111323),
        preferences_days=(20251105,),
        goods_dim_days=(20251101,),
        stored_days=tuple(batch.day_range(20251101, 20251130)),
    )
    plan = batch.affected_days(changes)
    assert plan["placement_rank"] == [20251101, 20251113]
    assert plan["sales_rank"] == [20251113]
    assert plan["preference_rank"] == [20251105]
    assert plan["rank_collection"] == [20251101, 20251105, 20251113]
    mapped = batch.affected_days(batch.ChangedInputs(spu_map_changed=True, stored_days=(20251101, 20251102)))
    assert mapped["placement_rank"] == mapped["sales_rank"] == [20251101, 20251102]
    assert mapped["preference_rank"] == []
