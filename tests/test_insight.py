"""Laws of the reports built on the rankings. All rows are made up for the test."""

from pyspark.sql import functions as F

from rankflow.plans import insight, quality, rankings
from rankflow.sinks import fresh_store
from rankflow.sources.tables import read_input, read_inputs
from tests.oracle import data_dir, normalise, spark_rows

ALIGNED = "imp_date long, cid_title string, spu string, r1 long, r2 long, r3 long"
GRADES = "imp_date long, prefer_type string, prefer_name string, spu string, grade double, model_ver string"


def _orders(spark, rows):
    return {(r.cid_title, r.spu): (r.median_rank, r.new_rank) for r in insight.consensus_order(spark.createDataFrame(rows, ALIGNED)).collect()}


def test_consensus_follows_rankings_that_agree(spark):
    agree = [(1, "a", f"s{k}", k, k, k) for k in range(1, 8)]
    two = [(1, "b", f"s{k}", k, 8 - k, k) for k in range(1, 8)]
    found = _orders(spark, agree + two)
    assert all(found[title, f"s{k}"] == (k, k) for title in "ab" for k in range(1, 8))


def test_consensus_treats_sales_and_preference_alike(spark):
    rows = [(1, "a", f"s{k % 9}", k + 1, k * 7 % 12, k * 5 % 11) for k in range(12)]  # some families twice
    found = _orders(spark, rows)
    assert found == _orders(spark, [(d, t, s, a, c, b) for d, t, s, a, b, c in rows])
    assert sorted(rank for _, rank in found.values()) == list(range(1, 10))


def test_drift_is_zero_for_the_same_order_and_one_for_the_reverse(spark):
    live = [(1, "video_interest", "show", f"s{k}", k / 10, "v1") for k in range(5)]
    same = [(1, "video_interest", "show", f"s{k}", k / 5, "v2") for k in range(5)] + [(1, "video_interest", "show", "new", None, "v2")]
    reverse = [(1, "video_interest", "show", f"s{k}", -k / 5, "v3") for k in range(4)] + [(1, "ip_interest", None, "s1", 1.0, "v4")]
    table = [spark.createDataFrame(rows, GRADES) for rows in (live, same + reverse)]
    found = {r.model_ver: tuple(r)[4:] for r in insight.model_drift(*table).collect()}
    assert found == {"v2": (5, 1, 0, 0.0), "v3": (4, 0, 1, 1.0)}


def test_repeated_lookup_rows_do_not_change_the_funnel(spark):
    i = read_inputs(spark, data_dir("sf0.001"))
    once = insight.funnel(i.impressions, i.order_lines, i.title_dim, i.goods_dim, i.spu_map)
    twice = insight.funnel(i.impressions, i.order_lines, i.title_dim.union(i.title_dim), i.goods_dim.union(i.goods_dim), i.spu_map.union(i.spu_map))
    assert normalise(spark_rows(once)) == normalise(spark_rows(twice))


def test_placement_reads_the_stored_log_without_retries(spark):
    folder = data_dir("sf0.001")
    i, log = read_inputs(spark, folder), read_input(spark, folder, "keyed_impressions")
    events = quality.store_events(log, fresh_store(spark, "test_events"))
    assert events.agg(F.sum("sends")).first()[0] == log.count() > events.count()
    again = quality.unique_events(log.union(log)).drop("sends")
    ranked = [rankings.placement_rank(e, i.title_dim, i.goods_dim, i.spu_map) for e in (events, again)]
    assert normalise(spark_rows(ranked[0])) == normalise(spark_rows(ranked[1])) != []


def test_history_has_a_row_for_every_day(spark):
    ranks = spark.createDataFrame([(1, "a", "s", 3), (9, "a", "s", 1), (2, None, "s", 1), (2, "a", None, 1)], "imp_date long, cid_title string, spu string, rank_num long")
    liked = ranks.withColumnRenamed("cid_title", "prefer_name").where("imp_date = 1")
    found = insight.rank_history(ranks, ranks.where("imp_date = 9"), liked.union(liked.withColumn("rank_num", F.lit(7).cast("long"))), [1, 2, 3])
    assert sorted(tuple(r) for r in found.collect()) == [("a", "s", 1, 3, None, 3), ("a", "s", 2, None, None, None), ("a", "s", 3, None, None, None)]
