"""Groups numbered by many tasks get the numbers that one task would give them."""

import pytest
from pyspark.sql import functions as F

from rankflow.operators import ranking
from rankflow.plans import compare, rankings
from rankflow.sources.tables import read_inputs
from tests.oracle import data_dir, normalise, spark_rows


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(ranking, "TASK_ROWS", 10)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rankings_do_not_depend_on_the_split(spark, tiny_tasks, scale):
    i = read_inputs(spark, data_dir(scale))
    made = {}
    for many in (False, True):
        p = rankings.placement_rank(i.impressions, i.title_dim, i.goods_dim, i.spu_map, many_tasks=many)
        s = rankings.sales_rank(i.order_lines, i.title_dim, i.spu_map, many_tasks=many)
        r = rankings.preference_rank(i.preferences, many_tasks=many)
        aligned = compare.rank_alignment(compare.rank_collection(p, s, r), many_tasks=many)
        made[many] = [normalise(spark_rows(df)) for df in (p, s, r, aligned)]
    assert made[True] == made[False]
    assert all(made[True])


def test_one_large_group_is_numbered_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TASK_ROWS", 50_000)
    rows = spark.range(400_000).select(
        F.lit(None).cast("string").alias("title"), (F.col("id") * 7919 % 400_000).alias("score"), F.col("id").alias("spu")
    )
    rows, split = ranking.sized(rows)
    assert split
    ranked = ranking.rank_ascending(rows, ["title"], "score", split=split)
    assert ranked.where(F.col("rank_num") != F.col("score") + 1).count() == 0
    held = rows.repartitionByRange(F.col("title").asc_nulls_first(), "score").groupBy(F.spark_partition_id()).count()
    assert held.count() > 1 and held.agg(F.max("count")).first()[0] < 400_000
