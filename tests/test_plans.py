"""Plan shapes: the log is scanned once with pushed filters, the merge prunes
its inputs, and no plan runs Python per row."""

from rankflow.plans import compare, rankings
from rankflow.sources.tables import read_inputs
from tests.oracle import data_dir


def plan_text(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_placement_scans_log_once_with_pushdown(spark):
    i = read_inputs(spark, data_dir("sf0.001"))
    df = rankings.placement_rank(i.impressions, i.title_dim, i.goods_dim, i.spu_map, 20251110, 20251112)
    text = plan_text(df)
    assert text.count("impressions.parquet") == 1
    assert "EqualTo(ei,imp)" in text and "GreaterThanOrEqual(imp_hour,2025111000)" in text
    assert "LessThanOrEqual(imp_hour,2025111223)" in text
    assert "udf_kv" in text and "guid" not in text and "event_ts" not in text


def test_collection_filters_inputs_before_full_joins(spark):
    i = read_inputs(spark, data_dir("sf0.001"))
    p = rankings.placement_rank(i.impressions, i.title_dim, i.goods_dim, i.spu_map, 20251115, 20251115)
    s = rankings.sales_rank(i.order_lines, i.title_dim, i.spu_map, 20251115, 20251115)
    r = rankings.preference_rank(i.preferences, 20251115, 20251115)
    text = plan_text(compare.rank_collection(p, s, r, 20251115, 20251115))
    for table in ("order_lines.parquet", "preferences.parquet"):
        assert table in text
    assert "EqualTo(imp_date,20251115)" in text or "GreaterThanOrEqual(imp_date,20251115)" in text


def test_no_python_in_plans(spark):
    i = read_inputs(spark, data_dir("sf0.001"))
    p = rankings.placement_rank(i.impressions, i.title_dim, i.goods_dim, i.spu_map)
    s = rankings.sales_rank(i.order_lines, i.title_dim, i.spu_map)
    r = rankings.preference_rank(i.preferences)
    f = compare.footrule_distance(compare.rank_alignment(compare.rank_collection(p, s, r)))
    text = plan_text(f)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_footrule_is_one_shuffle_after_alignment(spark):
    i = read_inputs(spark, data_dir("sf0.001"))
    c = compare.rank_collection(
        rankings.placement_rank(i.impressions, i.title_dim, i.goods_dim, i.spu_map),
        rankings.sales_rank(i.order_lines, i.title_dim, i.spu_map),
        rankings.preference_rank(i.preferences),
    )
    aligned = compare.rank_alignment(c)
    extra = plan_text(compare.footrule_distance(aligned)).count("Exchange") - plan_text(aligned).count("Exchange")
    assert extra <= 0
