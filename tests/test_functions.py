"""Lenient parsing and the small expressions behave on odd input."""

import pytest
from pyspark.sql import functions as F

from rankflow.functions import content_id, footrule_normalizer, hour_to_day, one_based_position, pay_day, pay_time_text
from rankflow.functions.parsing import CID_PATH, PLAIN_CONTEXT, is_json


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "text, pos",
    [
        ("7", 8), (" 7", 8), ("7 ", 8), ("3.7", 4), ("3.0", 4), ("-1", 0), ("+3", 4), ("3.", 4),
        ("", None), ("n/a", None), ("１２", None), ("99999999999", None), (".5", None), (None, None),
        ("2147483646", 2147483647), ("2147483647", 2147483648), ("2147483648", None),
    ],
)
def test_one_based_position(spark, text, pos):
    assert one_col(spark, [text], one_based_position) == [pos]


@pytest.mark.parametrize(
    "text, cid",
    [
        ('{"cur_pg":{"cid":"c1"}}', "c1"),
        ('{"sid": "x", "cur_pg": {"pgid": "p", "cid": "c2"}}', "c2"),
        ('{"cur_pg":{"cid":10207}}', "10207"),
        ('{"cur_pg":{"cid":null}}', None),
        ('{"cur_pg":{"cid":"c3"', None),  # truncated
        ('{bad', None),
        ("{'cur_pg':{'cid':'c5'}}", None),
        ('{"cur_pg":{"cid":"c5"}} junk', None),
        ('{"cur_pg":{"cid":"c5"}}]', None),
        ('{"cur_pg":{"cid":"c5"}},{}', None),
        ('{"cur_pg":{"cid":"c5"},"n":NaN}', None),
        ('{"cur_pg":{"cid":"c6"},"n":1,"n":2}', "c6"),  # repeated names are valid
        (None, None),
        ('{"ref_pg":{"cid":"c4"}}', None),
        ('{"cur_pg":{"cid":"a\\u00e9b"}}', "aéb"),
    ],
)
def test_content_id(spark, text, cid):
    assert one_col(spark, [text], content_id) == [cid]


def test_plain_contexts_give_what_the_json_readers_give(spark):
    # made up for the test: plain contexts, and near misses of them
    plain = [
        '{"cur_pg":{"cid":"a1"}}',
        ' { "s" : "x" , "cur_pg" : { "p" : "" , "cid" : "a b" , "cid" : "c" } , "cur_pg" : "d" } ',
        '{' + '"k":"v",' * 20_000 + '"cur_pg":{"cid":"deep"}}',
    ]
    other = [
        '{"cur_pg":{"cid":"a"}} x',
        '{"cur_pg":{"cid":"a"}}{"cur_pg":{"cid":"b"}}',
        '{"cur_pg":{"cid":"a"},}',
        '{"cur_pg":{"cid":"a"}',
        '{"cur_pg":{"cid":""}}',
        '{"cur_pg":{"cid":"\\u0041"}}',
        '{"cur_pg":"x","cur_pg":{"cid":"second"}}',
        '{"cur_pg":{"cid":5,"cid":"a"}}',
        '{"x":{"cur_pg":{"cid":"a"}}}',
        "{'cur_pg':{'cid':'a'}}",
    ]
    matched = one_col(spark, plain + other, lambda c: c.rlike(PLAIN_CONTEXT))
    assert matched == [True] * len(plain) + [False] * len(other)
    read = one_col(spark, plain + other, lambda c: F.when(is_json(c), F.get_json_object(c, CID_PATH)))
    assert one_col(spark, plain + other, content_id) == read


@pytest.mark.parametrize(
    "text, day",
    [
        ("2025-11-18 10:00:00", 20251118),
        ("2025-11-31 10:00:00", None),
        ("2025/11/18 10:00:00", None),
        ("2025-11-18T10:00:00", None),
        ("2025-11-18 10:00:00.123", None),
        ("2025-11-18", None),
        (" 2025-11-18 10:00:00", None),
        ("2025-11-18 10:00:00 ", None),
        ("", None),
        ("bad", None),
        (None, None),
        ("2024-02-29 23:59:59", 20240229),
    ],
)
def test_pay_day_and_time(spark, text, day):
    assert one_col(spark, [text], pay_day) == [day]
    assert one_col(spark, [text], pay_time_text) == [text if day is not None else None]


def test_pay_day_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 does not exist on this day in that zone
        assert one_col(spark, ["2025-03-09 02:30:00"], pay_day) == [20250309]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hour_to_day(spark):
    assert one_col(spark, [2025111823, 2025120300, None], hour_to_day, "long") == [20251118, 20251203, None]


@pytest.mark.parametrize("n, norm", [(1, 0), (2, 2), (3, 4), (4, 8), (5, 12)])
def test_footrule_normalizer(spark, n, norm):
    assert one_col(spark, [n], footrule_normalizer, "long") == [norm]
