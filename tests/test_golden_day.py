"""The rankings of a hand-built day match results worked out by hand."""

import pytest

from rankflow.plans import compare, rankings
from tests.golden import DAY, golden_inputs


@pytest.fixture(scope="module")
def day(spark):
    i = golden_inputs(spark)
    p = rankings.placement_rank(i.impressions, i.title_dim, i.goods_dim, i.spu_map, DAY, DAY)
    s = rankings.sales_rank(i.order_lines, i.title_dim, i.spu_map, DAY, DAY)
    r = rankings.preference_rank(i.preferences, DAY, DAY)
    c = compare.rank_collection(p, s, r, DAY, DAY)
    a = compare.rank_alignment(c, DAY, DAY)
    f = compare.footrule_distance(a)
    return dict(p=p, s=s, r=r, c=c, a=a, f=f)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_placement(day):
    got = {(r.cid_title, r.spu): (r.new_item_idx, r.rank_num) for r in day["p"].collect()}
    assert got[("Alpha", "poster")] == pytest.approx((4 / 3, 1))
    assert got[("Alpha", "MUG")] == (2.0, 2)
    assert got[("Alpha", "badge")] == (6.0, 3)
    assert got[("Beta", "badge")] == (1.0, 1)
    assert got[(None, "poster")] == (None, 1)
    assert len(got) == 5
    assert {r.imp_date for r in day["p"].collect()} == {DAY}


def test_sales(day):
    assert rows(day["s"], "cid_title", "spu", "tot_product_num", "rank_num") == rows_sorted(
        [("Alpha", "pin", 9, 1), ("Alpha", "MUG", 5, 2), ("Alpha", "scarf", 1, 3), (None, "poster", 4, 1)]
    )


def test_preference(day):
    got = rows(day["r"], "prefer_type", "spu", "rank_num")
    assert got == rows_sorted(
        [("video_interest", "pin", 1), ("video_interest", "MUG", 2), ("video_interest", "kite", 3),
         ("video_interest", "badge", 4), ("ip_interest", "MUG", 1)]
    )


def test_collection_keeps_split_and_duplicate(day):
    got = rows(day["c"], "cid_title", "spu", "r1_operation", "r2_product_num", "r3_recommendation")
    assert got == rows_sorted(
        [
            ("Alpha", "poster", 1, None, None),
            ("Alpha", "MUG", 2, 2, 1),
            ("Alpha", "MUG", 2, 2, 2),
            ("Alpha", "badge", 3, None, 4),
            ("Alpha", "pin", None, 1, None),
            ("Alpha", "pin", None, None, 1),
            ("Alpha", "scarf", None, 3, None),
            ("Alpha", "kite", None, None, 3),
            ("Beta", "badge", 1, None, None),
            (None, "poster", 1, None, None),
            (None, "poster", None, 1, None),
        ]
    )


def test_alignment(day):
    got = rows(day["a"], "cid_title", "spu", "r1", "r2", "r3")
    assert got == rows_sorted(
        [
            ("Alpha", "poster", 1, 6, 6),
            ("Alpha", "MUG", 2, 2, 4),
            ("Alpha", "MUG", 3, 2, 5),
            ("Alpha", "badge", 4, 6, 6),
            ("Alpha", "pin", 5, 1, 6),
            ("Alpha", "scarf", 6, 3, 6),
            ("Beta", "badge", 1, 1, 1),
        ]
    )


def test_footrule(day):
    got = {r.cid_title: (r.r1_r2, r.r2_r3, r.r1_r3) for r in day["f"].collect()}
    assert got["Alpha"] == pytest.approx((15 / 18, 13 / 18, 12 / 18))
    assert got["Beta"] == (None, None, None)


def rows_sorted(rs):
    return sorted(rs, key=lambda t: tuple((x is None, str(x)) for x in t))
