"""Ranking laws on generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankflow import schemas
from rankflow.operators.merge import align
from rankflow.plans import compare, rankings

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

grades = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0]), st.floats(0, 1, allow_nan=False))
pref_rows = st.lists(
    st.tuples(
        st.sampled_from([20251101, 20251102]),
        st.sampled_from(["video_interest", "ip_interest", "other", None]),
        st.sampled_from(["A", "B", None]),
        st.sampled_from(["s1", "s2", "s3", None]),
        grades,
    ),
    max_size=25,
)


@SETTINGS
@given(rows=pref_rows)
def test_preference_ranks_are_one_to_n_and_ignore_row_order(spark, rows):
    data = [(*r, "m") for r in rows]
    df = spark.createDataFrame(data, schemas.PREFERENCES)
    ranked = rankings.preference_rank(df)
    groups = {}
    for r in ranked.collect():
        groups.setdefault((r.imp_date, r.prefer_type, r.prefer_name), []).append(r.rank_num)
    for ranks in groups.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    again = rankings.preference_rank(spark.createDataFrame(list(reversed(data)), schemas.PREFERENCES).repartition(3))
    assert sorted(map(tuple, ranked.collect()), key=_order) == sorted(map(tuple, again.collect()), key=_order)


def _order(row):
    return tuple((x is None, str(x)) for x in row)


collection_rows = st.lists(
    st.tuples(
        st.sampled_from(["s1", "s2", "s3", "s4"]),
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(1, 4)),
    ),
    min_size=1,
    max_size=12,
)


@SETTINGS
@given(rows=collection_rows)
def test_alignment_r1_is_a_permutation(spark, rows):
    rows = [r for r in rows if r[1] is not None or r[2] is not None] or [("s1", 1, None, None)]
    df = spark.createDataFrame(
        [(20251101, "T", *r) for r in rows],
        "imp_date long, cid_title string, spu string, r1_operation long, r2_product_num long, r3_recommendation long",
    )
    out = align(df).collect()
    n = len(rows)
    assert sorted(r.r1 for r in out) == list(range(1, n + 1))
    assert all(1 <= r.r3 <= n and 1 <= r.r2 for r in out)


@SETTINGS
@given(n=st.integers(2, 12), data=st.data())
def test_footrule_laws(spark, n, data):
    perm = data.draw(st.permutations(list(range(1, n + 1))))
    rows = [(20251101, "T", f"s{k}", k + 1, perm[k], n - k) for k in range(n)]
    df = spark.createDataFrame(rows, "imp_date long, cid_title string, spu string, r1 long, r2 long, r3 long")
    (d,) = compare.footrule_distance(df).collect()
    swapped = compare.footrule_distance(df.select("imp_date", "cid_title", "spu", F.col("r2").alias("r1"), F.col("r1").alias("r2"), "r3")).collect()[0]
    assert d.r1_r2 == swapped.r1_r2
    assert d.r1_r3 == 1.0
    same = compare.footrule_distance(df.withColumn("r2", F.col("r1"))).collect()[0]
    assert same.r1_r2 == 0.0


def test_footrule_above_one_and_single_item(spark):
    df = spark.createDataFrame(
        [(1, "T", "a", 1, 3, 1), (1, "T", "b", 2, 3, 1), (1, "T", "c", 3, 1, 1), (2, "U", "a", 1, 1, 1)],
        "imp_date long, cid_title string, spu string, r1 long, r2 long, r3 long",
    )
    got = {r.cid_title: r for r in compare.footrule_distance(df).collect()}
    assert got["T"].r1_r2 == 1.25
    assert got["U"].r1_r2 is None


def test_many_copies_expand_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(rankings, "COPY_CHUNK", 3)
    data = [(20251101, "video_interest", "A", "s1", 0.5, "m")] * 10 + [
        (20251101, "video_interest", "A", "s0", 0.9, "m"),
        (20251101, "video_interest", "A", "s2", None, "m"),
    ]
    ranked = rankings.preference_rank(spark.createDataFrame(data, schemas.PREFERENCES)).collect()
    by_spu = {}
    for r in ranked:
        by_spu.setdefault(r.spu, []).append(r.rank_num)
    assert by_spu["s0"] == [1]
    assert sorted(by_spu["s1"]) == list(range(2, 12))
    assert by_spu["s2"] == [12]
