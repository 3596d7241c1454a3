"""Operators over whole documents, against plain versions on small rows with odd cases.

All texts are made up for the tests.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from rankflow.llm import decontaminate, mixing, near_duplicates, repeats, shards
from rankflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, shard string, n_words int"


def _rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Été", "don't"]
    base = [rng.choice(words) for _ in range(160)]
    texts = [" ".join(base)] * 6  # exact copies
    for k in range(8):  # copies with a few words changed
        copy = list(base)
        for _ in range(k // 3):
            copy[rng.randrange(160)] = "changed"
        texts.append("\n".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(90)) + " " + " ".join(base[20:75]) for _ in range(4)]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(12)]
    texts += [None, "", " \t ", "one", "one", "one two"]
    rng.shuffle(texts)
    return [(i * 7, t, rng.choice(["a", "b", None]), "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, min(len(words), 1)))}


def test_near_duplicates_match_all_pairs(docs, no_docs):
    sets = {r[0]: _shingles(r[1], 3) for r in _rows()}
    group = {i: i for i in sets}
    for _ in sets:  # enough passes for any chain
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(docs, 3, 85).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(no_docs, 3, 85).count() == 0


def test_copies_that_resemble_no_centre_are_linked(spark, monkeypatch):
    base = " ".join(f"w{i}" for i in range(600))
    # all share the base, 84 per cent; only the two documents of a pair, with a few more words in common, share 86
    texts = [" ".join([base, *(f"p{i // 2}-{k}" for k in range(8)), *(f"d{i}-{k}" for k in range(48))]) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (near_duplicates.BLOCK, 9_000):  # a bucket in one cell, and in many
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        found = near_duplicates.near_duplicate_groups(docs, 3, 85).collect()
        assert {r.id: r.component_id for r in found} == {i: i - i % 2 for i in range(80)}


def test_repeats_match_a_search_of_all_windows(docs, no_docs):
    first, expected = {}, {}
    words = {r[0]: (r[1] or "").split() for r in _rows()}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    for i, w in words.items():
        gone = {p for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for p in range(k, k + 50)}
        expected[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    found = repeats.remove_repeats(docs).collect()
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert any(r.n_removed for r in found)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_passages_match_a_search_of_all_windows(spark, docs, no_docs):
    long_text = next(r[1] for r in _rows() if r[1] and len(r[1].split()) > 150)
    items = [(1, " ".join(long_text.split()[30:45]).upper()), (2, "ONE"), (3, None), (4, "..."), (None, "one two"), (5, "not there at all")]
    windows = {}
    for item, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        for k in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    expected = {}
    for i, text, *_ in _rows():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        hit = {p for w in windows for k in range(len(words)) if tuple(words[k : k + len(w)]) == w for p in range(k, k + len(w))}
        expected[i] = (len(words), len(hit))
    table = decontaminate.item_windows(spark.createDataFrame(items, "item_id long, text string"))
    found = decontaminate.match_passages(docs, table)
    assert {r.doc_id: (r.n_words, r.hit) for r in found.select("doc_id", "n_words", decontaminate.words_hit().alias("hit")).collect()} == expected
    assert decontaminate.match_passages(no_docs, table).count() == 0
    assert decontaminate.match_passages(docs, table.limit(0)).where(F.size("matches") > 0).count() == 0


def test_proximity_finds_a_passage_with_a_word_added(spark):
    docs = spark.createDataFrame([(1, "zero alpha beta extra gamma delta"), (2, "alpha gamma")], "doc_id long, text string")
    windows = decontaminate.item_windows(spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string"))
    assert decontaminate.near_passages(docs, windows, slack=0).count() == 0
    assert {r.doc_id for r in decontaminate.near_passages(docs, windows, slack=1).collect()} == {1}


def test_shards_are_even_and_keep_every_row(spark, docs, no_docs):
    hot = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the same text").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    rows = shards.shard_by_bytes(hot, 7).select("*", shards.row_size().alias("size")).toPandas()
    by_shard = rows.groupby("shard")
    assert sorted(rows["doc_id"]) == list(range(3000)) and len(by_shard) == 7
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in by_shard)
    assert by_shard["size"].sum().max() - by_shard["size"].sum().min() <= 0.04 * rows["size"].sum() / 7
    short = shards.shard_by_bytes(hot, 7, run_bytes=int(rows["size"].sum() / 7 / 100)).select("*", shards.row_size().alias("size")).toPandas()
    by_shard = short.groupby("shard")
    assert sorted(short["doc_id"]) == list(range(3000)) and all(sorted(g["slot"]) == list(range(len(g))) for _, g in by_shard)
    assert by_shard["size"].sum().max() - by_shard["size"].sum().min() <= 0.04 * rows["size"].sum() / 7

    odd = docs.union(docs)  # every row twice, and a column named like the result's
    assert sorted(r.doc_id for r in shards.shard_by_bytes(odd, 3).collect()) == sorted(2 * [r[0] for r in _rows()])
    assert shards.shard_by_bytes(no_docs, 3).count() == 0


def test_mix_meets_targets_with_whole_copies(spark, docs, no_docs):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 10)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.capped_targets(sizes, [3, 1, 2], 1.5, 2).collect()}
    assert targets == {"a": 200.0, "b": 1445.0, None: 20.0}  # two sources stop at their caps

    many = spark.range(30_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"), F.lit("a").alias("source"))
    total = many.agg(F.sum(mixing.word_count())).first()[0]
    goal = spark.createDataFrame([("a", total, total * 1.3)], "source string, source_size long, target double")
    mixed = mixing.mix_to_targets(many, goal)
    taken, least, most = mixed.agg(F.sum(F.col("copies") * mixing.word_count()), F.min("copies"), F.max("copies")).first()
    assert abs(taken - total * 1.3) <= 9 and (least, most) == (1, 2)
    assert mixed.exceptAll(mixing.mix_to_targets(many.repartition(5), goal)).count() == 0
    assert mixing.mix_to_targets(docs, goal).where("copies > 0 and (source <> 'a' or source is null)").count() == 0
    assert mixing.mix_to_targets(no_docs, goal).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 140)}
