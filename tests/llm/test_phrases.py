"""Phrases against a plain count of all word sequences. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rankflow.llm import jobs, phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, top=2000):
    """Every phrase that counts, by language, from texts of doc_id, lang, text."""
    counts = {}
    for _, lang, text in rows:
        f = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            f.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        found = []
        for p, a in long.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in long.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found.sort()
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(found[:top], 1)]
    return sorted(out)


def _rows():
    rng = random.Random(8)
    words = ["the", "The", "of", "a", "b", "new", "york", "city", "été", "x-1", "\x1codd", "wide gap"]
    weights = [30, 10, 20, 9, 9, 8, 8, 8, 3, 3, 2, 2]
    rows = []
    for i in range(500):
        text = "".join(w + rng.choices([" ", "  ", "\t", ". ", ",", "\n", "!?"], [50, 2, 2, 3, 2, 2, 1])[0] for w in rng.choices(words, weights, k=rng.randrange(40)))
        rows.append((i, ["en", "de", None, ""][i % 17 % 4], text + " new york city" * (i % 3)))
    return rows + [(900, "en", None), (901, "en", ""), (902, "fr", " \t\n.,"), (903, "en", "of the " * 6000)]


@pytest.mark.parametrize("share", [1 / 1000, 1 / 4, 2])
def test_phrases_match_a_plain_count(spark, tmp_path, monkeypatch, share):
    monkeypatch.setattr(phrases, "HOT_SHARE", share)  # all prefixes divided, a few, or none
    monkeypatch.setattr(phrases, "MOST_BITS", 1 << 10 if share == 2 else 1 << 20)
    spark.createDataFrame(_rows(), "doc_id long, lang string, text string").repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_phrases(spark, str(tmp_path))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(_rows())


def test_few_and_no_phrases(spark):
    docs = spark.createDataFrame([(*r, "clash") for r in _rows()], "doc_id long, lang string, text string, prefix string")
    assert sorted(tuple(r) for r in phrases.collocations(docs, top=3).collect()) == expected(_rows(), top=3)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrases_of_four_words(spark):
    docs = spark.createDataFrame([("x y z w",)] * 12 + [("x y q",)] * 30, "text string").withColumn("lang", F.lit("en"))
    found = {r.phrase: (r.a, r.l, r.r) for r in phrases.collocations(docs, longest=4).collect()}
    assert found == {"x y z w": (12, 42, 12), "x y q": (30, 42, 30)}


def test_scores_are_exact_for_large_counts(spark):
    rng = random.Random(1)
    rows = [(a, a + rng.randrange(10**k), a + rng.randrange(10**k)) for k in (2, 8, 14) for a in rng.choices(range(10, 10**k), k=200)]
    made = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", phrases._score(F.col("a"), F.col("l"), F.col("r")).alias("s"))
    assert made.schema["s"].dataType.simpleString() == "bigint"
    assert all(r.s == 10**6 * r.a * r.a // (r.l * r.r) for r in made.collect())
