"""Vectors, learned models and page texts. All texts and credentials are made up for the tests."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankflow.llm import html_text, secrets, toxicity, vectors, word_classes


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.06).tolist(), i % 2) for i in range(240)]
    rows += [(240 + i, rows[0][1], 0) for i in range(5)]  # equal vectors
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [1.0, None], 1), (903, [float("nan")] * 16, 1), (904, rows[0][1], None)]
    links = {i: {i} for i, *_ in rows + odd}
    for i, v, a in rows:
        for j, w, b in rows:
            if a == b and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i].add(j)
    group = {i: i for i in links}
    for _ in range(10):
        group = {i: min(group[j] for j in links[i]) for i in links}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table, recall=0.999999).collect()}
    assert found == {i: (len(links[i]) - 1, group[i]) for i in links}
    assert sum(n for n, _ in found.values()) > 100
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_class_model_beats_single_words_on_held_out_text(spark):
    rng = random.Random(5)
    tongues = [[f"{t}{i}" for i in range(150)] for t in ("ka", "lo")]
    texts = [" ".join(rng.choices(rng.choice(tongues), k=60)) for _ in range(300)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, None), (None, "")], "doc_id long, text string")
    model = word_classes.fit_classes(rows.where("doc_id < 250 or doc_id is null"), classes=4)
    scores = word_classes.score_texts(model, rows).where("id >= 250").collect()
    assert len(scores) == 50
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores) + 50 * 10  # near 0.3 for each of 60 words
    assert word_classes.score_texts(model, rows).where("id is null and n_tokens = 1").count() == 2
    assert word_classes.score_texts(word_classes.fit_classes(rows.limit(0)), rows).where("n_known > 0").count() == 0


def test_common_words_leave_the_class_of_their_ending(spark, monkeypatch):
    monkeypatch.setattr(word_classes, "OWN_SHARE", 1 / 50)  # only ud, im, ex, ov, kab, lob and the end are exchanged alone
    rng = random.Random(8)
    texts = []
    for i in range(300):
        tongue, particles = (("ka", "ud im"), ("lo", "ex ov"))[i % 2]
        texts.append(" ".join(f"{particles} {tongue}{rng.choice(['b', rng.randrange(100, 160)])}" for _ in range(30)))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = word_classes.fit_classes(rows, classes=8)
    assert model.units.alone == 7
    ka, lo = ({int(c) for c in model.classes[model.units.of([f"{t}{n}".encode() for n in range(100, 160)])]} for t in ("ka", "lo"))
    assert not ka & lo


def test_severity_of_held_out_text(spark):
    rng = random.Random(2)
    plain, bad = [f"word{'abcdefghij'[i % 10]}{'klmnop'[i // 10]}" for i in range(60)], ["grumble", "grumbling", "blastedly"]
    rows = []
    for i in range(600):
        text = rng.choices(plain, k=50)
        toxic = i % 4 == 0
        if toxic:
            text[: 1 + i % 9] = rng.choices(bad, k=1 + i % 9)
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame([*rows, (None, None, None), (1000, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(table.where("doc_id < 400"))
    graded = toxicity.grade_severity(model, table).where("id >= 400").collect()
    assert all(r.toxic == (r.id < 600 and r.id % 4 == 0) for r in graded)
    assert model.exceeds("grumble " * 9 + "x " * 41).sum() > model.exceeds("grumble " + "x " * 49).sum()
    assert toxicity.without_toxic(model, table).count() == 602 - 150
    assert not toxicity.fit_severity(table.limit(0)).weights


def test_forest_tells_secrets_from_numbers(spark):
    rng = random.Random(4)
    rows = []
    for i in range(200):
        real = i % 2
        token = "".join(rng.choices("0123456789abcdef" if real else "0123456789", k=40 if real else 16))
        rows.append((i, f"some words {'token = ' if real else 'call '}{token} after", "repo"))
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, source string")
    found = secrets.find_candidates(docs, secrets.dictionary(docs)).withColumn("secret", (F.col("id") % 2).cast("int"))
    model = secrets.fit_filter(found.where("id < 140"))
    judged = secrets.judge(model, found.where("id >= 140")).collect()
    assert len(judged) == 60 and all((r.chance > 0.5) == (r.id % 2 == 1) for r in judged)
    unknown = found.withColumn("secret", F.lit(None).cast("int"))
    for rows in (unknown, unknown.limit(0)):
        assert secrets.judge(secrets.fit_filter(rows), rows).where("chance is not null").count() == 0


def test_long_runs_are_whole_candidates_and_take_linear_time(spark):
    key = "a1B2" * 5000
    rows = [(1, "x" * 1_000_000, None), (2, f"key={key} end", "repo"), (3, "9" * 15, None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    began = time.monotonic()
    assert not [m for m in secrets.TOKEN.finditer("x" * 1_000_000) if secrets.DIGIT.search(m[0])]
    assert time.monotonic() - began < 1
    assert [(r.id, r.start, r.token) for r in secrets.find_candidates(docs, frozenset()).collect()] == [(2, 4, key)]


def test_features_of_a_candidate():
    numbers = secrets.describe("passwordAB12-ff", None, "", "", frozenset({"pass", "password"}))
    kinds = "lllllllluuddsll"
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / 14
    shares = [kinds.count(k) / 15 for k in "dlus"]
    assert numbers[:9] == pytest.approx([15, changes, *shares, 8 / 15, 13 / 15, 8 / 15])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<title>no</title><p>One  <b>two</b>,<p>three<br>four", "One two,\n\nthree\nfour"),
        ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>", "- a\n- b\n  1. c\n  2. d"),
        ("<table><tr><td>aa<td>b<tr><td>c<td>dd</table>", "aa  b\nc   dd"),
        ('x<div style="display: none">no</div><i hidden>no</i> y<script>var a="</p>"</script>', "x y"),
        ("<pre>a\n  b</pre>", "a\n  b"),
        ("<pre>\n<b>a</b>\n<b>b</b>\n\n  <i>c</i><br>d\n\n\n</pre>e", "a\nb\n\n  c\nd\n\ne"),
        ("<head><title>T</title><p>Text", "Text"),
        ("<html><head><meta charset=utf-8><title>T</title>\n<style>p {}</style>Text <b>more</b>", "Text more"),
        ("", ""),
        (None, None),
    ],
)
def test_page_layout(html, text):
    assert html_text.visible_text(html) == text


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (2, None, None)], "page_id long, html string, text string")
    assert [tuple(r) for r in html_text.render_pages(pages).orderBy("page_id").collect()] == [(1, "<p>a", "a"), (2, None, None)]
