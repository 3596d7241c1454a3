"""Personal data: patterns against plain expressions, and what the field adds.

All addresses and numbers are made up for the test.
"""

import random
import re
import time
from hashlib import sha256

import pytest

from rankflow.llm import jobs
from rankflow.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if _passes(k, m[0])]


def _card(rng):
    body = "4" + "".join(rng.choices("0123456789", k=14))
    return next(body + c for c in "0123456789" if pd.luhn(body + c))


def _rows():
    rng = random.Random(9)
    rows = []
    for i in range(600):
        pieces = [
            f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            _card(rng),
            f"user.{i}@mail{i % 7}.example.com",
            f"item {rng.randrange(10**15, 10**16)}",
            f"room {rng.randrange(900)}",
        ]
        chosen = rng.sample(pieces, 3)
        rows.append((i, " some words é ".join(["", *chosen, *chosen[: i % 3], ""])))
    return rows


SIDE_BY_SIDE = "numbers 4845168114407329 4929963689861572 here"
OTHER_FORM = "call +1 (377) 555-0271 today, or later (377) 555-0271 again"
CLEAN = "in 2024 we sold 1234567890123456 parts for 12.50 at 10:30, see 1.2.3 and 999.1.1.1"


def test_patterns_match_plain_expressions():
    rng = random.Random(1)
    odd = ["", "a@b.c@d.e_f@g.h", "x@-.-y@a.b.", "1.2.3.4.5.6.7.8", "000255.1.1.1 256.1.1.1", "+1 2 3 4 5 6 7 8 9 +", "4 " * 16, "@a.b a@ b@c"]
    odd += ["".join(rng.choices("a@.-+ 0123(é)4", k=rng.randrange(60))) for _ in range(4000)]
    for text in [*odd, *(t for _, t in _rows())]:
        assert [(pd.KINDS[k], s, e) for k, s, e in pd.pattern_spans(text)] == plain_spans(text), text


def test_long_runs_are_read_in_linear_time():
    start = time.monotonic()
    for text in ("a" * 500_000, "1" * 500_000, "1." * 250_000, "+1 " * 150_000, "a@" * 100_000, "(" * 500_000, "1-" * 200_000):
        pd.read_tokens(text, pd.pattern_spans(text))
    assert time.monotonic() - start < 30


def test_the_field_adds_what_the_patterns_miss(spark, tmp_path):
    rows = [*_rows(), (1000, SIDE_BY_SIDE), (1001, OTHER_FORM), (1002, CLEAN), (1003, None), (1004, "")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        base = plain_spans(text)
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in base)
        assert found[i].base_sha256 == sha256(listed.encode()).hexdigest()
        assert [found[i][f"n_{k}"] for k in PLAIN] == [sum(b[0] == k for b in base) for k in PLAIN]
        assert {f"{k}:{s}:{e}" for k, s, e in base} <= set(found[i].spans.split(",") if found[i].spans else [])
    assert found[1000].spans == "card:8:24,card:25:41"
    assert found[1001].spans == "phone:5:22,phone:39:53"
    assert [found[i].spans for i in (1002, 1003, 1004)] == ["", "", ""]
    assert sum(r.n_added for i, r in found.items() if i < 1000) == 0


def test_a_repetition_carries_its_label_over():
    """Without the shared potentials of tokens that resemble each other, the bare number stays unlabelled."""
    field = pd.fit_field([pd.read_tokens(t, pd.pattern_spans(t)) for _, t in _rows()])
    text = "ring +1 (377) 555-0271 or, as before, code 5550271 it is"
    doc = pd.read_tokens(text, pd.pattern_spans(text))
    assert doc.twins[-1] >= 0
    linked = pd.beliefs(field, [doc])[-1, 4]
    doc.twins[-1] = -1
    assert linked > pd.beliefs(field, [doc])[-1, 4]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "no numbers"), (1, "no numbers")]])
def test_texts_without_numbers(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pd.find_personal_data(docs, pd.learn_field(docs)).collect()
    assert [tuple(r) for r in found] == [(i, [], []) for i, _ in rows]
