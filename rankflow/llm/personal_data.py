"""Personal data in text: exact patterns, completed by a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers. They miss data in
unusual surroundings, such as two numbers side by side that read as one, or a
number repeated in another form. The field labels every number and address-like
token of a document. Neighbouring tokens share potentials, and so do distant ones
that repeat or resemble each other, so that a label well supported in one place
carries over to the others. Loopy message passing settles all labels together.

What the patterns found is fixed evidence and is never taken back. The field is
fitted by pseudo-likelihood on what the patterns find in a bounded sample.
While it learns, each token hides part of its own evidence, which
makes its neighbours and repetitions count.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Characters of the part of an address before the at sign.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Numbers with their punctuation; those inside words are no tokens.
NUMBER = re.compile(r"(?<![0-9A-Za-z_@])[+(]?[0-9][0-9().-]*+(?![0-9A-Za-z_@])")
HOST = re.compile(r"[A-Za-z0-9.-]*[A-Za-z0-9]")
#: Characters that may stand between the tokens of one number, at most three of them.
NEAR = re.compile(r"[ ().-]{0,3}")
#: Slots for hashed evidence.
SLOTS = 1 << 12
#: The field learns from about so many documents, and from so many tokens of each.
FIT_DOCUMENTS, FIT_TOKENS = 20_000, 200
#: Rounds of message passing, and how sure the field must be to add a span.
ROUNDS, SURE = 12, 0.9


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") or "0" for p in text.split(".")]
    return len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of all exact matches: by kind, leftmost first, not overlapping within a kind."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if _is_ip(m[0])]
    found += [(2, *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _tokens(text: str) -> list[tuple[int, int]]:
    spans = [(m.start(), m.start() + len(m[0].rstrip("(.-"))) for m in NUMBER.finditer(text)]
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        host = HOST.match(text, at + 1)
        done = host.end() if host else at + 1
        if host and start < at:
            spans.append((start, done))
        at = text.find("@", at + 1)
    return sorted(spans)


def _shape(token: str) -> str:
    """The token with each run of digits replaced by its length; addresses have one shape."""
    return "@" if "@" in token else re.sub("[0-9]+", lambda m: f"{min(len(m[0]), 20)} ", token[:40])


def _twin(token: str) -> str | None:
    """Equal for tokens that repeat or resemble each other: the same last seven digits, or the same mailbox."""
    if "@" in token:
        return token.lower().partition(".")[0] if token.find(".") > token.find("@") else token.lower()
    digits = _digits(token)
    return digits[-7:] if len(digits) >= 7 else None


@dataclass
class Tokens:
    """The labelled tokens of one document; label 0 stands for no personal data, -1 for unknown."""

    spans: list[tuple[int, int]]
    labels: list[int]
    evidence: list[list[int]]
    near: list[bool]  # whether a token directly follows the one before it
    twins: list[int]  # the last token before it that it resembles, or -1


def read_tokens(text: str, base: list[tuple[int, int, int]]) -> Tokens:
    """Tokens of a text; those inside a pattern's span have its kind as label."""
    spans = _tokens(text)
    labels, evidence, twins, last = [], [], [], {}
    near = [k > 0 and s >= spans[k - 1][1] and bool(NEAR.fullmatch(text, spans[k - 1][1], s)) for k, (s, _) in enumerate(spans)]
    order, at = sorted((s, e, kind) for kind, s, e in base), 0
    shapes = [_shape(text[s:e]) for s, e in spans]
    for k, (start, end) in enumerate(spans):
        while at < len(order) and order[at][1] <= start:
            at += 1
        holder = next((kind for s, e, kind in order[at : at + 4] if s < end and e > start), None)
        labels.append(-1 if holder is None else holder + 1)
        token = text[start:end]
        before = shapes[k - 1] if near[k] else text[max(0, start - 1) : start]
        after = shapes[k + 1] if k + 1 < len(spans) and near[k + 1] else text[end : end + 1]
        hints = ["", f"s{shapes[k]}", f"b{before}", f"a{after}", f"d{min(len(_digits(token)), 20)}", f"i{_is_ip(token)}", f"c{_is_card(token)}"]
        evidence.append([zlib.crc32(h.encode()) % SLOTS for h in hints])
        twin = _twin(token)
        twins.append(last.get(twin, -1) if twin else -1)
        if twin:
            last[twin] = k
    return Tokens(spans, labels, evidence, near, twins)


@dataclass(frozen=True)
class Field:
    """Weights of evidence by label, and of pairs of labels: side by side, apart, and resembling."""

    evidence: np.ndarray
    pairs: np.ndarray


def _edges(documents: list[Tokens]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both ends and the kind of every shared potential, over all documents as one graph."""
    edges, offset = [], 0
    for doc in documents:
        edges += [(offset + k - 1, offset + k, 0 if near else 1) for k, near in enumerate(doc.near) if k]
        edges += [(offset + twin, offset + k, 2) for k, twin in enumerate(doc.twins) if twin >= 0]
        offset += len(doc.spans)
    return tuple(np.array(edges, np.int64).reshape(-1, 3).T)


def fit_field(documents: list[Tokens], steps: int = 150, seed: int = 3) -> Field:
    """Maximises the likelihood of each label given the labels it shares potentials with.

    A token that no pattern matches counts as no personal data. But if it resembles
    one that a pattern matches, nothing is learnt from it or the tokens beside it.
    """
    kinds = len(KINDS) + 1
    weights = [np.zeros((SLOTS, kinds)), np.zeros((3, kinds, kinds))]
    label = np.array([max(v, 0) for d in documents for v in d.labels])
    if not len(label):
        return Field(*weights)
    hints = np.array([e for d in documents for e in d.evidence])
    one, two, kind = _edges(documents)
    doubtful = np.zeros(len(label), bool)
    for reason, shared in ((label > 0, kind == 2), (doubtful, kind == 0)):
        for here, there in ((one[shared], two[shared]), (two[shared], one[shared])):
            doubtful[here[reason[there] & (label[here] == 0)]] = True
    usable = ~(doubtful[one] | doubtful[two])
    one, two, kind = one[usable], two[usable], kind[usable]
    truth, rng = np.eye(kinds)[label], np.random.default_rng(seed)
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        shown = rng.random(hints.shape) < 0.5
        score = (weights[0][hints] * shown[..., None]).sum(1)
        np.add.at(score, two, weights[1][kind, label[one]])
        np.add.at(score, one, weights[1][kind, :, label[two]])
        chance = np.exp(score - score.max(1, keepdims=True))
        error = (truth - chance / chance.sum(1, keepdims=True)) * ~doubtful[:, None]
        rise = [np.zeros_like(w) for w in weights]
        np.add.at(rise[0], hints[shown], np.repeat(error, shown.sum(1), axis=0))
        np.add.at(rise[1], (kind, label[one]), error[two])
        np.add.at(rise[1].transpose(0, 2, 1), (kind, label[two]), error[one])
        for w, r, m, v in zip(weights, rise, mean, spread, strict=True):
            r = r / len(label) - 1e-5 * w
            m += 0.1 * (r - m)
            v += 0.01 * (r * r - v)
            w += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Field(*weights)


def beliefs(field: Field, documents: list[Tokens]) -> np.ndarray:
    """The chance of every label of every token, after loopy message passing over all shared potentials."""
    hints = np.array([e for d in documents for e in d.evidence])
    known = np.array([v for d in documents for v in d.labels])
    own = field.evidence[hints].sum(1)
    fixed = known >= 0
    own[fixed] = -50.0
    own[fixed, known[fixed]] = 0.0
    one, two, kind = _edges(documents)
    source, target = np.concatenate([one, two]), np.concatenate([two, one])
    potential = np.concatenate([field.pairs[kind], field.pairs[kind].transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(one))
    message = np.zeros((len(source), own.shape[1]))
    for _ in range(ROUNDS):
        total = own.copy()
        np.add.at(total, target, message)
        sent = np.logaddexp.reduce((total[source] - message[back])[:, :, None] + potential, axis=1)
        message = 0.5 * message + 0.5 * (sent - sent.max(1, keepdims=True))
    total = own.copy()
    np.add.at(total, target, message)
    chance = np.exp(total - total.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def _complete(kind: int, text: str) -> bool:
    digits = len(_digits(text))
    return (text.count("@") == 1, _is_ip(text), _is_card(text), 7 <= digits <= 15)[kind]


def added_spans(text: str, doc: Tokens, chance: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans of tokens that the field is sure of: the fewest side by side that make a complete value."""
    found, k = [], 0
    sure = np.where((chance.max(1) >= SURE) & (np.array(doc.labels) < 0), chance.argmax(1), 0)
    while k < len(sure):
        end = k
        while sure[k] and end < min(len(sure), k + 6) and sure[end] == sure[k] and (end == k or doc.near[end]):
            span = doc.spans[k][0], doc.spans[end][1]
            if _complete(sure[k] - 1, text[slice(*span)]):
                found.append((int(sure[k]) - 1, *span))
                k = end
                break
            end += 1
        k += 1
    return found


def learn_field(docs: DataFrame, text: str = "text") -> Field:
    """A field fitted on what the patterns find in a sample of the texts."""
    share = min(1.0, FIT_DOCUMENTS / max(docs.count(), 1))
    sample = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < int(share * (1 << 30))).select(F.col(text).alias("text"))
    names = ["start", "labels", "evidence", "near", "twins"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text").to_pylist():
                doc = read_tokens(value, pattern_spans(value)) if value else None
                if doc and doc.spans:
                    n = FIT_TOKENS
                    rows.append(([s for s, _ in doc.spans[:n]], doc.labels[:n], doc.evidence[:n], doc.near[:n], doc.twins[:n]))
            kinds = [pa.list_(t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.bool_(), pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)

    schema = "start array<long>, labels array<long>, evidence array<array<long>>, near array<boolean>, twins array<long>"
    return fit_field([Tokens([(s, s) for s in r.start], *r[1:]) for r in sample.mapInArrow(run, schema).collect()])


def find_personal_data(docs: DataFrame, field: Field, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, base, added`` for every document; both are arrays of ``kind, start, end``, in that order.

    Positions count characters; ``end`` is exclusive. ``base`` is what the
    patterns match, ``added`` what only the field finds; these never overlap.
    Null and empty texts have none. Repeated ids keep a row each.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def spans(rows: list[list[tuple[int, int, int]]]) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in sorted(row)] for row in rows], pa.list_(span))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, added, open_ = [], [[] for _ in range(len(batch))], []
            for k, value in enumerate(batch.column("text")):
                value = value.as_py() or ""
                base.append(pattern_spans(value))
                doc = read_tokens(value, base[k])
                if -1 in doc.labels:
                    open_.append((k, value, doc))
            if open_:
                chance, at = beliefs(field, [doc for *_, doc in open_]), 0
                for k, value, doc in open_:
                    added[k] = added_spans(value, doc, chance[at : at + len(doc.spans)])
                    at += len(doc.spans)
            yield pa.RecordBatch.from_arrays([batch.column("id"), spans(base), spans(added)], ["id", "base", "added"])

    kind = source.schema["id"].dataType.simpleString()
    found = "array<struct<kind:string,start:long,end:long>>"
    return source.mapInArrow(run, f"id {kind}, base {found}, added {found}")
