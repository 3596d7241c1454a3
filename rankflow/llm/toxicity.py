"""Severity of toxic text, by cumulative-link ordinal regression.

Severity is a grade: 0 for clean text, 1 and up for toxic text by how much of
it is toxic. One set of weights over sparse text features is shared by all
grades; ordered thresholds turn the weighted sum into the chance of exceeding
each grade, and the sum of these chances is the expected severity.

Features are words and their first letters, so that inflected forms count
together. Those that best tell toxic from clean text are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.store import stored

#: At most about so many labelled texts are learnt from, and so many features kept.
LABELLED, FEATURES = 20_000, 1_000
PREFIXES = range(4, 8)
SHORTEST = PREFIXES.start
GRADES = 4
#: Association (log-likelihood ratio) below which a feature may be chance among many.
ASSOCIATED = 25.0
WORD = re.compile(r"[^\W\d_]+")


def _features_of(word: str) -> list[str]:
    return [word, *(word[:k] + "*" for k in PREFIXES if len(word) >= k)]


def features(text: str | None) -> Counter[str]:
    """How often each word, and each word beginning, occurs."""
    found: Counter[str] = Counter()
    for word, n in Counter(WORD.findall((text or "").lower())).items():
        for feature in _features_of(word):
            found[feature] += n
    return found


def _presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            seen[int(toxic > 0)].update(features(text).keys())
    names = list(seen[0].keys() | seen[1].keys())
    yield pd.DataFrame({"feature": names, "clean": [seen[0][f] for f in names], "toxic": [seen[1][f] for f in names]})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class SeverityModel:
    """Weights by feature, and the sum at which each next grade becomes likelier than not."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def __post_init__(self) -> None:
        #: How the features begin; most words begin otherwise and need no closer look.
        self.starts = {f[:SHORTEST] for f in self.weights}

    def exceeds(self, text: str | None) -> np.ndarray:
        """The chance of a severity above 0, above 1 and so on."""
        words = Counter(WORD.findall((text or "").lower()))
        counts: Counter[str] = Counter()
        for word, n in words.items():
            if word[:SHORTEST] in self.starts:
                for feature in _features_of(word):
                    if feature in self.weights:
                        counts[feature] += n
        total = sum(words.values())
        found = sum(self.weights[f] * _strength(n, total) for f, n in counts.items())
        return _sigmoid(found - self.thresholds)


def _strength(n: int, words: int) -> float:
    """Grows with the share of words, so that a chance hit in a long text weighs little."""
    return float(np.log1p(100 * n / max(words, 20)))


def fit_severity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> SeverityModel:
    """Learns from texts labelled 0 (clean) or 1 (toxic); null labels and repeated texts are left out.

    Up to about ``LABELLED`` texts, chosen by a hash of the text, are learnt from. The toxic
    ones are graded by the share of words that mark toxic text, in equal parts.
    Without toxic or clean examples, nothing is toxic.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).where("toxic is not null and text is not null")
    share = min(1.0, LABELLED / max(usable.count(), 1))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = stored(usable.where(chosen).groupBy("text").agg(F.max("toxic").alias("toxic")))
    totals = dict(sample.groupBy("toxic").count().collect())
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return SeverityModel({}, np.full(GRADES - 1, 50.0))

    counted = sample.mapInPandas(_presence, "feature string, clean long, toxic long")
    counted = counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    expected = (F.col("clean") + F.col("toxic")) * bad / (bad + good)
    rest = (F.col("clean") + F.col("toxic")) - expected
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / expected) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / rest)).otherwise(0.0))
    marking = counted.where(F.col("toxic") > 2 * expected).withColumn("ratio", ratio).where(F.col("ratio") > ASSOCIATED)
    names = [r.feature for r in marking.orderBy(F.desc("ratio"), "feature").limit(FEATURES).collect()]
    if not names:
        return SeverityModel({}, np.full(GRADES - 1, 50.0))
    place = {f: i for i, f in enumerate(names)}

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text_, label in zip(batch["text"], batch["toxic"], strict=True):
                words = WORD.findall(text_.lower())
                own = [(place[f], _strength(n, len(words))) for f, n in features(text_).items() if f in place]
                marked = sum(any(f in place for f in _features_of(w)) for w in words) / max(len(words), 1)
                rows.append((int(label), marked, [i for i, _ in own], [x for _, x in own]))
            yield pd.DataFrame(rows, columns=["toxic", "marked", "at", "value"])

    rows = sample.mapInPandas(vectors, "toxic int, marked double, at array<int>, value array<double>").collect()
    toxic_, marked = np.array([r.toxic for r in rows]), np.array([r.marked for r in rows])
    steps = np.quantile(marked[toxic_ == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    grade = np.where(toxic_ == 1, 1 + np.searchsorted(steps, marked, side="right"), 0)
    row = np.repeat(np.arange(len(rows)), [len(r["at"]) for r in rows])
    at, value = (np.array([x for r in rows for x in r[c]], kind) for c, kind in (("at", int), ("value", float)))
    weights, thresholds = _fit(row, at, value, grade, len(names))
    return SeverityModel(dict(zip(names, weights.tolist(), strict=True)), thresholds)


def _fit(row: np.ndarray, at: np.ndarray, value: np.ndarray, grade: np.ndarray, size: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood with a small penalty on the weights, by gradient steps of adapted size.

    The parameters are the weights, the first threshold and the logarithms of
    the gaps to the next ones, which keeps the thresholds in order.
    """
    n, cuts = len(grade), GRADES - 1
    x = np.zeros(size + cuts)
    x[size] = 2.0
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        gaps = np.exp(x[size + 1 :])
        limits = np.concatenate([[-np.inf], x[size] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(row, value * x[at], n)
        above, below = _sigmoid(limits[grade + 1] - score), _sigmoid(limits[grade] - score)
        chance = np.maximum(above - below, 1e-12)
        upper, lower = above * (1 - above) / chance, below * (1 - below) / chance
        by_score = (upper - lower) / n
        by_limit = (np.bincount(grade, -upper, cuts + 1)[:cuts] + np.bincount(grade, lower, cuts + 1)[1:]) / n
        later = np.cumsum(by_limit[::-1])[::-1]
        gradient = np.concatenate([np.bincount(at, value * by_score[row], size) + 1e-4 * x[:size], later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return x[:size], x[size] + np.concatenate([[0.0], np.cumsum(np.exp(x[size + 1 :]))])


def grade_severity(model: SeverityModel, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, severity, grade, toxic`` for every row of ``docs``.

    ``severity`` is the expected grade, ``grade`` the highest that is likelier
    reached than not, and ``toxic`` whether that is above 0. Null and empty
    texts are judged as texts without features.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exceeds = np.array([model.exceeds(t) for t in batch.column("text").to_pylist()]).reshape(-1, len(model.thresholds))
            grade = (exceeds > 0.5).sum(1).astype(np.int32)
            columns = [batch.column("id"), pa.array(exceeds.sum(1)), pa.array(grade), pa.array(grade > 0)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "severity", "grade", "toxic"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, severity double, grade int, toxic boolean")


def without_toxic(model: SeverityModel, docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, unchanged."""
    schema, at = docs.schema, docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([bool(model.exceeds(t)[0] <= 0.5) for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, schema)
