"""Secrets in text, with false alarms removed by a random forest.

Long tokens that hold a digit are candidates. A forest trained on findings
that people or provider checks have labelled judges each by its length, its
changes between kinds of characters, how much of it dictionary words cover,
where it was found, and the words beside it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.store import delete_at_end, new_path, stored

#: Whole runs of these characters are candidates if they hold a digit.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
DIGIT = re.compile(r"[0-9]")
#: d, l, u and s for digits, lower case, upper case and signs.
KINDS = str.maketrans({c: "d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in map(chr, range(128))})
CHANGE = re.compile(r"d(?=[lus])|l(?=[dus])|u(?=[dls])|s(?=[dlu])")
LETTERS = re.compile(r"[a-z]{4,}")
#: Characters read on either side of a candidate for its neighbouring words.
BESIDE = 60
#: Places for hashed neighbouring words and paths.
WORD_SLOTS, PATH_SLOTS = 32, 8
#: A word is in the dictionary with at least this share of all words, so at most 20,000 are.
DICTIONARY_SHARE = 1 / 20_000
#: At most about so many labelled findings are learnt from.
LABELLED = 50_000
WORD = re.compile(r"[^\W\d_]{2,}|[=:]")


def dictionary(docs: DataFrame, text: str = "text") -> frozenset[str]:
    """The frequent words of four to twelve letters."""
    words = docs.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("w"))
    counted = stored(words.groupBy("w").agg(F.count("*").alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = counted.where((F.col("n") >= total * DICTIONARY_SHARE) & F.length("w").between(4, 12))
    return frozenset(r.w for r in frequent.select("w").collect())


def _covered(token: str, words: frozenset[str]) -> float:
    """Share of the token's characters that dictionary words cover, longest first from the left."""
    covered = 0
    for letters in LETTERS.findall(token):
        at = 0
        while at < len(letters) - 3:
            size = next((k for k in range(12, 3, -1) if letters[at : at + k] in words), 0)
            covered += size
            at += size or 1
    return covered / len(token)


def describe(token: str, path: str | None, before: str, after: str, words: frozenset[str]) -> list[float]:
    """The numbers by which a candidate is judged."""
    kinds = token.translate(KINDS)
    changes = len(CHANGE.findall(kinds)) / max(len(token) - 1, 1)
    shares = [kinds.count(k) / len(token) for k in "dlus"]
    hexadecimal = sum(map(token.count, "0123456789abcdefABCDEF")) / len(token)
    slots = [0.0] * (WORD_SLOTS + PATH_SLOTS)
    for side, text in (("<", WORD.findall(before.lower())[-3:]), (">", WORD.findall(after.lower())[:2])):
        for word in text:
            slots[zlib.crc32((side + word).encode()) % WORD_SLOTS] = 1.0
    slots[WORD_SLOTS + zlib.crc32((path or "").encode()) % PATH_SLOTS] = 1.0
    return [float(len(token)), changes, *shares, hexadecimal, len(set(token)) / len(token), _covered(token.lower(), words), *slots]


def find_candidates(docs: DataFrame, words: frozenset[str], id_column: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``id, start, token, path, before, after, features`` for every candidate; null texts have none."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(path).cast("string").alias("path"))
    names = ["id", "start", "token", "path", "before", "after", "features"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, (text_, path_) in enumerate(zip(batch.column("text").to_pylist(), batch.column("path").to_pylist(), strict=True)):
                for m in TOKEN.finditer(text_ or ""):
                    if not DIGIT.search(m[0]):
                        continue
                    before, after = text_[max(0, m.start() - BESIDE) : m.start()], text_[m.end() : m.end() + BESIDE]
                    rows.append((i, m.start(), m[0], path_, before, after, describe(m[0], path_, before, after, words)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.list_(pa.float64()))
            at, *rest = (pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(at), *rest], names)

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, start long, token string, path string, before string, after string, features array<double>")


def fit_filter(labelled: DataFrame, seed: int = 7) -> RandomForestClassificationModel | None:
    """A forest from candidates with a ``secret`` label of 0 or 1; None if all labels are null."""
    usable = labelled.where("secret is not null")
    share = min(1.0, LABELLED / max(usable.count(), 1))
    chosen = F.pmod(F.xxhash64("token", "id", "start"), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = usable.where(chosen).select(array_to_vector("features").alias("features"), F.col("secret").cast("double").alias("label"))
    rows = rows.checkpoint()
    if rows.isEmpty():
        return None
    # a model read from a folder holds its trees alone, and no tables of the fit that tasks would be sent
    path = new_path(rows.sparkSession, "forest")
    RandomForestClassifier(numTrees=30, maxDepth=8, seed=seed).fit(rows).save(path)
    delete_at_end(rows.sparkSession, path)
    return RandomForestClassificationModel.load(path)


def judge(model: RandomForestClassificationModel | None, candidates: DataFrame) -> DataFrame:
    """Adds ``chance``, the forest's vote that a candidate is a secret; null without a forest."""
    if model is None:
        return candidates.drop("features").withColumn("chance", F.lit(None).cast("double"))
    voted = model.transform(candidates.withColumn("vector", array_to_vector("features")).withColumnRenamed("features", "numbers").withColumnRenamed("vector", "features"))
    return voted.select(*(c for c in candidates.columns if c != "features"), vector_to_array("probability")[1].alias("chance"))
