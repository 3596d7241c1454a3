"""A Brown class-based bigram language model.

Every word belongs to one class. A word's probability is that of its class
after the class of the word before it, times that of the word within its
class. Exchange clustering finds the classes: each word in turn moves to the
class that makes the training text most likely.

Frequent words are exchanged one by one, and all others of one ending together.
The exchange needs only the corpus' counts of neighbouring classes, which tasks
add up, so it runs on the driver in bounded memory. Then tasks move each other
common word, up to a million of them, from the class of its ending to the one
that fits its own neighbours best. Only words rarer than that, and unknown
ones, keep the class of their ending. All counts use all training text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.store import stored

#: The end of a text, counted as a token; no word holds white space.
END = b"\n"
#: A word or an ending with at least this share of all tokens is clustered by itself, so at most 8,192 of each are.
OWN_SHARE = 1 / 8192
#: Words with at least this share, at most a million, are known to every task and get a class of their own; the counts of others are joined.
COMMON_SHARE = 1e-6
#: How much likelier (as a logarithm) a class must make a common word's neighbours than the class of its ending.
SPELLING = 2.0
#: Distinct words that one task counts before it hands them on.
HELD_WORDS = 400_000


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end; null is an empty text."""
    return [*(text or "").encode().lower().split(), END]


@dataclass
class Units:
    """Numbers for words: one for each common word, the end first, and one for all other words of an ending.

    ``group`` says which numbers are exchanged together: each of the first
    ``alone`` words is by itself, and the others are with their ending.
    """

    words: dict[bytes, int]
    endings: dict[bytes, int]
    alone: int

    def __post_init__(self) -> None:
        by_ending = Units({}, self.endings, 0).of(list(self.words)[self.alone :]) if self.alone else []
        last = np.arange(len(self.endings) + 256)
        self.group = np.concatenate([np.arange(self.alone), *(self.alone + np.asarray(x, np.int64) for x in (by_ending, last))])

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 256

    def of(self, words: list[bytes]) -> np.ndarray:
        own, endings, first, last = self.words.get, self.endings.get, len(self.words), len(self.endings)
        out = [own(w, -1) for w in words]
        for i, unit in enumerate(out):
            if unit < 0:
                out[i] = first + endings(words[i][-3:], last + words[i][-1])
        return np.array(out, np.int32)


@dataclass
class ClassModel:
    """A fitted model. ``vocabulary`` is a stored table ``word, n``; the rest is bounded in size."""

    vocabulary: DataFrame
    units: Units
    #: The class and the count of each of the units' numbers; endings have no count.
    classes: np.ndarray
    counts: np.ndarray
    train_tokens: int
    distinct: int
    #: log10 of a class after another, less the log10 of all that the class emits.
    step: np.ndarray


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens(text))
            if len(counts) >= HELD_WORDS:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def _pairs(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all neighbouring tokens, left and right. Every text follows an end, which is number 0."""
    ids = np.concatenate([np.frombuffer(bytes(4) + t, np.int32) for t in texts])
    starts = np.cumsum([0, *(len(t) // 4 + 1 for t in texts)])[:-1]
    real = np.ones(len(ids), bool)
    real[starts] = False
    return ids[:-1][real[1:]], ids[1:][real[1:]]


def _neighbours(group: np.ndarray, classes: np.ndarray, k: int):
    """Per task: how often each class stands before and after each unit, and each unit after itself."""

    units = len(classes)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, after, itself = (np.zeros(n, np.int64) for n in (units * k, units * k, units))
        for batch in batches:
            left, right = (group[ids] for ids in _pairs(batch["units"]))
            same = left == right
            itself += np.bincount(left[same], minlength=units)
            left, right = left[~same], right[~same]
            before += np.bincount(right * k + classes[left], minlength=units * k)
            after += np.bincount(left * k + classes[right], minlength=units * k)
        alone = np.zeros(units * k, np.int64)
        alone[np.arange(units) * k + classes] = itself
        at = np.flatnonzero(before + after + alone)
        yield pd.DataFrame({"at": at, "before": before[at], "after": after[at], "itself": alone[at]})

    return run


def _count_neighbours(encoded: DataFrame, group: np.ndarray, classes: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The sums of ``_neighbours`` over all text, and how often each class follows each."""
    units = len(classes)
    counted = encoded.mapInPandas(_neighbours(group, classes, k), "at long, before long, after long, itself long")
    rows = counted.groupBy("at").agg(*(F.sum(c).alias(c) for c in ("before", "after", "itself"))).toPandas()
    before, after, itself = np.zeros((3, units * k))
    for name, into in (("before", before), ("after", after), ("itself", itself)):
        into[rows["at"].to_numpy(int)] = rows[name]
    before, after, itself = before.reshape(-1, k), after.reshape(-1, k), itself.reshape(-1, k)
    between = np.zeros((k, k))
    np.add.at(between, classes, after + itself)
    return before, after, itself.sum(1), between


def _count_transitions(encoded: DataFrame, classes: np.ndarray, k: int) -> np.ndarray:
    """How often each class follows each, by the class of every number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(k * k, np.int64)
        for batch in batches:
            left, right = (classes[ids] for ids in _pairs(batch["units"]))
            n += np.bincount(left * k + right, minlength=k * k)
        yield pd.DataFrame({"at": np.arange(k * k), "n": n})

    between = np.zeros(k * k)
    for row in encoded.mapInPandas(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        between[row["at"]] = row.n
    return between.reshape(k, k)


def _place_common(encoded: DataFrame, units: Units, classes: np.ndarray, k: int) -> np.ndarray:
    """The classes after each common word that was exchanged with its ending has moved to its own best one."""
    between = _count_transitions(encoded, classes, k)
    share = (between.sum(0) + 1) / (between.sum() + k)
    follows = np.log((between + 5 * share) / (between.sum(1, keepdims=True) + 5))
    # a word before another: the class follows it and emits the word; a word after: it follows the class
    fit = np.concatenate([follows - np.log(between.sum(0) + 1), follows.T])
    first, last = units.alone, len(units.words)

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = _pairs(batch["units"])
            near = np.concatenate([classes[left], k + classes[right]])
            words = np.concatenate([right, left]).astype(np.int64)
            chosen = (words >= first) & (words < last)
            at, n = np.unique(words[chosen] * (2 * k) + near[chosen], return_counts=True)
            yield pd.DataFrame({"word": at // (2 * k), "near": at % (2 * k), "n": n})

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch["word"].to_numpy()
            score = np.array([n @ fit[near] for near, n in zip(batch["near"], batch["n"], strict=True)]).reshape(-1, k)
            score[np.arange(len(words)), classes[words]] += SPELLING
            yield pd.DataFrame({"word": words, "class": score.argmax(1)})

    counted = encoded.mapInPandas(contexts, "word long, near long, n long").groupBy("word", "near").agg(F.sum("n").alias("n"))
    seen = counted.groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("seen")).select("word", "seen.near", "seen.n")
    moved = seen.mapInPandas(choose, "word long, class long").toPandas()
    placed = classes.copy()
    placed[moved["word"].to_numpy(int)] = moved["class"]
    return placed


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _shift(m: np.ndarray, first: np.ndarray, second: np.ndarray, to: int, ahead: np.ndarray, behind: np.ndarray, alone: float) -> None:
    """Adds a unit's neighbours to the counts of a class."""
    m[:, to] += ahead
    m[to] += behind
    m[to, to] += alone
    first[to] += behind.sum() + alone
    second[to] += ahead.sum() + alone


def _exchange(classes: np.ndarray, before: np.ndarray, after: np.ndarray, itself: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Moves each unit, the most frequent first, to the class that gives the greatest likelihood."""
    moved, every = classes.copy(), np.arange(len(m))
    first, second = m.sum(1), m.sum(0)
    for unit in np.argsort(-(before.sum(1) + itself), kind="stable"):
        ahead, behind, alone, old = before[unit], after[unit], itself[unit], moved[unit]
        if not ahead.any() and not behind.any():
            continue
        _shift(m, first, second, old, -ahead, -behind, -alone)
        both = m[every, every]
        gain = (_xlogx(m + ahead[:, None]) - _xlogx(m)).sum(0) + (_xlogx(m + behind) - _xlogx(m)).sum(1)
        gain += _xlogx(both + ahead + behind + alone) - _xlogx(both + ahead) - _xlogx(both + behind) + _xlogx(both)
        gain -= _xlogx(first + behind.sum() + alone) - _xlogx(first) + _xlogx(second + ahead.sum() + alone) - _xlogx(second)
        moved[unit] = np.argmax(gain)
        _shift(m, first, second, moved[unit], ahead, behind, alone)
    return moved


def fit_classes(texts: DataFrame, text: str = "text", classes: int = 64, rounds: int = 6) -> ClassModel:
    """Learns word counts, word classes and class transitions from all ``texts``.

    Null texts are empty. Without any text, every word is unknown.
    """
    texts = texts.select(F.col(text).alias("text"))
    counted = texts.mapInPandas(_count_words, "word binary, n long")
    vocabulary = stored(counted.groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    common = {bytes(r.word): r.n for r in vocabulary.where(F.col("n") >= total * COMMON_SHARE).select("word", "n").toLocalIterator()}
    ordered = [END, *sorted((w for w in common if w != END), key=lambda w: (-common[w], w))]
    alone = 1 + sum(common[w] >= total * OWN_SHARE for w in ordered[1:])
    rare = vocabulary.where(F.col("n") < total * OWN_SHARE).groupBy(F.expr("substring(word, -3)").alias("ending"))
    endings = rare.agg(F.sum("n").alias("n")).where(F.col("n") >= total * OWN_SHARE).orderBy(F.desc("n"), "ending").collect()
    units = Units({w: i for i, w in enumerate(ordered)}, {bytes(r.ending): i for i, r in enumerate(endings)}, alone)
    counts = np.zeros(len(units))
    counts[: len(ordered)] = [common.get(w, 0) for w in ordered]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"units": [units.of(tokens(t)).tobytes() for t in batch["text"]]})

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, types = np.zeros(classes, np.int64), np.zeros(classes, np.int64)
        for batch in batches:
            of = placed[units.of(list(batch["word"]))]
            np.add.at(n, of, batch["n"].to_numpy())
            np.add.at(types, of, 1)
        yield pd.DataFrame({"class": np.arange(classes), "n": n, "types": types})

    encoded = stored(texts.mapInPandas(encode, "units binary"))
    place = np.arange(units.group.max() + 1) % classes
    for _ in range(rounds):
        after = _exchange(place, *_count_neighbours(encoded, units.group, place, classes))
        if (after == place).all():
            break
        place = after
    placed = place[units.group]
    for _ in range(2):
        placed = _place_common(encoded, units, placed, classes)
    between = _count_transitions(encoded, placed, classes)
    emitted, types = np.zeros(classes), np.zeros(classes)
    for row in vocabulary.mapInPandas(sizes, "class int, n long, types long").groupBy("class").agg(F.sum("n").alias("n"), F.sum("types").alias("types")).collect():
        emitted[row["class"]], types[row["class"]] = row.n, row.types
    alone = (emitted + 0.5) / (emitted.sum() + 0.5 * classes)
    # transitions lean on the class alone where few were seen; in each class, one unseen word has half a count
    step = np.log10((between + 5 * alone) / (between.sum(1, keepdims=True) + 5)) - np.log10(emitted + 0.5 * (types + 1))
    return ClassModel(vocabulary, units, placed, counts, int(total), int(distinct), step)


def score_texts(model: ClassModel, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_tokens, n_known, base_score, score``, one row per row of ``docs``.

    ``score`` is the log10 probability of the whole text, its end included;
    ``10 ** (-score / n_tokens)`` is its perplexity. ``base_score`` takes each
    token by itself, with half a count added to every known word and to one
    unknown one. ``n_known`` counts tokens that the training texts hold.
    Null texts are empty; ids may be null or repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.units, model.classes, model.counts, model.step))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, classes, known, step = shared.value
        for batch in batches:
            out: list[tuple] = []
            for text_ in batch.column("text").to_pylist():
                words = tokens(text_)
                numbers = units.of(words)
                counts, at = known[numbers], classes[numbers]
                before = np.concatenate([classes[:1], at[:-1]])
                rare = [w for w, c in zip(words, counts.tolist(), strict=True) if not c]
                seen = counts[counts > 0]
                out.append((len(words), len(seen), float(np.log10(seen + 0.5).sum()), float(step[before, at].sum()), rare))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
            columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_tokens", "known", "common", "steps", "rare"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    columns = f"id {source.schema['id'].dataType.simpleString()}, n_tokens long, known long, common double, steps double, rare array<binary>"
    measured = stored(source.mapInArrow(measure, columns).withColumn("row", F.monotonically_increasing_id()))
    looked_up = measured.select("row", F.explode("rare").alias("word")).join(model.vocabulary, "word", "left")
    rare = looked_up.groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare")
    )
    counts = F.col("common") + F.coalesce("rare", F.lit(0.0))
    return measured.drop("rare").join(rare, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (counts - F.col("n_tokens") * F.log10(F.lit(model.train_tokens + 0.5 * (model.distinct + 1)))).alias("base_score"),
        (counts + F.col("steps")).alias("score"),
    )
