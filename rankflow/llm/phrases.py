"""Phrases that belong together, by counting stripes.

A stripe belongs to a prefix and counts which word follows it how often. Tasks
build the stripes of the text they read; all stripes of a prefix then meet and are
added elementwise. The added stripes give every figure: the entries are the
extensions of the prefix, their sum is its frequency, and the largest entry
decides whether the prefix is worth reporting beside its extensions.

Prefixes grow by one word in each pass over the text. A phrase cannot be frequent
unless both its prefix and its rest are, so a pass leaves out all others. It knows
the frequent ones by a bitmap of hashes with a fixed largest size: a wrong
match costs work, but never changes a count, since stripes hold the words themselves.
Words left out, and the ends of pieces, share one entry, so that the sums stay right.

A prefix that makes up a large part of all text would give one task too much. Its
stripes are divided by next word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.hashing import BASE, mixed
from rankflow.llm.store import stored

#: Characters that end a piece. No word can hold one, so ``.`` stands for ends and words left out.
ENDS, REST = re.compile(rb"[.,;:!?\x0A-\x0D]+"), "."
#: A prefix with at least this share of all words is divided into so many parts; at most 1,000 are.
HOT_SHARE, PARTS = 1 / 1000, 64
#: Bytes of text counted together.
CHUNK = 16 << 20
#: Bits of the bitmap for each frequent phrase, and the most there are: 64 MB.
BITS_EACH, MOST_BITS = 16, 1 << 29


@dataclass(frozen=True)
class Frequent:
    """Frequent phrases of one length: a bitmap of their hashes, and the few that make up much of the text."""

    bits: np.ndarray
    hot: frozenset[tuple[str, str]] = field(default_factory=frozenset)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(len(self.bits) * 64 - 1)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _word_hashes(group: str, words: pa.Array) -> np.ndarray:
    seed = zlib.crc32(group.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def _longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of their prefixes and last words."""
    return mixed(prefix * np.uint64(BASE) + word)


def _chunks(texts: pa.Array) -> Iterator[bytes]:
    held, size = [], 0
    for text in texts:
        raw = (text.as_py() or "").encode()
        held.append(raw)
        size += len(raw)
        if size >= CHUNK:
            yield b" . ".join(held)
            held, size = [], 0
    yield b" . ".join(held)


def count_stripes(group: str, text: bytes, length: int, frequent: Frequent | None) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """``prefixes, nexts, counts, starts``: the stripes of a text for phrases of ``length`` words.

    ``starts`` tells where each prefix's entries start. A-Z is lower-cased.
    """
    spaced = ENDS.sub(b" . ", text.lower()).decode()
    words = pc.ascii_split_whitespace(pa.array([f". {spaced}{' .' * length}"])).flatten().dictionary_encode()
    code, names = words.indices.to_numpy().astype(np.int64), words.dictionary
    rest, count = code[0], len(code) - length
    if length == 1:
        found, counts = np.unique(code[code != rest], return_counts=True)
        return pa.array([""]), names.take(pa.array(found)), counts, np.array([0, len(found)])
    hashed = _word_hashes(group, names)[code]
    phrase = hashed  # of length - 1 words, by first word
    whole = code != rest
    for k in range(1, length - 1):
        phrase = _longer(phrase[: len(code) - k], hashed[k:])
        whole = whole[: len(code) - k] & (code[k:] != rest)
    known = whole & frequent.holds(phrase)
    at = np.flatnonzero(known[:count])
    last = np.where(known[at + 1], code[at + length - 1], rest)
    prefix, size = code[at], len(names)
    steps = []
    for k in range(1, length - 1):  # number the prefixes densely, word by word
        pairs, prefix = np.unique(prefix * size + code[at + k], return_inverse=True)
        steps.append(pairs)
    entries, counts = np.unique(prefix * size + last, return_counts=True)
    owner = entries // size
    prefixes, first = np.unique(owner, return_index=True)
    parts: list[pa.Array] = []
    for pairs in reversed(steps):
        parts.insert(0, names.take(pa.array(pairs[prefixes] % size)))
        prefixes = pairs[prefixes] // size
    parts.insert(0, names.take(pa.array(prefixes)))
    joined = pc.binary_join_element_wise(*parts, " ") if len(parts) > 1 else parts[0]
    return joined, names.take(pa.array(entries % size)), counts, np.append(first, len(entries))


def _stripes(docs: DataFrame, length: int, frequent: Frequent | None) -> DataFrame:
    """``grp, prefix, part, stripe`` of all texts; ``part`` is above 0 where a prefix is divided."""
    names = ["grp", "prefix", "part", "stripe"]
    kind = pa.map_(pa.string(), pa.int64())
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def rows(group: str, chunk: bytes) -> Iterator[pa.RecordBatch]:
        known = shared.value
        prefixes, nexts, counts, starts = count_stripes(group, chunk, length, known)
        stripes = pa.MapArray.from_arrays(pa.array(starts, pa.int32()), nexts, pa.array(counts, pa.int64()))
        hot = pa.array([p for g, p in known.hot if g == group] if known else [""], pa.string())
        divided = pc.is_in(prefixes, hot)
        keep = pc.invert(divided)
        kept, parts = prefixes.filter(keep), []
        for at in np.flatnonzero(divided.to_numpy(zero_copy_only=False)).tolist():
            slices: dict[int, list[tuple[str, int]]] = {}
            for word, n in stripes[at].as_py():
                slices.setdefault(zlib.crc32(word.encode()) % PARTS + 1, []).append((word, n))
            parts += [(prefixes[at].as_py(), part, entries) for part, entries in slices.items()]
        zeros = pa.array(np.zeros(len(kept), np.int32))
        yield pa.RecordBatch.from_arrays([pa.array([group] * len(kept), pa.string()), kept, zeros, stripes.filter(keep)], names)
        if parts:
            prefix, part, entries = zip(*parts, strict=True)
            columns = [pa.array([group] * len(part)), pa.array(prefix), pa.array(part, pa.int32()), pa.array(entries, kind)]
            yield pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, texts = batch.column("grp"), batch.column("text")
            for group in groups.unique().to_pylist():
                for chunk in _chunks(texts.filter(pc.equal(groups, group))):
                    yield from rows(group, chunk)

    return docs.mapInArrow(run, "grp string, prefix string, part int, stripe map<string,long>")


def _added(stripes: DataFrame, least: int) -> DataFrame:
    """``grp, prefix, next, n``: the stripes of each prefix added elementwise.

    Entries below ``least`` join the rest, whose ``next`` is null; it can have several rows.
    """
    place = ["grp", "prefix", "part"]
    entries = stripes.repartition(*place).select(*place, F.explode("stripe").alias("next", "n"))
    added = entries.groupBy(*place, "next").agg(F.sum("n").alias("n"))
    kept = F.when((F.col("n") >= least) & (F.col("next") != REST), F.col("next"))
    return stored(added.groupBy(*place, kept.alias("following")).agg(F.sum("n").alias("n")).select("grp", "prefix", F.col("following").alias("next"), "n"))


def _phrase() -> Column:
    return F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))


def _frequent(counted: DataFrame, words: int) -> Frequent:
    """What the next pass needs to know of the phrases in ``counted``; ``words`` counts all text."""
    phrases = counted.where("next is not null").select("grp", _phrase().alias("phrase"), "n")
    size = 1 << 10
    while size < min(phrases.count() * BITS_EACH, MOST_BITS):
        size *= 2

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column("grp").unique().to_pylist():
                phrase = batch.column("phrase").filter(pc.equal(batch.column("grp"), group))
                split = pc.split_pattern(phrase, " ")
                length = pc.list_value_length(split)[0].as_py()
                hashed = _word_hashes(group, split.flatten()).reshape(-1, length)
                value = hashed[:, 0]
                for k in range(1, length):
                    value = _longer(value, hashed[:, k])
                at = np.unique(value & np.uint64(size - 1))
                bits = np.uint64(1) << (at & np.uint64(63))
                cell = pa.array((at >> np.uint64(6)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([cell, pa.array(bits.view(np.int64))], ["cell", "bits"])

    rows = phrases.mapInArrow(cells, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[rows.column("cell").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    hot = phrases.where(F.col("n") >= max(words * HOT_SHARE, 1)).select("grp", "phrase").collect()
    return Frequent(bits, frozenset((r.grp, r.phrase) for r in hot))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a a / (left right)), exact for counts up to ten to the fifteenth."""
    a, left, right = (c.cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _cut(phrases: DataFrame, counts: Sequence[DataFrame], length: int) -> DataFrame:
    """``grp, phrase, a, l, r, score``: each phrase of ``length`` words at its weakest cut."""
    words, cuts = F.split("phrase", " "), []
    for k in range(1, length):
        parts = (("l", k, F.slice(words, 1, k)), ("r", length - k, F.slice(words, k + 1, length - k)))
        for side, size, part in parts:
            count = counts[size - 1].select("grp", F.col("phrase").alias(f"_{side}"), F.col("n").alias(f"{side}{k}"))
            phrases = phrases.withColumn(f"_{side}", F.array_join(part, " ")).join(count, ["grp", f"_{side}"]).drop(f"_{side}")
        left, right = F.col(f"l{k}"), F.col(f"r{k}")
        cuts.append(F.struct(_score(F.col("a"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    weakest = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    return phrases.select("grp", "phrase", "a", weakest.alias("cut")).select("grp", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame, least: int = 10, percent: int = 50, top: int = 2000, longest: int = 3, group: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each group: ``grp, rank, phrase, a, l, r, n, score``.

    A phrase of two to ``longest`` words within a piece counts from ``least``
    occurrences ``a``. It is as strong as its weakest cut into parts of ``l`` and
    ``r`` occurrences: 1,000,000 a a / (l r), rounded down; the shortest first part
    decides ties. Phrases are left out if a longer one that has them, with
    ``least`` occurrences or more, occurs at least ``percent`` per cent as often.
    ``n`` counts all words of the group. Null texts have no words; a null group
    is ``und``. Equal scores stand by ``a``, then by phrase.
    """
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("grp"), F.col(text).alias("text"))
    levels = [_added(_stripes(texts, 1, None), least)]
    totals = stored(levels[0].groupBy("grp").agg(F.sum("n").alias("n")))
    words = totals.agg(F.sum("n")).first()[0] or 0
    for length in range(2, longest + 1):
        levels.append(_added(_stripes(texts, length, _frequent(levels[-1], words)), least))
    counts = [level.where("next is not null").select("grp", _phrase().alias("phrase"), "n") for level in levels]

    found = []
    for length in range(2, longest + 1):
        kept = counts[length - 1].withColumnRenamed("n", "a")
        if length < longest:
            # a longer phrase is at most as frequent as those inside it, so one more word is enough
            after = levels[length].where("next is not null").select("grp", F.col("prefix").alias("phrase"), "n")
            before = counts[length].select("grp", F.regexp_replace("phrase", "^[^ ]+ ", "").alias("phrase"), "n")
            longer = after.union(before).groupBy("grp", "phrase").agg(F.max("n").alias("more"))
            kept = kept.join(longer, ["grp", "phrase"], "left").where(f"more is null or 100 * more < {int(percent)} * a").drop("more")
        found.append(_cut(kept, counts, length))

    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # the best of many parts first, so that no task orders all phrases of a group
    part = Window.partitionBy("grp", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*best)
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    chosen = every.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    chosen = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return chosen.join(totals, "grp").select("grp", "rank", "phrase", "a", "l", "r", "n", "score")
