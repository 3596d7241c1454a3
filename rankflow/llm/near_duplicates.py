"""Near-duplicate documents by one-permutation MinHash.

One hash of each word shingle serves all signature positions: its leading
bits choose a bin, and a bin keeps its smallest hash. Empty bins copy a full
one chosen by a fixed random order of bins for each (optimal densification).
Bands of the signature are buckets. Each pair is confirmed on the full sets.

In a bucket every document is first compared with one centre, which settles
large families of copies in linear time. The centre is the document that meets
the most others over all its buckets: of many edited copies, that is the one
closest to what they share. Buckets whose documents are then still in different
groups are searched exactly: every document outside the bucket's largest group
is compared with all others, first on short signatures. Documents that may resemble
each other form families, and each family is searched once more on full sets.
Both searches run in cells of bounded size and return only links that join what
was apart, so pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.components import connected_components
from rankflow.llm.hashing import mixed, shingle_set
from rankflow.llm.store import stored

#: 42 bands of 6 bins: of pairs at similarity 0.8, about 1 in 300,000 is missed; at 0.85, 1 in 400 million.
#: Of pairs at 0.4, which need no comparison, 16 per cent meet.
BANDS, ROWS, BINS = 42, 6, 256
#: Shingles in one block of a bucket's documents; a cell of the search holds two blocks. Each document counts as so many more.
BLOCK, EACH = 200_000, 100
#: Up to so many ids (64 MB) are sent to the texts; with more, the texts are shuffled to them.
SENT_IDS = 8_000_000
#: For each bin, the order in which it looks for a full one.
ORDERS = np.argsort(mixed(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The densified one-permutation MinHash of a sorted, non-empty set."""
    width = 64 - BINS.bit_length() + 1
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(width)
    first = np.searchsorted(shingles, edges)
    smallest = shingles[np.minimum(first, len(shingles) - 1)]
    full = (first < len(shingles)) & (smallest >> np.uint64(width) == np.arange(BINS, dtype=np.uint64))
    empty = np.flatnonzero(~full)
    source = np.arange(BINS)
    source[empty] = ORDERS[empty, np.argmax(full[ORDERS[empty]], axis=1)]
    return smallest[source]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    bands = signature(shingles)[: BANDS * ROWS].reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        key = mixed(key * np.uint64(31) + column)
    return key.view(np.int64)


def _sketches(shingle: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, shingle) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "n": [len(s) for s in sets],
                    "x": [int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0 for s in sets],
                    "y": [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets],
                    "bands": [band_keys(s) if len(s) else None for s in sets],
                }
            )

    return run


def _shingles(shingle: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(t, shingle).tobytes() for t in batch["text"]]})

    return run


def _signatures(shingle: int):
    """One byte of each signature value, and how many of its bins hold a hash of their own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, shingle) for t in batch["text"]]
            signed = [mixed(signature(s)).astype(np.uint8).tobytes() for s in sets]
            own = [len(np.unique(s >> np.uint64(64 - BINS.bit_length() + 1))) for s in sets]
            yield pd.DataFrame({"id": batch["id"], "signed": signed, "own": own})

    return run


def _possible(percent: int):
    """Links of a cell between documents of different groups that may be similar; enough to connect all such.

    Equal signature bytes estimate the similarity. A pair is given up only if the
    estimate is six standard deviations too low: one similar pair in a billion.
    """
    least = percent / 100

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        signed = np.stack([np.frombuffer(s, np.uint8) for s in cell["signed"]])
        ids, own, group = (cell[c].to_numpy() for c in ("id", "own", "group"))

        def near(one: int) -> np.ndarray:
            equal = (signed == signed[one]).mean(1)
            error = np.sqrt(least * (1 - least) / np.minimum(own, own[one]))
            return (equal >= least - 6 * error) & (group != group[one])

        return _connecting(ids, np.arange(len(cell)), np.flatnonzero(~cell["inner"].to_numpy()), near)

    return run


def _connecting(ids: np.ndarray, part: np.ndarray, rows: np.ndarray, near: Callable[[int], np.ndarray]) -> pd.DataFrame:
    """Of the links from each of ``rows`` to the rows ``near`` it, those that join parts still apart."""
    part, links = part.copy(), []
    for one in rows:
        others = np.flatnonzero(near(one) & (part != part[one]))
        met, first = np.unique(part[others], return_index=True)
        links += [(ids[one], ids[others[at]]) for at in first]
        part[np.isin(part, met)] = part[one]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _confirmed(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                one, two = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                common = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.loc[keep, ["a", "b"]]

    return run


def near_duplicate_groups(docs: DataFrame, shingle: int, percent: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for every document with a non-null long id.

    Two documents are linked if their sets of ``shingle``-word sequences share
    at least ``percent`` per cent of their union. ``component_id`` is the
    smallest id that a document reaches by links, itself included. Texts
    without words are linked with nothing. If an id is repeated, its rows
    count as one document, which is linked to whatever any of them resembles.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    sketches = stored(texts.mapInPandas(_sketches(shingle), "id long, n long, x long, y long, bands array<long>"))
    # equal sets are one node: the smallest document that has the set
    nodes = stored(sketches.where("n > 0").groupBy("n", "x", "y").agg(F.min_by(F.struct("id", "bands"), "id").alias("first")).select("n", "x", "y", "first.id", "first.bands"))
    in_bands = nodes.select("id", "n", F.explode("bands").alias("key")).repartition("key")  # one shuffle for both uses below
    shared = in_bands.groupBy("key").agg(F.count("*").alias("k")).where("k > 1")
    buckets = stored(in_bands.join(shared, "key"))

    links = _links(texts, buckets, shingle, percent)
    same_set = sketches.where("n > 0").join(nodes.select("n", "x", "y", F.col("id").alias("node")), ["n", "x", "y"])
    repeated = sketches.groupBy("id").agg(F.count("*").alias("k")).where("k > 1").drop("k")
    copies = same_set.where("id <> node").join(repeated, "id", "left_semi").select(F.col("id").alias("a"), F.col("node").alias("b"))
    found = connected_components(links.union(copies))
    member = same_set.groupBy("id").agg(F.min("node").alias("node")).join(found.select(F.col("id").alias("node"), "component"), "node", "left")
    member = member.select("id", F.coalesce("component", "node").alias("component_id"))
    return (
        sketches.groupBy("id").agg(F.max("n").alias("n_shingles"))
        .join(member, "id", "left")
        .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )


def _links(texts: DataFrame, buckets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links that connect all similar documents that share a bucket."""
    met = buckets.groupBy("id").agg(F.sum("k").alias("met"))
    order = F.struct(-F.col("met"), F.col("id"))
    centres = buckets.join(met, "id").groupBy("key").agg(F.min_by(F.struct("id", "n"), order).alias("c"))
    sizes = F.greatest("n", "c.n") * percent <= F.least("n", "c.n") * 100
    pairs = buckets.join(centres, "key").where((F.col("id") != F.col("c.id")) & sizes)
    pairs = stored(pairs.select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b")).distinct())
    links = stored(_confirm(pairs, texts, shingle, percent))

    group = F.coalesce("component", "id").alias("group")
    placed = stored(buckets.join(connected_components(links), "id", "left").select("key", "id", "n", group))
    compared = placed.groupBy("key").agg(F.count("*").alias("k")).where("k = 2")  # by the centre
    cells = stored(_cells(placed.join(compared, "key", "left_anti")))
    signed = _only(texts, cells.select("id")).mapInPandas(_signatures(shingle), "id long, signed binary, own long")
    alike = cells.join(signed, "id").groupBy("key", "cell").applyInPandas(_possible(percent), "a long, b long")
    families = connected_components(alike)
    families = families.union(families.select("component", "component").distinct()).withColumnRenamed("component", "key")
    cells = stored(_cells(stored(families.join(placed.select("id", "n", "group").distinct(), "id").select("key", "id", "n", "group"))))
    sets = _only(texts, cells.select("id")).mapInPandas(_shingles(shingle), "id long, shingles binary")
    return links.union(stored(cells.join(sets, "id").groupBy("key", "cell").applyInPandas(_joining(percent), "a long, b long")))


def _cells(placed: DataFrame) -> DataFrame:
    """``key, cell, id, group, inner``: what to compare in buckets that hold several groups.

    ``inner`` documents are in the bucket's largest group. Any two documents of
    a bucket that are not both inner meet in a cell. Of buckets that hold the
    same documents, one is enough.
    """
    digest, load = F.xxhash64("id"), F.sum(F.col("n") + EACH).alias("load")
    groups = placed.groupBy("key", "group").agg(
        F.count("*").alias("k"), load, F.bit_xor(digest).alias("x"), F.sum(F.shiftright(digest, 24)).alias("y")
    )
    mixed_ = groups.groupBy("key").agg(
        F.max_by(F.struct("group", "load"), F.struct("k", "group")).alias("most"),
        *(F.sum(c).alias(c) for c in ("k", "load", "y")), F.bit_xor("x").alias("x"), F.count("*").alias("groups"),
    ).where("groups > 1")
    blocks = F.ceil(F.col("most.load") / BLOCK).alias("inners"), F.ceil((F.col("load") - F.col("most.load")) / BLOCK).alias("outers")
    searched = mixed_.select("k", "x", "y", F.struct("key", F.col("most.group").alias("most"), *blocks).alias("b"))
    searched = searched.groupBy("k", "x", "y").agg(F.min_by("b", "b.key").alias("b")).select("b.*")

    inner = F.col("group") == F.col("most")
    rows = placed.join(searched, "key").withColumn("inner", inner)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.when(inner, F.col("inners")).otherwise(F.col("outers"))))
    # inner blocks count down from -1, the others up from 0
    cells = F.expr("""
        if(inner,
           transform(sequence(0L, outers - 1), o -> struct(-1 - block as i, o as j)),
           concat(transform(sequence(0L, inners - 1), m -> struct(-1 - m as i, block as j)),
                  transform(filter(sequence(0L, outers - 1), o -> o <> block), o -> struct(least(o, block) as i, greatest(o, block) as j))))
    """)
    return rows.select("key", F.explode(cells).alias("cell"), "id", "group", "inner")


def _joining(percent: int):
    """Searches a cell for links between groups; each link returned joins two that were apart."""

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"]]
        ids, sizes = cell["id"].to_numpy(), np.array([len(s) for s in sets])
        values, flat = np.unique(np.concatenate(sets), return_inverse=True)
        owner, ends = np.repeat(np.arange(len(sets)), sizes), np.cumsum(sizes)

        def near(one: int) -> np.ndarray:
            held = np.zeros(len(values), bool)
            held[flat[ends[one] - sizes[one] : ends[one]]] = True
            common = np.bincount(owner[held[flat]], minlength=len(sets))
            return 100 * common >= percent * (sizes + sizes[one] - common)

        return _connecting(ids, cell["group"].to_numpy(), np.flatnonzero(~cell["inner"].to_numpy()), near)

    return run


def _only(texts: DataFrame, ids: DataFrame) -> DataFrame:
    ids = stored(ids.distinct())
    return texts.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "id", "left_semi")


def _confirm(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    sets = stored(_only(texts, ids).mapInPandas(_shingles(shingle), "id long, shingles binary"))
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInPandas(_confirmed(percent), "a long, b long")
