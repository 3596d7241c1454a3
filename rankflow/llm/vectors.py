"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length 1, so that cosine and distance order pairs
alike. Each table projects them on several random directions, cuts the
projections into cells, and takes the cells together as a bucket. The number
of directions grows with the logarithm of the number of vectors, which keeps
buckets small, and the number of tables follows from the recall wanted at the
threshold. Vectors that share a bucket are compared exactly, in blocks. A pair
counts in its first common table only, so links are counted without being
listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.components import connected_components
from rankflow.llm.hashing import mixed
from rankflow.llm.store import stored

#: Cell width in units of a scaled vector's length.
CELL = 1.6
#: Most vectors of one bucket in a block, and rows compared by one task.
BLOCK, TASK_ROWS = 512, 20_000


def same_cell(distance: float) -> float:
    """Chance that one projection puts two points at this distance in one cell."""
    r = CELL / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_sizes(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Directions per table and tables, for this many vectors."""
    directions = max(4, math.ceil(math.log(max(vectors, 2)) / -math.log(same_cell(1.0))))
    together = same_cell(math.sqrt(2 - 2 * cosine)) ** directions
    return directions, math.ceil(math.log(1 - recall) / math.log(1 - together))


def _unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        units: list[bytes | None] = []
        for vector in batch["vector"]:
            v = np.array([] if vector is None else vector, float)
            largest = np.abs(v).max(initial=0.0)
            good = np.isfinite(largest) and largest > 0
            v = v / largest if good else v
            units.append((v / np.sqrt(v @ v)).tobytes() if good else None)
        yield batch[["id", "label"]].assign(unit=units)


def _buckets(directions: int, tables: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys: list = [None] * len(batch)
            lengths = batch["unit"].map(len).to_numpy()
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                units = np.stack([np.frombuffer(u) for u in batch["unit"].iloc[rows]])
                random = np.random.default_rng(units.shape[1])
                plan = random.standard_normal((units.shape[1], directions * tables))
                cells = np.floor(units @ plan / CELL + random.random(directions * tables)).astype(np.int64)
                key = np.arange(tables, dtype=np.uint64) + np.uint64(length)
                key = mixed(key ^ mixed(batch["label"].to_numpy(np.int64)[rows].view(np.uint64))[:, None])
                for part in np.moveaxis(cells.reshape(len(rows), tables, directions), 2, 0):
                    key = mixed(key * np.uint64(31) + part.view(np.uint64))
                for row, own in zip(rows, key.view(np.int64), strict=True):
                    keys[row] = own
            yield batch[["id", "copies", "unit"]].assign(buckets=keys)

    return run


def _compare(cosine: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, _, i, j), block in rows.groupby(["bucket", "table", "i", "j"], sort=False):
            one, two = (block, block) if i == j else (block[block["part"] == i], block[block["part"] == j])
            if len(block) < 2 or not len(one) or not len(two):
                continue
            units = [np.stack([np.frombuffer(u) for u in side["unit"]]) for side in (one, two)]
            a, b = np.nonzero(units[0] @ units[1].T >= cosine)
            ids, partners = one["id"].to_numpy(), two["id"].to_numpy()
            keep = ids[a] < partners[b] if i == j else np.ones(len(a), bool)
            a, b = a[keep], b[keep]
            if not len(a):
                continue
            keys = [np.stack(side["buckets"].to_list()) for side in (one, two)]
            table = int(block["table"].iloc[0])
            new = np.ones(len(a), bool)
            for earlier in range(table):
                new &= keys[0][a, earlier] != keys[1][b, earlier]
            a, b = a[new], b[new]
            copies = one["copies"].to_numpy(), two["copies"].to_numpy()
            x, y = ids[a], partners[b]
            links = pd.DataFrame({"id": np.r_[x, y], "links": np.r_[copies[1][b], copies[0][a]]}).groupby("id", as_index=False).sum()
            out.append(links.assign(root=links["id"].map(_roots(x, y))))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "links": [], "root": []}, dtype=np.int64)

    return run


def _roots(x: np.ndarray, y: np.ndarray) -> dict[int, int]:
    """The smallest id that each id of these pairs reaches through them."""
    ids, place = np.unique(np.r_[x, y], return_inverse=True)
    a, b = place[: len(x)], place[len(x) :]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == root).all():
            return dict(zip(ids.tolist(), ids[root].tolist(), strict=True))
        root = after


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, recall: float = 0.999, id_column: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``id, n_links, component_id`` for every vector with a non-null id.

    Two vectors are linked if their labels are equal and their cosine, in
    double precision, is at least ``cosine``; ``recall`` is the chance that a
    pair right at the threshold is found. Vectors without a label, of length
    zero, or with null or non-finite components are linked with nothing, as
    are vectors of different dimensions. Equal vectors are compared once. Ids
    are expected to be unique.
    """
    source = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")).where("id is not null")
    units = stored(source.mapInPandas(_unit, "id long, label long, unit binary"))
    usable = units.where("label is not null and unit is not null")
    nodes = stored(usable.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    directions, tables = table_sizes(nodes.count(), cosine, recall)
    hashed = stored(nodes.mapInPandas(_buckets(directions, tables), "id long, copies long, unit binary, buckets array<long>"))

    places = hashed.select("id", F.posexplode("buckets").alias("table", "bucket"))
    full = places.groupBy("bucket", "table").agg(F.count("*").alias("k")).where("k > 1")
    blocks = F.ceil(F.col("k") / BLOCK)
    places = places.join(full, ["bucket", "table"]).select("id", "table", "bucket", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("part"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    places = places.withColumn("other", other)
    places = stored(places.select("id", "table", "bucket", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))
    tasks = places.count() // TASK_ROWS + 1
    groups = places.join(hashed, "id").groupBy(F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(tasks)))
    found = stored(groups.applyInPandas(_compare(cosine), "id long, links long, root long"))

    joined = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    node = nodes.join(links, "id", "left").join(joined, "id", "left").select(
        "label", "unit", F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.coalesce("component", "id")
    ).toDF("label", "unit", "n_links", "component_id")
    return units.join(node, ["label", "unit"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
