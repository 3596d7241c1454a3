"""Shards of near-equal bytes, by a histogram sort.

Rows are ordered by a hash of their text and then of their id. The cuts
between shards are found by counting: each round adds up the exact bytes in
equal slices of the key range around every open cut, then narrows the cut to
the slice that holds its target, until a slice weighs less than the
tolerance. Only these counts reach the driver. The rows themselves move once.

Equal texts share a key prefix, so they stay in one shard unless keeping them
together would unbalance it by more than the tolerance; a text that fills a
third of the table is cut by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.store import stored

#: Most histogram slices that one counting round brings to the driver.
SLICES = 1 << 15
#: Leading key bits under which a row looks up the cuts near it.
LOOKUP_BITS = 12
#: Runs of a shard, at least, and the bytes that one run holds at most, give or take a cut's error.
LEAST_RUNS, RUN_BYTES = 16, 1 << 30
ROW_BYTES = 16
KEY_BITS = 128
HALF = 1 << 63


def row_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) plus a fixed cost per row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shard_by_bytes(
    rows: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text: str = "text",
    tolerance: float = 0.01,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Adds ``shard`` (0 to ``shards - 1``) and ``slot`` to every row.

    ``slot`` numbers the rows of a shard from 0 without gaps, in key order.
    A shard is made of runs of about ``run_bytes`` or less that are sorted
    apart from each other, so what one task sorts does not grow with the
    table. ``tolerance`` is the accepted error of a cut as a share of a
    shard's bytes; a cut never falls inside a row.

    Null texts and ids are ordinary values. Rows that repeat both id and text
    stay together. An empty table gives an empty table. Columns named
    ``shard`` or ``slot`` in the input are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    high, low = F.xxhash64(F.col(text)), F.xxhash64(F.col(id_column), F.lit("id"))
    keys = stored(rows.select(high.alias("high"), low.alias("low"), row_size(text).alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    runs_per_shard = max(LEAST_RUNS, -(-total // (shards * run_bytes)))
    cuts = _cuts(keys, total, shards * runs_per_shard, min(tolerance * runs_per_shard, 0.5))
    place = _runs(keys.sparkSession, cuts)

    run = F.col("base") + F.size(F.filter("cuts", lambda c: c <= F.struct("high", "low")))
    nearby = F.shiftright("high", 64 - LOOKUP_BITS) == F.col("slice")
    counted = keys.join(F.broadcast(place), nearby).groupBy(run.alias("run")).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(F.floor(F.col("run") / runs_per_shard)).orderBy("run")
    first = counted.select("run", (F.sum("n").over(earlier) - F.col("n")).alias("first"))

    plain = [F.col(f"row.`{f.name}`") for f in rows.schema if f.dataType.typeName() not in ("map", "variant")]
    in_run = Window.partitionBy("run").orderBy("high", "low", F.xxhash64(*plain))
    return (
        rows.select(F.struct("*").alias("row"), high.alias("high"), low.alias("low"))
        .join(F.broadcast(place), nearby)
        .select("row", "high", "low", run.alias("run"))
        .withColumn("number", F.row_number().over(in_run))
        .join(F.broadcast(first), "run")
        .select(
            *[F.col(f"row.`{c}`") for c in kept],
            F.floor(F.col("run") / runs_per_shard).cast("int").alias("shard"),
            (F.col("first") + F.col("number") - 1).cast("long").alias("slot"),
        )
    )


def _cuts(keys: DataFrame, total: int, runs: int, tolerance: float) -> list[int]:
    """``runs - 1`` ascending key positions that cut the bytes into equal runs.

    A position is the 128-bit number of ``high`` and ``low``, each moved up
    to start at 0.
    """
    # an open slice, by its first position: bytes before it and the targets in it
    open_slices = {0: (0, [total * k // runs for k in range(1, runs)])} if total else {}
    texts: dict[int, tuple[int, list[int]]] = {}  # open slices that one text fills, to be cut by id
    depth, done = 0, []
    while open_slices or texts:
        if not open_slices:
            open_slices, texts, depth = texts, {}, 64
        step = max(1, (SLICES // len(open_slices)).bit_length() - 1)
        deeper = min(depth + step, 64 if depth < 64 else KEY_BITS)
        width = 1 << (KEY_BITS - deeper)
        found: dict[int, list[tuple]] = {start: [] for start in open_slices}
        for slice_ in _slice_bytes(keys, list(open_slices), depth, deeper):
            found[slice_[0] >> (KEY_BITS - depth) << (KEY_BITS - depth)].append(slice_)
        narrowed = {}
        for start, (before, targets) in open_slices.items():
            for at, size, text, one_key in sorted(found[start]):
                inside = [t for t in targets if before <= t < before + size]
                if not inside or one_key or size <= tolerance * total / runs:
                    done += [at if t - before <= before + size - t else at + width for t in inside]
                elif text is not None and deeper <= 64:
                    texts[text] = (before, inside)
                else:
                    narrowed[at] = (before, inside)
                before += size
        open_slices, depth = narrowed, deeper
    return sorted(done)


def _slice_bytes(keys: DataFrame, starts: list[int], depth: int, deeper: int) -> list[tuple]:
    """Start and exact bytes of each slice of ``deeper`` leading bits that lies in an open slice.

    Also gives the first position of the slice's text if it holds only one,
    and whether it holds only one key.
    """
    if depth:
        opened = keys.sparkSession.createDataFrame([_pair(s) for s in starts], "high long, low long")
        names = _leading(depth)
        opened = opened.select(*(c.alias(n) for c, n in zip(names, ("p", "q"), strict=True)))
        keys = keys.select("*", *(c.alias(n) for c, n in zip(names, ("p", "q"), strict=True)))
        keys = keys.join(F.broadcast(opened), ["p", "q"], "left_semi").drop("p", "q")
    p, q = _leading(deeper)
    one_text = F.min("high") == F.max("high")
    rows = keys.groupBy(p.alias("p"), q.alias("q")).agg(
        F.sum("size").alias("size"),
        F.when(one_text, F.min("high")).alias("text"),
        (one_text & (F.min("low") == F.max("low"))).alias("one_key"),
    )
    out = []
    for r in rows.collect():
        start = (r.p << (64 - deeper)) + HALF << 64 if deeper <= 64 else (r.p + HALF << 64) + (r.q << (KEY_BITS - deeper)) + HALF
        out.append((start, r["size"], None if r.text is None else r.text + HALF << 64, r.one_key))
    return out


def _leading(bits: int) -> tuple[Column, Column]:
    """The leading bits of a key, as one number for each half."""
    if bits <= 64:
        return F.shiftright("high", 64 - bits), F.lit(0).cast("long")
    return F.col("high"), F.shiftright("low", KEY_BITS - bits)


def _pair(position: int) -> tuple[int, int]:
    return (position >> 64) - HALF, (position & ((1 << 64) - 1)) - HALF


def _runs(spark, cuts: list[int]) -> DataFrame:
    """For each slice of the key range, the run it starts in and the cuts inside it."""
    shift = KEY_BITS - LOOKUP_BITS
    inside: list[list[int]] = [[] for _ in range(1 << LOOKUP_BITS)]
    for cut in cuts:
        if cut >> shift < len(inside):
            inside[cut >> shift].append(cut)
    rows, base = [], 0
    for number, own in enumerate(inside):
        rows.append((number - len(inside) // 2, base, [_pair(c) for c in own]))
        base += len(own)
    return spark.createDataFrame(rows, "slice long, base long, cuts array<struct<high:long,low:long>>")
