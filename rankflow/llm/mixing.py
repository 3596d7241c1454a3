"""Mixes sources to target weights by dependent rounding of copy counts.

Every document of a source should be taken the same, usually fractional,
number of times. The whole part is certain. The fractions are rounded in
pairs: words are moved at random from one document's share to another's until
one of the two is 0 or 1, which keeps the source's total exact and every
document's expected share unchanged. Groups of documents are rounded apart
from each other and leave at most one open share each; these meet in a tree
of further groups until one is left, so only that one document's words can
separate a source from its target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.store import stored

#: Documents, and open shares further up, that one group rounds.
GROUP = 10_000
NEARLY = 1e-9


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    The sources, in code-point order with null last, take the ``weights`` in
    turn and share ``share`` times all sizes by them. No target exceeds
    ``cap`` times its source; what is cut off goes to the others by weight,
    until none is above its cap.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    full = F.col("source_size") * float(cap)
    # the sources in the order in which they reach their caps as the common rate rises
    earlier = Window.orderBy(full / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum(full).over(earlier), F.lit(0.0))
    rate = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    rated = sizes.withColumn("weight", weight).withColumn("rate", rate)
    rated = rated.withColumn("below_cap", full >= F.col("rate") * F.col("weight"))
    common = F.min_by(F.when(F.col("below_cap"), F.col("rate")), F.when(F.col("below_cap"), full / F.col("weight")))
    return rated.withColumn("common", common.over(everything)).select(
        "source", "source_size", F.least(full, F.coalesce(F.col("common") * F.col("weight"), full)).alias("target")
    )


def _settle(shares: pd.DataFrame) -> pd.DataFrame:
    """Rounds all shares of a group but one, largest document first.

    Meeting the small documents last lets them absorb what a large one leaves.
    """
    shares = shares.sort_values(["size", "draw", "part"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
    size, share = shares["size"].to_numpy(float), shares["share"].to_numpy(float).copy()
    chance = shares["draw"].to_numpy().astype(np.uint64) / 2.0**64
    held = None
    for i in range(len(share)):
        if held is None:
            held = i
            continue
        a, b, x, y = size[held], size[i], share[held], share[i]
        up, down = min(a * (1 - x), b * y), min(a * x, b * (1 - y))
        words = up if chance[i] * (up + down) < down else -down
        share[held], share[i] = x + words / a, y - words / b
        for k in (held, i):
            if min(share[k], 1 - share[k]) < NEARLY:
                share[k] = round(share[k])
        open_ = [k for k in (held, i) if 0 < share[k] < 1]
        held = open_[0] if open_ else None
    return shares.assign(share=share)


def mix_to_targets(
    docs: DataFrame,
    targets: DataFrame,
    size: Column | None = None,
    id_column: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Adds ``copies``, how often the mix takes each document.

    ``targets`` has one row ``source, source_size, target`` per source; a
    source it lacks is not taken. ``size`` defaults to the number of words.
    Copies are the two whole numbers around ``target / source_size``, and the
    same on every run. Rows that repeat id, source and size are taken equally
    often. Null ids and sources are ordinary values. Documents without words
    do not move a total and are rounded each on its own. An input column
    named ``copies`` is replaced.
    """
    size = word_count() if size is None else size
    keys = ["part", "source", "size"]
    row = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("part"), F.col(source).alias("source"), size.alias("size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.select(F.col("source").alias("of"), rate.alias("rate"), F.floor(rate + NEARLY).alias("whole"))

    items = row.groupBy(*keys).agg(F.count("*").alias("rows")).join(rates, F.col("source").eqNullSafe(F.col("of")))
    fraction = F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))
    draw = F.xxhash64("part", "source", "size")
    items = items.select("part", "source", F.col("size").alias("own"), (F.col("size") * F.col("rows")).alias("size"), "whole",
                         F.when(fraction > NEARLY, fraction).otherwise(0.0).alias("share"), draw.alias("draw"))
    coin = (F.shiftright("draw", 11) + (1 << 52)) / float(1 << 53)
    items = items.withColumn("share", F.when(F.col("size") > 0, F.col("share")).otherwise((coin < F.col("share")).cast("double")))
    per_source = items.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    items = items.join(per_source, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    level = stored(items.withColumn("group", F.pmod(F.xxhash64("draw"), F.col("groups"))).drop("groups"))

    settled, groups = None, level.agg(F.max("group")).first()[0]
    while groups is not None:
        open_ = level.where("share > 0 and share < 1")
        rounded = stored(open_.groupBy("source", "group").applyInPandas(_settle, level.schema))
        done = level.where("share = 0 or share = 1")
        settled = done if settled is None else settled.union(done)
        level = rounded.withColumn("group", F.floor(F.col("group") / GROUP))
        if groups == 0:
            break
        groups //= GROUP
    if settled is None:
        settled = level
    else:
        settled = settled.union(level.withColumn("share", F.round("share")))
    copies = settled.select(*(F.col(a).alias(b) for a, b in (("part", "p"), ("source", "s"), ("own", "z"))), (F.col("whole") + F.col("share")).cast("int").alias("copies"))
    same = F.col("part").eqNullSafe(F.col("p")) & F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c != "copies"]
    return row.join(copies, same, "left").select(*kept, F.coalesce("copies", F.lit(0)).alias("copies"))
