"""Removes passages that an earlier document already has, by level-wise doubling.

Documents are first searched for short word windows that repeat. A short
window is taken only where its hash is the smallest around, which every
passage of the full width must contain at the same place, so nothing is lost
and few windows are stored. Windows that repeat are extended to twice their
length, to either side, and those that repeat again to the full width, where
every position near a survivor is compared exactly. Only texts that still
have survivors are read for that.

Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.hashing import window_hashes, word_hashes
from rankflow.llm.store import stored


def smallest_nearby(hashes: np.ndarray, span: int) -> np.ndarray:
    """Positions that hold the first smallest hash of some ``span`` neighbours."""
    if len(hashes) < span:
        return np.empty(0, np.int64)
    around = np.lib.stride_tricks.sliding_window_view(hashes, span)
    return np.unique(np.argmin(around, axis=1) + np.arange(len(around)))


def _short_windows(width: int):
    short = -(-width // 4)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: dict[str, list] = {"at": [], "short": [], "after": [], "before": []}
            for text in batch["text"]:
                words = word_hashes(text, fold_case=False)
                hashes, double = window_hashes(words, short), window_hashes(words, 2 * short)
                at = smallest_nearby(hashes, width - short + 1)
                last = len(double) - 1
                out["at"].append(at)
                out["short"].append(hashes[at].view(np.int64))
                # near an end only one extension fits; the other is then the same window
                out["after"].append(double[np.minimum(at, last)].view(np.int64))
                out["before"].append(double[np.clip(at - short, 0, last)].view(np.int64))
            yield pd.DataFrame({"id": batch["id"], "digest": batch["digest"], **out})

    return run


def _full_windows(width: int):
    reach = width - -(-width // 4)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for id_, digest, text, found in zip(batch["id"], batch["digest"], batch["text"], batch["found"], strict=True):
                hashes = window_hashes(word_hashes(text, fold_case=False), width)
                near = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(near, np.maximum(found - reach, 0), 1)
                np.add.at(near, np.minimum(found + 1, len(hashes)), -1)
                at = np.flatnonzero(np.cumsum(near[:-1]))
                yield pd.DataFrame({"id": id_, "digest": digest, "at": at, "window": hashes[at].view(np.int64)})

    return run


def _without_repeats(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, copy, starts in zip(*(batch.column(c).to_pylist() for c in ("text", "copy", "starts")), strict=True):
                words = (text or "").encode().split()
                gone = np.full(len(words), copy and len(words) >= width)
                for start in starts or ():
                    gone[start : start + width] = True
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g).decode())
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
            columns = [batch.column("id"), *map(pa.array, (n_words, n_removed, kept))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])

    return run


def _in_two_documents(windows: DataFrame, key: str) -> DataFrame:
    """The windows whose hash occurs under more than one id."""
    repeated = windows.groupBy(key).agg(F.min("id").alias("i"), F.max("id").alias("j")).where("i < j").select(key)
    return windows.join(repeated, key)


def remove_repeats(docs: DataFrame, width: int = 50, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_words, n_removed, kept``: each text without the passages of ``width`` words found under a smaller id.

    Words are runs of characters other than ASCII white space, compared as
    they are; ``kept`` joins the remaining ones with single spaces. All
    windows are judged on the input. Null texts have no words. Rows without
    an id keep their text and remove nothing elsewhere. ``width`` is at least 2.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.md5(F.col(text)).alias("digest"), F.col(text).alias("text"))
    # of equal texts only the smallest id is searched; the others repeat it whole
    first = stored(texts.where("id is not null and text is not null").groupBy("digest").agg(F.min("id").alias("id")))
    columns = "id long, digest string, at array<long>, short array<long>, after array<long>, before array<long>"
    windows = texts.where("id is not null").mapInPandas(_short_windows(width), columns)
    windows = windows.join(first, ["id", "digest"], "left_semi").withColumn("w", F.explode(F.arrays_zip("at", "short", "after", "before")))
    windows = stored(windows.select("id", "digest", "w.*"))

    doubled = _in_two_documents(windows, "short").select("id", "digest", "at", F.explode(F.array("after", "before")).alias("double"))
    survivors = _in_two_documents(doubled, "double").groupBy("id", "digest").agg(F.collect_set("at").alias("found"))
    full = texts.join(survivors, ["id", "digest"]).dropDuplicates(["id", "digest"])
    full = stored(full.mapInPandas(_full_windows(width), "id long, digest string, at long, window long"))
    earliest = full.groupBy("window").agg(F.min("id").alias("i"), F.max("id").alias("j")).where("i < j").select("window", "i")
    starts = full.join(earliest, "window").where("id > i").groupBy("id", "digest").agg(F.collect_list("at").alias("starts"))

    copies = texts.select("id", "digest").distinct().join(first.withColumnRenamed("id", "first"), "digest").where("id > first")
    changes = starts.withColumn("copy", F.lit(False)).unionByName(copies.select("id", "digest", F.lit(None).cast("array<long>").alias("starts"), F.lit(True).alias("copy")))
    judged = texts.join(changes, ["id", "digest"], "left").select("id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "starts")
    return judged.mapInArrow(_without_repeats(width), "id long, n_words long, n_removed long, kept string")
