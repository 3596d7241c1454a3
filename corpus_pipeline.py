"""Prepares a training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, input_dir)`` and returns what it keeps; the
result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.decontaminate import item_windows, match_passages
from rankflow.llm.jobs import source_targets, table
from rankflow.llm.mixing import mix_to_targets
from rankflow.llm.near_duplicates import near_duplicate_groups
from rankflow.llm.shards import shard_by_bytes
from rankflow.llm.store import stored
from rankflow.llm.toxicity import fit_severity, without_toxic


def guarded(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents with neutral names for columns that no stage reads, and how to select the columns back.

    The operators name their own columns, which could otherwise replace some of the input.
    """
    names = {c: c if c in ("doc_id", "text", "source") else f"_input_{k}" for k, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(new).alias(c) for c, new in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by a model of the labelled ones."""
    labels = table(spark, input_dir, "labels").select("doc_id", "toxic")
    labelled = table(spark, input_dir, "documents").select("doc_id", "text").join(labels, "doc_id")
    return without_toxic(fit_severity(labelled), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that shares 80 per cent of its five-word sequences."""
    groups = near_duplicate_groups(docs, shingle=5, percent=80)
    return docs.join(groups.where("id <> component_id").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents without any ten consecutive words of a benchmark item."""
    docs, columns = guarded(docs)
    found = match_passages(docs, item_windows(table(spark, input_dir, "benchmark")))
    return found.where(F.size("matches") == 0).select(columns)


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    docs, columns = guarded(docs)
    mixed = mix_to_targets(docs, stored(source_targets(docs))).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(columns)


def shard(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """The corpus in 40 shards of near-equal bytes, each row with its ``shard`` and ``slot``.

    Input columns of these two names are kept as ``input_shard`` and ``input_slot``.
    """
    return shard_by_bytes(docs.withColumnsRenamed({"shard": "input_shard", "slot": "input_slot"}), 40)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("source_mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``input_dir``."""
    docs = table(spark, input_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, input_dir))
    return STAGES[-1][1](spark, docs, input_dir)
