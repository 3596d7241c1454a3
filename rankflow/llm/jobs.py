"""Ready-made runs of the text operators on stored tables.

Each function takes ``(spark, input_dir)``, where the folder holds
``<table>.parquet``, and returns one small row per document, vector or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.decontaminate import item_windows, match_passages, words_hit
from rankflow.llm.html_text import render_pages
from rankflow.llm.manifest import build_manifest, folded, row_digest, witness_digest
from rankflow.llm.mixing import capped_targets, mix_to_targets, word_count
from rankflow.llm.near_duplicates import near_duplicate_groups
from rankflow.llm.personal_data import KINDS, find_personal_data, learn_field
from rankflow.llm.phrases import collocations
from rankflow.llm.repeats import remove_repeats
from rankflow.llm.shards import row_size, shard_by_bytes
from rankflow.llm.store import stored
from rankflow.llm.toxicity import fit_severity, grade_severity
from rankflow.llm.vectors import near_duplicate_vectors
from rankflow.llm.word_classes import fit_classes, score_texts
from rankflow.sources.tables import input_path


def table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(input_dir, name))


def benchmark_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words of each document that belong to a benchmark passage of ten words, and the items concerned."""
    windows = item_windows(table(spark, input_dir, "benchmark"))
    found = match_passages(table(spark, input_dir, "documents"), windows)
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["items"]))))
    return found.withColumns({"found": items, "n_hit": words_hit()}).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("found").cast("long").alias("n_items"),
        F.sha2(F.array_join("found", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_targets(docs: DataFrame) -> DataFrame:
    """Targets by weights 3, 1, 2 in turn, for half as many words again as there are, at most twice any source."""
    sizes = docs.groupBy("source").agg(F.sum(word_count()).alias("source_size"))
    return capped_targets(sizes, [3, 1, 2], share=1.5, cap=2)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = table(spark, input_dir, "documents")
    targets = stored(source_targets(docs))
    sized = mix_to_targets(docs, targets).select("doc_id", "source", word_count().alias("size"), "copies")
    goal = targets.withColumnRenamed("source", "of")
    return sized.join(goal, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    sharded = shard_by_bytes(table(spark, input_dir, "documents"), 40)
    return sharded.select(
        "doc_id",
        row_size().alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's probability under a class-based model that a fifth of the documents is held out of."""
    docs = table(spark, input_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = fit_classes(docs.where(~held_out))
    return score_texts(model, docs).select(
        F.col("id").alias("doc_id"),
        F.expr("crc32(cast(id as string)) % 5 = 1").alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Near-duplicate documents: sets of three-word sequences that share 85 per cent."""
    groups = near_duplicate_groups(table(spark, input_dir, "documents"), shingle=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def vector_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Near-duplicate embeddings of one label, at a cosine of 0.98 or more."""
    groups = near_duplicate_vectors(table(spark, input_dir, "embeddings"), cosine=0.98)
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    left = remove_repeats(table(spark, input_dir, "documents"), width=50)
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_severity(spark: SparkSession, input_dir: str) -> DataFrame:
    """How toxic each document is, by a model of the labelled ones."""
    docs = table(spark, input_dir, "documents")
    labelled = docs.select("doc_id", "text").join(table(spark, input_dir, "labels").select("doc_id", "toxic"), "doc_id")
    return grade_severity(fit_severity(labelled), docs).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return render_pages(table(spark, input_dir, "pages")).select("page_id", "url", "text")


def document_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """A Merkle manifest of the documents by language, and whether each row still leads to its root.

    To show that changes are noticed, a seventh of the rows is verified with one
    character more in ``n_chars`` than the manifest was built from.
    """
    docs = table(spark, input_dir, "documents")
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = row_digest([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in names])
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", row_digest([F.col(c) for c in names]).alias("leaf"), F.when(tampered, changed).alias("changed"))
    rows, root = build_manifest(leaves, "lang", "doc_id")
    checked = rows.withColumn("folded_root", folded(F.coalesce("changed", "leaf")))
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(root).cast("string").alias("root"),
        witness_digest().alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"),
    )


def document_phrases(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations(table(spark, input_dir, "documents")).withColumnRenamed("grp", "lang")


def document_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Personal data in every document: how much the patterns match of each kind, and all spans found."""
    docs = table(spark, input_dir, "documents")
    found = find_personal_data(docs, learn_field(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    every = F.flatten(F.array(*(F.array_sort(of_kind(F.concat("base", "added"), k)) for k in KINDS)))
    return found.select(
        F.col("id").alias("doc_id"),
        *(F.size(of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(every).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
