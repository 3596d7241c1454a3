"""All stages of the corpus pipeline on small documents. All texts are made up for the test."""

import random

import corpus_pipeline

CLASHING = ["n_words", "matches", "copy", "copies", "shard", "slot", "id", "grade"]


def _write(spark, folder, rows):
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame([(*r, *CLASHING) for r in rows], schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int("foulword" in (r[1] or ""))) for r in rows if r[0] % 2]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def _rows():
    rng = random.Random(7)
    words = [f"w{a}{b}" for a in "abcdefgh" for b in "ijklmnop"]
    rows = [(i, " ".join(rng.choices(words, k=60)), rng.choice(["a", "b", None])) for i in range(300)]
    rows += [(300 + i, " ".join(["foulword"] * 20 + rng.choices(words, k=20)), "a") for i in range(60)]
    rows += [(400 + i, rows[i][1], "b") for i in range(20)]  # exact copies
    rows += [(500 + i, f"{' '.join(rng.choices(words, k=40))} one two three four five six seven eight nine ten", "a") for i in range(100, 110)]
    return [*rows, (900, None, "a"), (901, "", None)]


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path):
    _write(spark, tmp_path, _rows())
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{tmp_path}/stage{k}")
        before, docs = {r.doc_id for r in docs.collect()}, spark.read.parquet(f"{tmp_path}/stage{k}")
        gone = before - {r.doc_id for r in docs.collect()}
        dropped = {"toxicity": range(300, 360), "near_duplicates": range(400, 420), "benchmark_decontamination": range(600, 610)}.get(name)
        if dropped is not None:
            assert (sorted(gone - set(dropped)), sorted(set(dropped) - gone)) == ([], []), name
        assert {tuple(r[c] for c in CLASHING) for r in docs.collect()} == {tuple(CLASHING)}, name
    final = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert final.count() == docs.count()
    assert {(r.input_shard, r.input_slot, r.copies) for r in final.collect()} == {("shard", "slot", "copies")}


def test_no_documents(spark, tmp_path):
    _write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
