from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string"


def test_stages_keep_clean_documents_and_drop_the_rest(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, folder), name)
        counts[name] = docs.count()
        if name != "tokens":
            assert docs.columns == before.columns
            # Whatever stays is as it was.
            assert docs.exceptAll(before.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(3)))).drop("copy")).count() == 0
        if name == "mix":
            assert docs.select("doc_id").distinct().count() == before.count()
    assert counts["language"] >= counts["near-duplicates"] >= counts["benchmark"] > 0
    assert counts["tokens"] == counts["mix"]


def test_rows_with_missing_and_repeated_ids_pass_all_stages(spark, data_dir):
    texts = [" ".join(f"word{k}x{i}" for i in range(20)) for k in range(6)]
    ids = [None, None, 7, 7, 7, 8, None, None, 9]
    rows = [(i, texts[k], "en", "s") for i, k in zip(ids, [0, 1, 2, 2, 3, 4, 4, 5, 5])]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    expected = sorted([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[5])], key=str)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, f"{data_dir}/sf0.001"), name)
        if name in ("near-duplicates", "benchmark", "mix"):
            assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == expected
    assert sorted((r.doc_id for r in docs.collect()), key=str) == [7, 7, 8, 9, None, None]


def test_documents_without_language_labels_stay(spark, data_dir):
    rows = [(1, "a text", None, "s"), (2, "\u6f22", None, "s"), (3, "12 ...", None, "s"), (4, None, None, "s")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCUMENTS), data_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_short_benchmark_items_drop_no_documents(spark, out_dir):
    passage = "which of these ten words, then, would a clean document hold"
    items = [(1, "Yes"), (2, "New York"), (3, passage), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    rows = [(1, "yes, New York is large", "en", "s"), (2, f"Asked: {passage}?", "en", "s")]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, DOCUMENTS), out_dir)
    assert [r.doc_id for r in kept.collect()] == [1]
