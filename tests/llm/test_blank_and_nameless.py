"""Files that hold only blank texts, and documents without doc_id."""

from __future__ import annotations


def test_contaminated_documents_go_with_or_without_doc_id(spark, tmp_path):
    import corpus_pipeline

    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([("i1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"see {passage}", "x"), (None, f"so {passage}", "y"), (None, "clean", None), (None, None, None), (2, "clean", "z"), (2, "clean", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, seen string")
    kept = corpus_pipeline.unseen_documents(spark, documents, str(tmp_path))
    assert kept.columns == documents.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, rows[2:]))
