"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, keep_good_texts, keep_one_of_each
from tests.llm.conftest import passage


def test_stages_judge_rows_and_not_ids(spark, scratch_dir):
    # Texts are made up for the test.
    copy, other, junk = passage(0, 60), passage(3, 60), "# # # # #"
    docs = spark.createDataFrame([(None, copy), (7, copy), (7, copy), (8, copy), (7, other), (None, junk)],
                                 "doc_id long, text string")

    def left(stage):
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, str(scratch_dir)).collect()), key=str)

    assert left(keep_one_of_each) == sorted([(7, copy), (7, other), (None, junk)], key=str)
    good = keep_good_texts(spark, docs.withColumn("kept", F.lit("own")), str(scratch_dir))
    assert (None, junk, "own") not in map(tuple, good.collect()) and good.columns == ["doc_id", "text", "kept"]
    spark.createDataFrame([(1, copy)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert left(drop_benchmark_leaks) == sorted([(7, other), (None, junk)], key=str)
