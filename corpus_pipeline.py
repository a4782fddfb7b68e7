"""From raw documents to token ids of clean, unique, uncontaminated text.

Each stage reads what the one before it kept and writes a Parquet table. All
but the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import without_passages
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.quality import good_texts
from strata.llm.secrets import redact
from strata.llm.sentence_pieces import encode_pieces
from strata.llm.shared_files import working_folder


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents as ``(row, doc)``, written so that numbers stay; ids may be missing or repeated."""
    folder = working_folder(spark, "numbered-rows")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    return spark.read.parquet(folder)


def texts_of(rows: DataFrame) -> DataFrame:
    """Numbered rows as ``(doc_id, text)`` with the row number for an id."""
    return rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_texts(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near copies."""
    rows = number_rows(spark, docs)
    groups = near_duplicate_groups(texts_of(rows)).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("id").isNull(), "id", "row")
    first = (rows.select("row", F.col("doc.doc_id").alias("id")).join(groups, "row")
             .groupBy("component_id").agg(F.min_by("row", order).alias("row")))
    return rows.join(first, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return docs.withColumn("text", redact(F.col("text"))).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs.select("doc_id", "text"), model).select("doc_id", "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's table is written before the next one starts."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), working_folder(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/stage-{k}")
        docs = spark.read.parquet(f"{folder}/stage-{k}")
    return docs
