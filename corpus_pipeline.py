"""Turn a folder's documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all that the one before it kept. Its
result is written as Parquet and read again, so a failure never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defecta.llm import line_labels, packing, personal_data, shingle_join, source_mix
from defecta.llm.common import written
from defecta.llm.queries import fitted_line_field, tokenizer_path
from defecta.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the plain rules or are mostly boilerplate lines."""
    field = fitted_line_field(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.filter(line_labels.line_quality(F.col("text"), field)["kept"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Documents link from a similarity of 0.8 on five-word shingles. Of rows with one
    doc_id, all stay if that id stays.
    """
    groups = shingle_join.join_similar(docs, words=5, min_percent=80)
    copies = groups.groupBy("doc_id").agg(F.min("component_id").alias("first")).filter("doc_id <> first")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets, and count the characters again where they are given."""
    masked = docs.withColumn("text", personal_data.redacted(F.col("text")))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that sources reach their target weights."""
    return source_mix.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("keep good documents", keep_good_documents),
    ("keep one of similar documents", keep_one_of_similar),
    ("mask personal data", mask_personal_data),
    ("mix sources to weights", mix_to_weights),
    ("pack sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
