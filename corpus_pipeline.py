"""From crawled documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and is written to Parquet before the next one reads it,
so that a lost executor costs one stage at most. All but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from videorank.llm.decontamination import find_benchmark_passages
from videorank.llm.line_dedup import drop_shared_lines
from videorank.llm.packing import pack_documents
from videorank.llm.quality import fit_quality, score_quality
from videorank.llm.queries import tokenizer_file
from videorank.llm.simhash import near_duplicates
from videorank.session import new_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return score_quality(docs, fit_quality(docs)).where("good").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that many sources share, and documents that have no other line."""
    cleaned = drop_shared_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id.

    Rows are told apart by a stored number, so that of rows with one id, or without any, one stays
    too. A null id comes after all others.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = near_duplicates(numbered.select(key.alias("_key"), "text"), id_col="_key")
    first = groups.where("_key = component_id").select("_key._row")
    return numbered.join(first, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_benchmark_passages(docs, benchmark).where(F.size("passages") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into windows of related text."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_text),
    ("boilerplate", drop_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
