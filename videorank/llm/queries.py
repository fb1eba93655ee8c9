"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from videorank.llm.decontamination import find_benchmark_passages
from videorank.llm.html_text import extract_text
from videorank.llm.licenses import find_licenses
from videorank.llm.line_dedup import drop_shared_lines
from videorank.llm.outliers import reject_outliers, text_statistics
from videorank.llm.packing import pack_documents
from videorank.llm.quality import fit_quality, score_quality
from videorank.llm.simhash import near_duplicates
from videorank.llm.toxicity import fit_toxicity, score_toxicity
from videorank.llm.url_templates import judge_urls

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document.

    A quarter of the ids (by checksum) is held out: neither their labels nor their texts are
    learned from, so that scores can be compared with labels there.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    labels = table(spark, data_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = fit_toxicity(documents.where(~held_out), labels.where("toxic = 1"), prior)
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good running text, and whether it is kept."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(documents, fit_quality(documents)).select("doc_id", "quality_score", "good")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id in its group of near duplicates."""
    groups = near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    documents = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_shared_lines(documents).select("doc_id", "text", "removed_lines")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template")


def text_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether it is kept.

    Very short and very repetitive texts fail at once; others are judged against their language
    and source.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    statistics = text_statistics(documents).drop("text").withColumn("base_failed", failed)
    judged = reject_outliers(statistics, usable=~F.col("base_failed"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~F.col("outlier")).alias("kept"), "distance")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each contaminated document holds."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("passages").alias("passage")).select(
        "doc_id", F.col("passage.item").cast("long").alias("item_id"), "passage.edits", "passage.end_word")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").alias("n_chars"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the packed sequences."""
    pieces = pack_documents(table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes, and where the four commonest are named in full.

    ``score`` is the certainty of the surest one, 0 without any.
    """
    found = find_licenses(table(spark, data_dir, "documents").select("doc_id", "text"), phrases=tuple(LICENSE_PHRASES))
    named = F.create_map(*[F.lit(x) for pair in LICENSE_PHRASES.items() for x in pair])
    base = F.transform("phrases.phrase", lambda p: F.element_at(named, p))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    sure = F.greatest(F.coalesce(F.array_max("licenses.certainty"), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.9).otherwise(0.0))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("phrases").cast("long").alias("n_base"),
                        F.array_min("phrases.start").cast("long").alias("first_word"), F.array_max("phrases.start").cast("long").alias("last_word"),
                        joined(base).alias("base_labels"), joined(F.concat(base, F.col("licenses.label"))).alias("labels"), sure.alias("score"))
