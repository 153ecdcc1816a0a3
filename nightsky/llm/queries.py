"""Jobs of ``(spark, tables_dir)`` that apply the text operators to whole tables.

``tables_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet files or folders.
Models learn from four fifths of the documents; the ``held_out`` fifth shows how well they do on new texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightsky.llm import decontamination, fingerprints, mixing, personal_data, quality_rules, resampling, similarity_join, urls
from nightsky.llm.columns import is_held_out
from nightsky.llm.language import fit_languages, language
from nightsky.llm.toxicity import fit_toxicity, toxicity

URL_RULES = [
    urls.UrlRule("allow", "com"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the sentences that cause it."""
    documents = table(spark, tables_dir, "documents")
    model = fit_toxicity(documents.where(~is_held_out()), table(spark, tables_dir, "labels"))
    rows = documents.select("doc_id", is_held_out().alias("held_out"), toxicity("text", model).alias("found"))
    return rows.select("doc_id", "held_out", "found.score", F.when(F.col("found.score") >= 0.5, 1).otherwise(0).alias("predicted"), "found.sentences")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    documents = table(spark, tables_dir, "documents")
    model = fit_languages(documents.where(~is_held_out()))
    rows = documents.select("doc_id", is_held_out().alias("held_out"), language("text", model).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    return personal_data.personal_data_report(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    return mixing.mixed_sizes(table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page's URL, by rule or by the reputation of its host."""
    labels = table(spark, tables_dir, "labels")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = labels.select(F.col("doc_id").alias("page_id"), bad.cast("int").alias("bad"))
    return urls.judge_urls(table(spark, tables_dir, "pages"), outcomes, URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, edited copies included."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every document under links of at least 85% similar 4-word shingles."""
    return similarity_join.similarity_classes(table(spark, tables_dir, "documents"), shingle_words=4, percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.quality_report(table(spark, tables_dir, "documents"))


def resampling_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of all documents that looks most like the benchmark, drawn by importance."""
    return resampling.importance_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def fingerprint_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and its class under fingerprints that differ in two bits at most."""
    return fingerprints.fingerprint_classes(table(spark, tables_dir, "documents"))
