"""The corpus operations applied to a folder of tables: (spark, folder) -> DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm import (
    decontaminate, language, line_quality, main_text, mixing, personal_data, simhash, token_counts as counts,
    token_store, toxicity,
)
from cohortflow.sources.tables import load_table


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is shared with benchmark items, and with which."""
    return decontaminate.overlap_report(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Documents as compressed token files: place, length and checksum of each."""
    return token_store.token_digests(load_table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has, and whether that is too many for one window."""
    return counts.token_counts(load_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return simhash.near_duplicates(load_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, whatever spelling disguises its words."""
    return toxicity.toxicity_scores(load_table(spark, root, "documents"), load_table(spark, root, "labels"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to read in which pass so that small sources gain weight."""
    return mixing.mixture(load_table(spark, root, "documents"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Junk signs of each document, and whether it is worth keeping."""
    return line_quality.quality_report(load_table(spark, root, "documents"), load_table(spark, root, "labels"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data_report(load_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.page_texts(load_table(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document."""
    return language.language_report(load_table(spark, root, "documents"))
