"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents that
it keeps, with their columns; the last returns the token files' contents. Every
stage's result is written as Parquet and read again by the next, so a lost
executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm.decontaminate import drop_contaminated
from cohortflow.llm.mixing import mix_sources
from cohortflow.llm.shared import written
from cohortflow.llm.simhash import drop_near_duplicates
from cohortflow.llm.token_store import token_digests
from cohortflow.llm.toxicity import drop_toxic
from cohortflow.sources.tables import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return drop_toxic(docs, load_table(spark, root, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return drop_contaminated(docs, load_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document at least once, those of small sources up to a limit more
    often; a repeated document is a repeated row."""
    return mix_sources(docs).drop("mix")


def write_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' place, length and checksum in the token files."""
    return token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` in the folder ``root``."""
    docs = load_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
