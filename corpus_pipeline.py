"""Prepares the documents table for training, in five stages.

Every stage gets the documents that the stage before kept. Each is a function
of the session, the documents and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbontally.llm.decontamination import decontaminate
from carbontally.llm.language import UNKNOWN, identify
from carbontally.llm.lines import remove_repeated_lines
from carbontally.llm.mixing import mixed_documents
from carbontally.llm.near_duplicates import one_of_each
from carbontally.llm.tables import read, stored


def in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose text is in one of the labelled languages; null texts
    and texts without a letter go. The labels are those of ``docs`` itself."""
    return identify(docs, docs).where(f"lang_pred <> '{UNKNOWN}'").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that an earlier line of any document has, and documents left without a line."""
    return remove_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return one_of_each(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark table."""
    return decontaminate(docs, read(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each source's share of words, repeating documents where it is above
    what the source has; ``copy`` numbers the repeats."""
    return mixed_documents(docs)


STAGES = [
    ("language", in_a_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_text),
    ("source mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written before the next begins."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
