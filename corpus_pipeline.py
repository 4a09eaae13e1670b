"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, tables_dir) and works on all rows that the stage before it
kept. Stages but the last return documents with their columns; what a stage returns
is written and read back as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetier.llm.common import read_table, stored, text_job
from placetier.llm.exact_dedup import drop_duplicates
from placetier.llm.mixing import mix
from placetier.llm.packing import pack_documents
from placetier.llm.quality import drop_low_quality, fit_on_labels
from placetier.llm.simhash import drop_near_duplicates
from placetier.llm.tokens import vocabulary


@text_job
def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the tables ``documents`` and ``labels``."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return drop_low_quality(docs, fit_on_labels(documents, labels))


@text_job
def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


@text_job
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ in few bits."""
    return drop_near_duplicates(docs)


@text_job
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mix(docs)


@text_job
def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
