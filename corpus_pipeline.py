"""From raw documents to token ids: drop toxic texts and near-duplicates, mix domains, encode.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet
before the next stage reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm import jobs, mixing, simhash, toxicity
from vintagekit.runtime import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.fit(docs, jobs.table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_column(F.col("text"), model) < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that domains approach their target weights; none is left out."""
    labelled = jobs.domain_labels(docs, jobs.table(spark, tables_dir, "labels"))
    return mixing.repeat_rows(mixing.mix(docs, labelled, jobs.MIX, least=1.0))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the documents' ids and decoded texts."""
    return jobs.encode_and_decode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("mix", mix_domains),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared folder before the next."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
