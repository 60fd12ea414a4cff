"""Turn a table of documents into token ids ready for training.

The stages run in order, each on everything the one before it kept: documents of
poor quality go, near duplicates are reduced to one document, secrets are
blotted out, sources are mixed to their target weights, and what remains is
encoded.  Every stage's result is written to the session's shared folder and
read again, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm import byte_bpe, mixing, quality_rules, secrets, simhash
from tallyline.shared import materialize


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the rules learned from ``labels``."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return secrets.redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks())


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
