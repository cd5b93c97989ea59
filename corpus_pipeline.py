"""From raw documents to training records: toxic documents, near copies and benchmark passages go, the sources are
mixed to their weights, and what remains is written as token sequences in training order.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame; its result is written and read again as the
next one's documents. All but the last keep the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetkit.llm import decontamination, mixing, simhash, token_shards, toxicity
from fleetkit.llm.tables import read
from fleetkit.session import warehouse_dir


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the toxicity model rejects."""
    labels = read(spark, sf_dir, "labels").filter(~toxicity.held_out())
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a benchmark passage."""
    return decontamination.without_benchmarks(docs, read(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that every source comes near its target share."""
    return mixing.mixed(docs)


def training_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of a fixed stride in training order."""
    return token_shards.binary_sequences(docs)


STAGES = [
    ("toxicity", clean_documents),
    ("near copies", distinct_documents),
    ("benchmark passages", uncontaminated_documents),
    ("source mix", mixed_documents),
    ("training records", training_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is a table in a new folder of the warehouse."""
    docs, folder = read(spark, sf_dir, "documents"), f"{warehouse_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
