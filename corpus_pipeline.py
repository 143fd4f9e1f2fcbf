"""Turning raw documents into a training mix: cleaned, without duplicates, balanced and encoded.

``run`` applies STAGES in turn to the table ``documents`` of a folder.  Every
stage takes what the one before kept, written to shared storage in between, so a
lost executor repeats part of one stage at most.  What a stage writes on the way is
deleted when its result stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, mixing, near_duplicates, queries, toxicity
from ledgerline.llm.storage import passing, read
from ledgerline.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a model of the folder's labelled documents does not find toxic."""
    scored = toxicity.score_documents(docs, queries.toxicity_model(spark, folder))
    return scored.where(F.col("toxicity") < queries.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of which less than a twentieth repeats passages of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as a mix of 1.5 times all words takes it, sources weighing 5, 2, 1 in turn."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents; returns where each one's ids lie in them."""
    return queries.encode_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        kept = fresh_folder(spark, name)
        with passing(spark):
            result = stage(spark, docs, folder)
            result.write.parquet(kept)
        docs = spark.read.schema(result.schema).parquet(kept)
    return docs
