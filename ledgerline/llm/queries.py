"""The corpus operators applied to the tables of a folder, with production settings.

Every function takes ``(spark, folder)``, where the folder holds the Parquet
tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``, works on all
rows and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language_model, merkle, mixing, near_duplicates, personal_data, quality, secrets, sharding, token_alignment, token_files, toxicity, vector_search
from ledgerline.llm.storage import read
from ledgerline.session import fresh_folder

SHARD_BYTES = 32 << 20
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOXIC_FROM = 0.3


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's file as text; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, for shards of at most 32 MB of text."""
    return sharding.assign_shards(read(spark, folder, "documents"), SHARD_BYTES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, sources weighing 5, 2, 1 in turn."""
    mix = mixing.mix_sources(read(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files and report, from the files, where each document's ids lie."""
    return encode_documents(spark, read(spark, folder, "documents"))


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` to new token files below ``spark.checkpoint.dir`` and report where each one's ids lie."""
    files = fresh_folder(spark, "tokens")
    token_files.write_tokens(docs, files, tokenizer_json(), END_ID, word_by_word=True)
    return token_files.token_index(spark, files)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 13 words of the benchmark, and which items it repeats."""
    found = decontamination.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
        "spans",
    )


def held_out(rest: int, parts: int) -> Column:
    """Whether a document is kept from training: the checksum of its id has this remainder."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == rest


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """The model learned from labelled documents, a quarter of them held out."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    rows = toxicity.training_rows(docs, labels, ~held_out(2, 4))
    return toxicity.train(rows["text"], rows["toxic"].to_numpy())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, from 0 to 1, and whether it counts as toxic."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        held_out(2, 4).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many emails, addresses, cards and phone numbers each document holds, and where, as kind:start:end.

    The counts and ``base_sha256`` cover the spans that patterns and their rules
    find; ``spans`` also has those that the model adds.
    """
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    kinds = F.array(*[F.lit(kind) for kind in personal_data.KINDS])
    name = F.concat_ws(":", "kind", "start", "end")
    span = F.when(F.col("kind").isNotNull(), F.struct("start", F.array_position(kinds, F.col("kind")), name.alias("name")))
    return found.groupBy("row", "doc_id").agg(
        *[F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(F.array_join(F.sort_array(F.collect_list(F.when(F.col("base"), span)))["name"], ","), 256).alias("base_sha256"),
        F.array_join(F.sort_array(F.collect_list(span))["name"], ",").alias("spans"),
    ).drop("row")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets each document holds, and where, as start:end."""
    found = secrets.find_secrets(read(spark, folder, "documents"))
    span = F.when(F.col("start").isNotNull(), F.struct("start", F.concat_ws(":", "start", "end").alias("name")))
    places = F.array_join(F.sort_array(F.collect_list(span))["name"], ",")
    return found.groupBy("row", "doc_id").agg(F.count("start").alias("n_secrets"), places.alias("spans")).drop("row")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document: three quarters of all five-word shingles in common."""
    return near_duplicates.find_near_duplicates(read(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every twentieth one, found exactly."""
    vectors = read(spark, folder, "embeddings")
    return vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=20, factor=1.0)


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model of nine tenths of the corpus; the rest is held out."""
    scores = language_model.score_documents(read(spark, folder, "documents"), ~held_out(0, 10))
    return scores.withColumn("held_out", held_out(0, 10)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def checked_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle tree over all documents, by language, and each document checked against its root.

    To show what the check finds, about a seventh of the documents are checked with a
    character count that is one too high.
    """
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    fields = {name: F.col(name) for name in names}
    tampered = fields | {"n_chars": F.col("n_chars") + F.coalesce(held_out(0, 7).cast("int"), F.lit(0))}
    return merkle.check_rows(read(spark, folder, "documents"), "doc_id", "lang", list(fields.values()), list(tampered.values()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repetitions in every document, and whether it is good enough to keep."""
    return quality.judge_documents(read(spark, folder, "documents")).drop("n_lines")


def token_alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer overlap in every document."""
    models = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(models, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(models, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return token_alignment.align_tokens(read(spark, folder, "documents"), byte_level, pieces)
