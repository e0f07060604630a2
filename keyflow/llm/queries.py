"""Corpus operations applied to the tables in a folder.

Each function takes (spark, root), where ``root`` holds ``documents``,
``pages``, ``benchmark`` and ``labels`` as <name>.parquet.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (
    decontamination,
    language,
    lines,
    main_text,
    pieces,
    quality,
    sharding,
    simhash,
    token_files,
    tokens,
)
from keyflow.llm.tables import held_out, read_table
from keyflow.session import checkpoint_root

# Id that ends each document of a token file, and the tokens that a training context holds.
END_OF_TEXT = 2
CONTEXT_TOKENS = 2048
# Shards that a corpus is spread over.
SHARDS = 8


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model, read once by the driver and sent to the tasks."""
    with open(tokenizer_file("piece_bpe_32k.model", folder), "rb") as file:
        return file.read()


def word_tokenizer(folder: str | None = None) -> str:
    """Definition of the word tokenizer, read once by the driver and sent to the tasks."""
    with open(tokenizer_file("word_bpe_49k.json", folder), encoding="utf-8") as file:
        return file.read()


def packed_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as a token file and list what a reader finds in it."""
    folder = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, root, "documents"), word_tokenizer(), END_OF_TEXT, folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by letter profiles of the labelled ones."""
    docs = read_table(spark, root, "documents")
    found = language.predict(docs, language.train(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and whether they exceed the context length."""
    counts = tokens.count_tokens(read_table(spark, root, "documents"), word_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model of preferences between labelled ones."""
    docs = read_table(spark, root, "documents")
    model = quality.train(docs, read_table(spark, root, "labels"))
    return quality.score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that earlier lines of the corpus repeat."""
    return lines.dedup_lines(read_table(spark, root, "documents")).select("doc_id", "text")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it found."""
    return decontamination.contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document and the text that they decode to."""
    return pieces.encode_and_decode(read_table(spark, root, "documents"), piece_model())


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document by its id, and its shard after one more is added."""
    placed = sharding.assign_shards(read_table(spark, root, "documents"), sharding.shard_tree(SHARDS), sharding.shard_tree(SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
