"""Token files: a corpus as compact binary ids that numpy reads back quickly.

Ids are replaced by their rank in order of frequency over the whole corpus, so
that common ids are small numbers.  A rank takes one to four whole bytes.  The
lengths stand apart from the data, in control bytes of four two-bit fields, so
a reader finds all byte positions by table lookup instead of testing each byte.

A token file is a folder of two Parquet tables.  ``ids`` lists the ids by rank.
``documents`` has a row for each document in ascending order of ``doc_id``:
the shard, the ids before it in its shard, its number of ids, control and data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tokens import by_bytes, tokens_of

# For each control byte, which of the four bytes of each of its four numbers are stored.
_STORED = (np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None])


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    code = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fields = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    fields[:len(numbers)] = code
    control = fields.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= code[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` stored."""
    stored = _STORED[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]
    numbers = np.zeros((count, 4), np.uint8)
    numbers[stored] = np.frombuffer(data, np.uint8)
    return numbers.view("<u4").ravel()


def _encode(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(definition)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                # Two bytes are enough for most vocabularies and are halfway to the final size.
                ids = [np.frombuffer(i + end, "<u4") for i in tokens.encode_all(part.column("text").to_pylist())]
                wide = [bool(i.max() > 0xFFFF) for i in ids]
                packed = [i.astype("<u4" if w else "<u2").tobytes() for i, w in zip(ids, wide)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(wide), pa.array(packed, pa.binary())],
                                                 ["doc_id", "wide", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, wide boolean, ids binary")


def _arrays(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for wide, ids in zip(batch.column("wide").to_pylist(), batch.column("ids")):
        yield np.frombuffer(ids.as_buffer(), "<u4" if wide else "<u2")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(np.concatenate([*_arrays(batch), np.zeros(0, "<u2")]), minlength=len(total))
        own[:len(total)] += total
        total = own
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str) -> None:
    """Encode every text with the tokenizer ``definition``, end each with ``end_id`` and write them to ``folder``.

    The encoded texts are first written unsorted under ``folder``, since the
    frequencies of all of them are needed before any can be packed; only one
    count for each id of the vocabulary reaches the driver.  An empty or null
    text is its end id alone.  Rows without ``doc_id`` come first; rows of the
    same ``doc_id`` stand side by side.
    """
    spark = docs.sparkSession
    _encode(docs, definition, end_id).write.option("compression", "zstd").parquet(f"{folder}/unsorted")
    encoded = spark.read.parquet(f"{folder}/unsorted")
    ranked = (encoded.select("wide", "ids").mapInArrow(_count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).collect())
    ids = [r["id"] for r in sorted(ranked, key=lambda r: (-r["n"], r["id"]))]
    spark.createDataFrame(list(enumerate(ids)), "rank long, id long").coalesce(1).write.parquet(f"{folder}/ids")
    rank = np.zeros(max(ids, default=0) + 1, np.uint32)
    rank[ids] = np.arange(len(ids), dtype=np.uint32)
    table = spark.sparkContext.broadcast(rank)  # one number for each id of the vocabulary

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = list(_arrays(batch))
            packed = [pack(table.value[ids]) for ids in arrays]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, arrays), pa.int64()),
                 pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary())],
                ["doc_id", "n_tokens", "control", "data"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(counts), shard)), pa.array(starts), *batch.columns],
                                             ["shard", "start", *batch.schema.names])

    stored = encoded.mapInArrow(store, "doc_id long, n_tokens long, control binary, data binary")
    (stored.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "data")
     .mapInArrow(place, "shard long, start long, doc_id long, n_tokens long, control binary, data binary")
     .write.parquet(f"{folder}/documents"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document of a token file.

    ``start`` is the number of ids of all documents before it; ``ids`` holds
    them as little-endian unsigned 32-bit integers.
    """
    ranked = spark.read.parquet(f"{folder}/ids").orderBy("rank").select("id").collect()
    table = spark.sparkContext.broadcast(np.array([r["id"] for r in ranked], "<u4"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [table.value[unpack(c, d, n)].tobytes() for c, d, n in
                   zip(*(batch.column(name).to_pylist() for name in ("control", "data", "n_tokens")))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")),
                                              pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    stored = spark.read.parquet(f"{folder}/documents")
    # One row for each shard: their running total gives every shard's first position.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (stored.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    placed = stored.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("before"))
    return (placed.select("doc_id", "start", "n_tokens", "control", "data")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))
