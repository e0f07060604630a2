"""Hard negatives for training embeddings, by Fagin's threshold algorithm.

For an anchor, its best-scoring rows of the same label are positives.  A hard
negative for a positive is a row of another label that scores nearly as high
as the positive, but not higher.  A score is the inner product of two vectors
of whole numbers.

Rows lie in blocks.  For each dimension a block keeps its rows sorted by that
component.  A search walks all the sorted lists at once, downwards where the
anchor's component is positive and upwards where it isn't, and scores each row
it meets.  A row it hasn't met can't score above the sum of the components at
the current depth times the anchor's.  Once that threshold is strictly below
the k-th best score of every window of scores asked for, the block is done.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import ensure_checkpoint_dir

# A component x becomes floor(SCALE * x).
SCALE = 256
# Anchors searched for in one row of work, and such batches sent to every task at once.
BATCH_ANCHORS, SENT_BATCHES = 1 << 10, 32
# Bytes of vectors in a block.
BLOCK_BYTES = 1 << 23
# Rows that a search takes from each sorted list at first.
FIRST_DEPTH = 32

FOUND = "anchor_id long, window long, item_id long, score long"


class Block:
    """Rows with their components sorted by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0).T)
        self.values = np.take_along_axis(np.ascontiguousarray(vectors.T), self.order, axis=1)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int) -> Iterator[tuple]:
        """(window number, row, score) of the first ``k`` allowed rows within each window [lowest, highest]."""
        size, width = self.vectors.shape
        anchor = np.pad(anchor, (0, max(0, width - len(anchor))))[:width]
        down = anchor > 0
        scores, met = np.full(size, -np.inf), np.zeros(size, bool)
        depth, reached = 0, min(FIRST_DEPTH, size)
        while True:
            now = np.zeros(size, bool)
            now[self.order[down, size - reached:size - depth]] = True
            now[self.order[~down, depth:reached]] = True
            fresh = np.flatnonzero(now & ~met)
            met[fresh] = True
            scores[fresh] = self.vectors[fresh] @ anchor
            near = np.flatnonzero((scores >= windows[:, 0].min()) & allowed)
            inside = [near[(scores[near] >= low) & (scores[near] <= high)] for low, high in windows]
            if reached == size or met.all():
                break
            threshold = anchor[down] @ self.values[down, size - reached] + anchor[~down] @ self.values[~down, reached - 1]
            if all(threshold < low or (len(rows) >= k and threshold < np.partition(scores[rows], len(rows) - k)[len(rows) - k])
                   for (low, _), rows in zip(windows, inside)):
                break
            depth, reached = reached, min(2 * reached, size)
        for number, rows in enumerate(inside):
            for row in rows[np.lexsort((self.ids[rows], -scores[rows]))[:k]]:
                yield number, row, scores[row]


def whole_vectors(vectors: pa.Array) -> np.ndarray:
    """A list column as a matrix of floor(SCALE * x); shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = np.zeros((len(lengths), max(1, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flat
    return np.floor(SCALE * matrix)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows, each packed into one row that holds their ids, labels and vectors as bytes."""
    for batch in batches:
        ids, labels, vectors = batch["id"].to_numpy(), batch["label"].to_numpy(), whole_vectors(batch["vector"])
        step = max(1, BLOCK_BYTES // (8 * vectors.shape[1]))
        for i in range(0, len(ids), step):
            yield pa.RecordBatch.from_pylist([{
                "ids": ids[i:i + step].astype("<i8").tobytes(), "labels": labels[i:i + step].astype("<i8").tobytes(),
                "vectors": vectors[i:i + step].astype("<f8").tobytes(), "width": vectors.shape[1]}])


def _search(k: int, same_label: bool):
    """Searches one block for the anchors beside it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if known != (row["ids"], row["labels"]):
                    known, parts = (row["ids"], row["labels"]), {}
                ids, labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8")
                vectors = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), row["width"])
                found = []
                for anchor in row["anchors"]:
                    part = anchor["label"] if same_label else None
                    if part not in parts:
                        rows = np.flatnonzero(labels == part) if same_label else np.arange(len(ids))
                        parts[part] = Block(ids[rows], labels[rows], vectors[rows]) if len(rows) else None
                    block = parts[part]
                    if block is None:
                        continue
                    allowed = block.ids != anchor["id"] if same_label else block.labels != anchor["label"]
                    vector = np.floor(SCALE * np.array(anchor["vector"], np.float64))
                    windows = np.array([[w["lowest"], w["highest"]] for w in anchor["windows"]], np.float64)
                    found += [(anchor["id"], anchor["windows"][n]["window"], int(block.ids[i]), int(np.clip(score, -2.0**62, 2.0**62)))
                              for n, i, score in block.best(vector, allowed, windows, k)]
                names = ["anchor_id", "window", "item_id", "score"]
                columns = zip(*found) if found else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
    return run


def best_in_windows(anchors: DataFrame, items: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` items of each anchor's windows of scores, with their rank from 1.

    ``anchors`` has id, label, vector and ``windows``, an array of (window,
    lowest, highest); ``items`` has id, label and vector.  Anchors are the query
    set: every block of items meets all of them.  They are sent to the tasks in
    groups of bounded size.
    """
    blocks = items.mapInArrow(_pack, "ids binary, labels binary, vectors binary, width long")
    count = max(1, math.ceil(anchors.count() / BATCH_ANCHORS))
    batches = (anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).alias("batch"))
               .agg(F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors")))
    found = None
    for first in range(0, count, SENT_BATCHES):
        query = batches.where(F.col("batch").between(first, first + SENT_BATCHES - 1)).select("anchors")
        part = blocks.join(F.broadcast(query)).mapInArrow(_search(k, same_label), FOUND)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "item_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(items: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``items`` has vec_id, embedding and label; ``is_anchor`` tells which rows are
    anchors.  Returns anchor_id, positive_id, rank, negative_id, positive_score
    and negative_score.  A negative scores at least ``least_percent`` percent of
    the positive and at most as much.  Equal scores rank by smaller id.

    Rows with a null in any of the three columns, or with a null or non-finite
    component, take no part.  Shorter vectors count as ending in zeros.  Rows
    stored twice are two candidates.  Scores are exact up to 2^53.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (items.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                    F.col("embedding").alias("vector"), is_anchor.alias("is_anchor")))
    candidates = rows.drop("is_anchor")
    anchors = rows.where("is_anchor").drop("is_anchor")
    ensure_checkpoint_dir(items.sparkSession)

    everything = F.array(F.struct(F.lit(0).cast("long").alias("window"), F.lit(-(1 << 62)).alias("lowest"),
                                  F.lit(1 << 62).alias("highest")))
    liked = best_in_windows(anchors.withColumn("windows", everything), candidates, positives, True)
    liked = liked.select("anchor_id", F.col("item_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    # 100 * negative >= least_percent * positive, in whole numbers.
    lowest = F.ceil(F.col("positive_score").cast("decimal(38,0)") * least_percent / 100).cast("long")
    windows = (liked.groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_set(F.struct(F.col("positive_id").alias("window"), lowest.alias("lowest"),
                                           F.col("positive_score").alias("highest"))).alias("windows")))
    hard = best_in_windows(anchors.join(windows, "id"), candidates, negatives, False)
    return (hard.withColumnRenamed("window", "positive_id").join(liked.distinct(), ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("item_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
