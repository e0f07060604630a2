"""Document quality scores learned from preferences between documents.

A Bradley-Terry model gives every document a strength, a weighted sum of a few
measures of its text, such that the chance that one document is preferred to
another is the logistic function of the difference of their strengths.  The
weights are fitted to all pairs of one good and one bad document.  Documents of
nearly equal strength are summed up first, so the work grows with the documents
and not with the pairs.  A quantile of the strengths of the labelled documents
then marks where rejection begins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import held_out
from keyflow.session import ensure_checkpoint_dir

# Groups of nearly equal strength that labelled documents are summed up in, and tasks that add up the sums.
GROUPS, ADDERS = 256, 8
# Relative accuracy of quantiles of the strengths.
ACCURACY = 100_000
# Score at which a document is accepted.
ACCEPT = 0.7

FEATURES = ["words", "word_length", "distinct", "repeated", "capitals", "marks", "stops", "digits", "lines"]


_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
# ASCII marks that are rare in prose.
_MARKS = b"!#$%&*+/<=>?@[\\]^_`{|}~"


def measure(text: str | None) -> list[float]:
    """The measures in ``FEATURES`` of a whole text; those of no words for an empty or null one.

    They are: number of words (log), mean word length, distinct words (over the
    square root of all), and the shares of words equal to the one before, of
    capitals, of marks rare in prose, of full stops, of digits and of line ends.
    """
    text = text or ""
    words, octets = text.split(), text.encode()
    n, chars = len(words) + 1.0, len(octets) + 1.0

    def share(kinds: bytes) -> float:
        return (len(octets) - len(octets.translate(None, kinds))) / chars

    return [math.log(n), chars / n, len(set(words)) / math.sqrt(n), sum(map(eq, words, words[1:])) / n,
            share(_CAPITALS), share(_MARKS), octets.count(b".") / n, share(_DIGITS), octets.count(b"\n") / n]


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of its text as the array column ``features``."""
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([measure(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return docs.withColumn("features", features(F.col(text)))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardized measures, the strength where rejection begins, and the spread of strengths."""

    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]
    threshold: float
    spread: float

    def strength(self, features: Column) -> Column:
        total = F.lit(0.0)
        half = len(self.centre)
        for i in range(half):
            z = F.greatest(F.lit(-6.0), F.least(F.lit(6.0), (features[i] - self.centre[i]) / self.scale[i]))
            total = total + z * self.weights[i] + z * z * self.weights[half + i]
        return total

    def score(self, features: Column) -> Column:
        """0 to 1; ``ACCEPT`` exactly at the threshold."""
        shift = float(np.log(ACCEPT / (1 - ACCEPT)))
        return 1 / (1 + F.exp(-((self.strength(features) - self.threshold) / self.spread + shift)))


def _expand(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    z = np.clip((x - centre) / scale, -6, 6)
    return np.hstack([z, z * z])


def _sums(model: QualityModel, edges: np.ndarray):
    """For bad and good documents of each group of strengths: their number and the sums of measures and of their products."""
    centre, scale, weights = map(np.array, (model.centre, model.scale, model.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(weights) + 1
        total = np.zeros((2 * GROUPS, size, size))
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            z = np.hstack([np.ones((len(x), 1)), _expand(x, centre, scale)])
            good = batch.column("good").to_numpy(zero_copy_only=False).astype(int)
            group = good * GROUPS + np.searchsorted(edges, z[:, 1:] @ weights)
            for g in np.unique(group):
                part = z[group == g]
                total[g] += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])
    return run


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for sums in (value.as_py() for batch in batches for value in batch.column("sums")):
        total = np.frombuffer(sums) if total is None else total + np.frombuffer(sums)
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def _newton_step(sums: np.ndarray, weights: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Step on the convex logistic loss over all pairs of a good and a bad document."""
    n, z, products = sums[:, :, 0, 0], sums[:, :, 0, 1:], sums[:, :, 1:, 1:]
    bad, good = z @ weights / np.maximum(n, 1)
    p = 1 / (1 + np.exp(np.clip(good[:, None] - bad, -30, 30)))
    c, pairs = p * (1 - p), n[0].sum() * n[1].sum()
    gradient = ridge * weights - ((p @ n[0]) @ z[1] - (n[1] @ p) @ z[0]) / pairs
    mixed = z[1].T @ c @ z[0]
    curvature = (np.tensordot(c @ n[0], products[1], 1) + np.tensordot(n[1] @ c, products[0], 1) - mixed - mixed.T) / pairs
    return np.linalg.solve(curvature + ridge * np.eye(len(weights)), gradient)


def fit_pairs(rows: DataFrame) -> QualityModel:
    """Fit to all ``rows`` of ``features`` and ``good``; without both labels every document is accepted."""
    each = [F.col("features")[i] for i in range(len(FEATURES))]
    found = rows.agg(F.count("*"), F.count_if("good"), F.array(*map(F.avg, each)), F.array(*map(F.stddev_pop, each))).first()
    n, good, half = found[0], found[1], len(FEATURES)
    if good in (0, n):
        return QualityModel((0.0,) * half, (1.0,) * half, (0.0,) * 2 * half, -1.0, 1.0)
    model = QualityModel(tuple(found[2]), tuple(x + 1e-6 for x in found[3]), (0.0,) * 2 * half, 0.0, 1.0)
    strength = model.strength(F.col("features"))
    for _ in range(20):
        edges = rows.agg(F.percentile_approx(strength, [i / GROUPS for i in range(1, GROUPS)], ACCURACY)).first()[0]
        parts = rows.mapInArrow(_sums(model, np.array(edges)), "sums binary").repartition(ADDERS).mapInArrow(_add, "sums binary")
        sums = sum(np.frombuffer(r["sums"]) for r in parts.collect()).reshape(2, GROUPS, 2 * half + 1, 2 * half + 1)
        step = _newton_step(sums, np.array(model.weights))
        model = replace(model, weights=tuple(map(float, np.array(model.weights) - step)))
        strength = model.strength(F.col("features"))
        if np.abs(step).max() < 1e-3 * max(1.0, np.abs(model.weights).max()):
            break
    # Rejection begins between the strengths that part as many documents as are bad from the others.
    below, spread = rows.agg(F.percentile_approx(strength, 1 - good / n, ACCURACY), F.stddev_pop(strength)).first()
    above = rows.where(strength > below).agg(F.min(strength)).first()[0]
    return replace(model, threshold=below if above is None else (below + above) / 2, spread=spread / 4 + 1e-9)


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to all labelled documents that are not held out.

    Only sums over groups of documents reach the driver.  A document labelled
    twice counts as bad if any label says so.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg((F.min("quality") == 1).alias("good")))
    measured = with_features(docs.where(~held_out()).select("doc_id", "text")).select("doc_id", "features")
    return fit_pairs(measured.join(known, "doc_id").select("features", "good").checkpoint())


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 if accepted)."""
    scored = with_features(docs).withColumn("score", model.score(F.col("features"))).drop("features")
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
