"""Language of a text by hyperdimensional letter profiles.

Every letter has a fixed random vector of plus and minus ones.  Three letters in
a row are bound into one vector by multiplying their vectors, each permuted by
its place.  The sum of these over a text is its profile, the sum of the profiles
of a language's texts is that language's prototype, and a text has the language
whose prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import held_out, training_rows

DIMENSIONS = 1024
# Labelled documents that prototypes are made of, at most (about; see training_rows).
TRAINING_ROWS = 8_000
UNKNOWN = "und"
# Letters have own vectors up to this code point; later ones share as many again.
_OWN = 1024
_GRAMS_AT_ONCE = 4096


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Symbol of each code point (0 if it isn't a letter), and each symbol's vectors by place."""
    code = np.arange(0x110000)
    symbol = np.where(code < _OWN, code, _OWN + code % _OWN)
    symbol[~np.fromiter((chr(c).isalpha() for c in code), bool, len(code))] = 0
    vectors = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (2 * _OWN, DIMENSIONS))
    return symbol.astype(np.int64), np.stack([np.roll(vectors, place, axis=1) for place in range(3)])


def profile(text: str | None) -> np.ndarray | None:
    """Profile of a text as a vector of length one; None if it has no letter.

    Letters count in lower case; whatever stands between words counts as one
    symbol, as do the ends of the text.
    """
    symbols, vectors = _letters()
    found = symbols[np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")]
    if not found.any():
        return None
    found = np.r_[0, found, 0]
    found = found[np.r_[True, (found[1:] != 0) | (found[:-1] != 0)]]
    width = 2 * _OWN
    grams, counts = np.unique((found[:-2] * width + found[1:-1]) * width + found[2:], return_counts=True)
    total = np.zeros(DIMENSIONS, np.float32)
    for start in range(0, len(grams), _GRAMS_AT_ONCE):
        own = grams[start:start + _GRAMS_AT_ONCE]
        bound = vectors[0][own // width**2] * vectors[1][own // width % width] * vectors[2][own % width]
        total += counts[start:start + _GRAMS_AT_ONCE].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def train(docs: DataFrame, most: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Prototypes of the languages in ``lang``, from documents that are not held out.

    At most about ``most`` documents are used.  Their profiles are summed by
    Spark; the driver gets one vector for each language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [(lang, own.tolist()) for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"))
                    if (own := profile(text.as_py())) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([m[0] for m in made], pa.string()),
                                              pa.array([m[1] for m in made], pa.list_(pa.float32()))], ["lang", "profile"])

    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = F.broadcast(training_rows(labelled.select("doc_id").distinct(), "doc_id", most))
    sums = (labelled.join(chosen, "doc_id", "left_semi").select("lang", "text")
            .mapInArrow(run, "lang string, profile array<float>")
            .select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("total")).collect())
    prototypes: dict[str, np.ndarray] = {}
    for lang, place, total in sums:
        prototypes.setdefault(lang, np.zeros(DIMENSIONS, np.float32))[place] = total
    return {lang: p / max(float(np.linalg.norm(p)), 1e-9) for lang, p in sorted(prototypes.items())}


def predict(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score): the language of every text and its cosine, 0 at least.

    A null text, a text without a letter, and any text if there are no
    prototypes, has the language ``und`` and score 0.  Of equal cosines the
    first language by name wins.
    """
    names, matrix = list(prototypes), np.array([*prototypes.values()], np.float32).reshape(-1, DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                own = profile(text.as_py()) if names else None
                cosines = matrix @ own if own is not None else [0.0]
                best = int(np.argmax(cosines))
                langs.append(UNKNOWN if own is None else names[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
