"""Grouping spelling variants: each rare word with the common word it misspells.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Comparing all pairs is hopeless, and so is generating every edit of
every word over a large alphabet.  So letters are first hashed to a few symbols.
Words that are near stay near, or become equal, in that small alphabet, where all edits of a word are few.
Each edit of a reduced word looks up the reduced vocabulary, and the words
found there are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from keyflow.session import ensure_checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
LOWER_CASE = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
# Symbols of the reduced alphabet.
SYMBOLS = 8
# Distinct words that a task counts before it passes them on, and characters of text it searches at once.
HELD_WORDS, SLICE_CHARS = 200_000, 1 << 20
# Odd factor of the rolling code of reduced words.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _count(shortest: int):
    """Counts words of at least ``shortest`` letters; long texts are cut between words."""
    word, gap = re.compile(f"[{LETTERS}]{{{shortest},}}"), re.compile(f"[^{LETTERS}]")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            table = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return table

        for batch in batches:
            for value in batch["text"]:
                text = value.as_py().translate(LOWER_CASE)
                start = 0
                while start < len(text):
                    cut = gap.search(text, start + SLICE_CHARS)
                    end = cut.start() if cut else len(text)
                    counts.update(word.findall(text, start, end))
                    start = end
                if len(counts) >= HELD_WORDS:
                    yield counted()
        yield counted()
    return run


def count_words(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """(word, n): how often each run of Latin letters occurs in all texts, A-Z in lower case."""
    found = docs.where(F.col("text").isNotNull()).select("text").mapInArrow(_count(shortest), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: str) -> np.ndarray:
    """The word's letters as symbols 1 to SYMBOLS, by a hash of each letter."""
    letters = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
    return (letters * FACTOR >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(n: int) -> np.ndarray:
    """FACTOR to the power 0 to n - 1, modulo 2^64."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, FACTOR)]), dtype=np.uint64)


def reduced_code(word: str) -> int:
    """Rolling code of the reduced word."""
    symbols = reduced(word)
    return int((symbols * _powers(len(symbols))[::-1]).sum(dtype=np.uint64).view(np.int64))


def edit_codes(word: str) -> np.ndarray:
    """Codes of the reduced word and of all words one edit away from it, each once.

    A code is a sum over the word's letters, so an edit's code follows from
    sums over the letters before and after it: long words stay cheap.
    """
    symbols, n = reduced(word), len(word)
    powers = _powers(n + 2)
    after = np.zeros(n + 1, np.uint64)  # code of the letters from position i on
    after[:n] = np.cumsum((symbols * powers[:n][::-1])[::-1], dtype=np.uint64)[::-1]
    before = after[0] - after  # the letters before position i, at their old places
    choice = np.arange(1, SYMBOLS + 1, dtype=np.uint64)[:, None]
    places = powers[:n + 1][::-1]  # place of a letter inserted at position i
    inserted = before * FACTOR + choice * places + after
    replaced = before[:n] + choice * places[1:] + after[1:]
    moved = np.zeros(n, np.uint64)  # the letters before position i, one place further right
    moved[1:] = np.cumsum(symbols[:-1] * powers[:n - 1][::-1], dtype=np.uint64)
    deleted = moved + after[1:]
    return np.unique(np.concatenate([inserted.ravel(), replaced.ravel(), deleted]).view(np.int64))


@F.pandas_udf(LongType())
def _code(words: pd.Series) -> pd.Series:
    return words.map(reduced_code)


@F.pandas_udf(ArrayType(LongType()))
def _edits(words: pd.Series) -> pd.Series:
    return words.map(edit_codes)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of words one edit apart, in both directions."""
    edits = vocabulary.select("word", "n", F.explode(_edits("word")).alias("code"))
    coded = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"), _code("word").alias("code"))
    return edits.join(coded, "code").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def follow(links: DataFrame) -> DataFrame:
    """(word, root) for every word of ``links`` (word, form): the last word when following forms.

    Each pass doubles the steps taken, so a few passes do.  Links must not form a circle.
    """
    ensure_checkpoint_dir(links.sparkSession)
    paths = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = paths.join(ahead, "root", "left")
        if longer.where("next IS NOT NULL").isEmpty():
            return paths
        paths = longer.select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the texts with the more common word it is a variant of.

    Words have at least ``shortest`` letters and occur at least ``least`` times.
    A word's form is its near word of largest count (of equal ones the first in
    code-point order), if that is at least ``ratio`` times its own; its root is
    where following forms ends.  Returns word, form, root, n, n_near (near
    words) and form_n (count of the form).

    Null and empty texts hold no words.  Repeated rows count each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    vocabulary = count_words(docs, shortest).where(F.col("n") >= least).checkpoint()
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    words = (vocabulary.join(near, "word", "left")
             .withColumn("best", F.when(F.col("best.near_n") >= ratio * F.col("n"), F.col("best")))
             .select("word", F.col("best.near").alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                     F.col("best.near_n").alias("form_n"))).checkpoint()
    roots = follow(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
