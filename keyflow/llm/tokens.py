"""Token ids and token counts by the tokenizers library, a word at a time.

A text is split at single spaces and line ends between other characters, and its
words between a letter and a punctuation mark other than an apostrophe.  No token
of a pre-tokenizing BPE model spans such a place, so the parts' tokens put
together are the text's.  Only a special token may hold one: texts that name one
are split at white space alone.  Every worker encodes each distinct part once, in
batches of similar byte size whatever the lengths of the texts, and remembers
words and parts; the longest text needs no more memory than its words.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word with the separator before it, or what is left of a run of separators.
_WORDS = re.compile(r"[ \n]?[^ \n]+|[ \n]+(?=[ \n][^ \n])|[ \n]+\Z")
# Where separators stand next to each other or at an end of a text.
_RUNS = re.compile(r"[ \n][ \n]|\A[ \n]|[ \n]\Z")
# Places in a word between a letter and an ASCII punctuation mark, apart from the apostrophe.
_JOINTS = re.compile(r"(?<=[^\W\d_])(?=[!-&(-/:-@\[-`{-~])")
# Bytes encoded in one call of the library, and parts remembered by each Python worker.
BATCH_BYTES = 1 << 18
MEMORY_PARTS = 1_000_000


class WordTokens:
    """Encodes texts with one tokenizer; ``definition`` is the content of its JSON file."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self._parts: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _encode_parts(self, parts: Iterable[str]) -> None:
        batch, size = [], 0
        for part in [*parts, None]:
            if part is not None:
                batch.append(part)
                size += len(part)
            if batch and (part is None or size >= BATCH_BYTES):
                for text, encoded in zip(batch, self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                    self._parts[text] = array("I", encoded.ids).tobytes()
                batch, size = [], 0

    def _learn(self, words: set[str]) -> None:
        """Remember new words; a word without a separator before it stands after a space."""
        split = {w: _JOINTS.split(w if w[:1] in ("\n", "") else " " + w) for w in words}
        self._encode_parts({part for parts in split.values() for part in parts}.difference(self._parts))
        for word, parts in split.items():
            self._words[word] = b"".join(map(self._parts.__getitem__, parts))

    def _one(self, text: str) -> bytes:
        """Ids of a text with runs of separators or special tokens."""
        words = _WORDS.findall(text)
        self._encode_parts(set(words).difference(self._parts))
        return b"".join(map(self._parts.__getitem__, words))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers; their new words are encoded together."""
        plain = [bool(t) and not _RUNS.search(t) and not self._special.search(t) for t in texts]
        # The first word alone has no separator before it.
        words = [t.replace("\n", " \n").split(" ") if p else [] for t, p in zip(texts, plain)]
        first = [w.pop(0) if w else "" for w in words]
        new = set().union(*words)
        if len(self._parts) >= MEMORY_PARTS or len(self._words) >= 2 * MEMORY_PARTS:
            self._parts.clear()
            self._words.clear()
        self._learn(new.difference(self._words))
        return [self._one(f) + b"".join(map(self._words.__getitem__, w)) if p else self._one(t or "")
                for t, p, f, w in zip(texts, plain, first, words)]


_LOADED: dict[str, WordTokens] = {}


def tokens_of(definition: str) -> WordTokens:
    """The encoder of a tokenizer, kept for later tasks of the same Python worker."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = WordTokens(definition)
    return _LOADED[definition]


def by_bytes(batch: pa.RecordBatch, column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts have about ``most`` bytes together, one row at least."""
    sizes = np.array([s or 0 for s in pc.binary_length(batch.column(column)).to_pylist()], np.int64)
    part = np.cumsum(sizes) // most
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
    for start, end in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(start, end - start)


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_tokens) of every whole text; zero for an empty or null one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(definition)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                counts = [len(ids) // 4 for ids in tokens.encode_all(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        "text")
    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
