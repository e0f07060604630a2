"""Encoding text as SentencePiece ids and back, for any SentencePiece model file.

The encoder is a Viterbi search that runs along the text.  It keeps a window no
longer than the longest piece: for each position in it, the last piece of the
best segmentation that ends there.  Whenever the back pointers of all positions
in the window meet in one boundary, the pieces before it can't change any more
and are given out, so memory doesn't grow with the text.

For unigram models the best segmentation has the highest sum of piece scores.
For BPE models it is the one that merging would leave standing: a piece may
follow another only if merging the two pieces' characters gives these two
pieces again, which singles out one segmentation of each prefix.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
# Entries that a worker's memories of words, of parts of words and of neighbouring pieces take before the older half
# is forgotten, and the longest word worth remembering.  Several workers share a machine's memory.
MEMORY_WORDS, MEMORY_PARTS, MEMORY_PAIRS = 1 << 17, 1 << 19, 1 << 19
MEMORY_LENGTH = 48
# Added to the lowest score for a character that no piece covers.
UNKNOWN_PENALTY = 10.0


class Memory(dict):
    """A dict of about ``most`` entries at most, which forgets those that weren't used for longest."""

    def __init__(self, most: int):
        super().__init__()
        self._half, self._older = most // 2, {}

    def __missing__(self, key):
        """The value of an older entry, which counts as new again; None if there is none."""
        value = self._older.pop(key, None)
        if value is not None:
            self[key] = value
        return value

    def make_room(self) -> None:
        """Forget the older half if the newer one is full."""
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()


class Pieces:
    """The pieces of one model, with encoding and decoding of texts."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece.Type
        self._normalize = None
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            self._normalize = sentencepiece.SentencePieceProcessor(model_proto=model).normalize
        self._prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self._merges = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.ModelType.BPE
        self._id, self._score, self._bytes, self._unknown = {}, {}, {}, 0
        self._text: list[bytes] = []
        for i, p in enumerate(proto.pieces):
            word = p.piece.replace(SPACE, " ").encode()
            if p.type in (kinds.Value("NORMAL"), kinds.Value("USER_DEFINED")):
                self._id[p.piece], self._score[p.piece] = i, p.score
            elif p.type == kinds.Value("BYTE"):
                word = bytes([int(p.piece[3:5], 16)])
                self._bytes[word[0]] = i
            elif p.type == kinds.Value("UNKNOWN"):
                self._unknown, word = i, " ⁇ ".encode()
            else:
                word = b""
            self._text.append(word)
        self._longest = max(map(len, self._id), default=1)
        self._lowest = min(self._score.values(), default=0.0) - UNKNOWN_PENALTY
        # If no piece goes on after a word's end, segmentations always meet there.
        within = any(SPACE in p.lstrip(SPACE) for p in self._id)
        self._words = re.compile(r".+" if within else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        # Neighbouring characters that stand together in some piece; between any others, segmentations always meet.
        self._joined = {pair for p in self._id for pair in zip(p, p[1:])}
        self._stands: dict[tuple[str, str], bool] = Memory(MEMORY_PAIRS)
        self._parts: dict[str, bytes] = Memory(MEMORY_PARTS)
        self._known: dict[str, bytes] = Memory(MEMORY_WORDS)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging neighbours, best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            options = [(-self._score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._score]
            if not options:
                break
            i = min(options)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, before: str, piece: str) -> bool:
        self._stands.make_room()
        stands = self.merge(before + piece) == ([before, piece] if before else [piece])
        self._stands[before, piece] = stands
        return stands

    def _last_merged(self, text: str, end: int, start: int, window: dict[int, tuple[str, float]]) -> tuple[str, float]:
        """Last piece of ``text`` up to ``end`` as merging leaves it."""
        pieces, stands = self._id, self._stands
        for begin in range(start, end):
            piece = text[begin:end]
            if piece in pieces or begin == end - 1:
                before = window[begin][0]
                known = stands[before, piece]
                if known or known is None and self._may_follow(before, piece):
                    return piece, 0.0
        raise ValueError(f"no segmentation of {text[start:end]!r} stands")

    def _last_scored(self, text: str, end: int, start: int, window: dict[int, tuple[str, float]]) -> tuple[str, float]:
        """Last piece, and total score, of the best segmentation of ``text`` up to ``end``."""
        options = [(text[begin:end], window[begin][1]) for begin in range(start, end)]
        known = [(p, total + self._score.get(p, self._lowest)) for p, total in options if p in self._score or len(p) == 1]
        return max(known, key=lambda option: option[1])

    def segment(self, text: str) -> Iterator[str]:
        """Pieces of ``text`` (characters no piece covers alone), given out as soon as they are certain."""
        window, sent, check, longest, total = {0: ("", 0.0)}, 0, 2 * self._longest, self._longest, len(text)
        last_piece = self._last_merged if self._merges else self._last_scored
        for end in range(1, total + 1):
            start = end - longest
            window[end] = last_piece(text, end, start if start > sent else sent, window)
            if end == check or end == total:
                # Follow the back pointers of every position a later piece can still start from.
                paths = {end} if end == total else set(range(max(sent, start + 1), end + 1))
                while len(paths) > 1:
                    last = max(paths)
                    paths.remove(last)
                    paths.add(last - len(window[last][0]) if last > sent else sent)
                meet, ready = paths.pop(), []
                at = meet
                while at > sent:
                    ready.append(window[at][0])
                    at -= len(ready[-1])
                yield from reversed(ready)
                sent, check = meet, end + longest
                for old in [k for k in window if k < min(sent, start)] if end < total else []:
                    del window[old]

    def _ids(self, pieces: Iterable[str]) -> array:
        """Ids of pieces, each unknown character by itself."""
        ids = array("i")
        for piece in pieces:
            known = self._id.get(piece)
            if known is not None:
                ids.append(known)
            elif self._bytes:
                ids.extend(self._bytes[b] for b in piece.encode())
            else:
                ids.append(self._unknown)
        return ids

    def _word_ids(self, word: str) -> bytes:
        """Ids of ``word``, part by part between places that no piece spans; short parts are remembered."""
        joined, start, found = self._joined, 0, []
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in joined]
        for cut in [*cuts, len(word)]:
            part, start = word[start:cut], cut
            if len(part) > MEMORY_LENGTH:
                found.append(self._ids(self.segment(part)).tobytes())
                continue
            ids = self._parts[part]
            if ids is None:
                self._parts.make_room()
                ids = self._parts[part] = self._ids(self.segment(part) if len(part) > 1 else part).tobytes()
            found.append(ids)
        ids = b"".join(found)
        if self._bytes:
            return ids
        # Neighbouring unknown characters are one unknown piece.
        numbers = np.frombuffer(ids, "<i4")
        again = (numbers[1:] == self._unknown) & (numbers[:-1] == self._unknown)
        return numbers[np.r_[True, ~again]].tobytes() if again.any() else ids

    def _encode_words(self, words: list[str]) -> bytes:
        """Ids of words; each distinct one is looked up once."""
        self._known.make_room()
        known, long = self._known, {}
        for word in [w for w in set(words) if w not in known]:
            if len(word) > MEMORY_LENGTH:
                long[word] = self._word_ids(word)
            elif known[word] is None:
                known[word] = self._word_ids(word)
        if long:
            return b"".join([long[w] if w in long else known[w] for w in words])
        return b"".join(map(known.__getitem__, words))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; none if it is empty or null."""
        if not text:
            return np.zeros(0, "<i4")
        if self._normalize:
            text = self._normalize(text)
        else:
            text = self._prefix + text.replace(" ", SPACE)
        return np.frombuffer(self._encode_words(self._words.findall(text)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; bytes that form no character become replacement characters."""
        text = b"".join(map(self._text.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self._prefix and text.startswith(" ") else text


_LOADED: dict[bytes, Pieces] = {}


def pieces_of(model: bytes) -> Pieces:
    """The pieces of ``model``, kept for later tasks of the same Python worker."""
    if model not in _LOADED:
        _LOADED.clear()
        _LOADED[model] = Pieces(model)
    return _LOADED[model]


def _by_batch(docs: DataFrame, column: str, schema: str, convert: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *convert(part.column(column))], names)

    return docs.select(docs["doc_id"].cast("long"), column).mapInArrow(run, schema)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.zeros(0, "<i4")])))


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids) with the piece ids of every text; an empty list for an empty or null text."""
    def convert(texts: pa.Array) -> list[pa.Array]:
        pieces = pieces_of(model)
        return [_lists([pieces.encode(t.as_py()) for t in texts])]

    return _by_batch(docs, "text", "doc_id long, ids array<int>", convert)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) of encoded documents; a null list gives an empty text."""
    def convert(lists: pa.Array) -> list[pa.Array]:
        pieces = pieces_of(model)
        return [pa.array([pieces.decode(np.array(i.as_py() or [], "<i4")) for i in lists], pa.string())]

    return _by_batch(encoded, "ids", "doc_id long, text string", convert)


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text): each text's ids and the text that they decode to."""
    def convert(texts: pa.Array) -> list[pa.Array]:
        pieces = pieces_of(model)
        ids = [pieces.encode(t.as_py()) for t in texts]
        return [_lists(ids), pa.array(map(pieces.decode, ids), pa.string())]

    return _by_batch(docs, "text", "doc_id long, ids array<int>, text string", convert)
