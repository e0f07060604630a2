"""Removing lines that repeat across a corpus, exactly or nearly.

Lines are compared by their sets of character shingles.  MinHash signatures,
cut into bands, bring similar lines together in buckets; the Jaccard similarity
of pairs found is then computed exactly; links between similar lines are merged
into components; and each component keeps its first line.

Every row of a band's bucket carries a sketch of its line, two or three bits for each of
the signature's values, so nearly all unlike lines are told apart at once.  For what is left,
eight bits of each value are compared, and texts only for pairs that pass this too.

All lines of a bucket are compared by their sketches.  A bucket may hold thousands of
variants of one line, though.  A line that many others may be like is therefore first
tied to one of them, which joins most; then only lines of different components
are compared, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import components
from keyflow.llm.tokens import by_bytes
from keyflow.operators.joins import checked_broadcast
from keyflow.session import ensure_checkpoint_dir

# Characters of a shingle; a shorter line is one shingle.  One changed character alters this many shingles, so with
# long ones a short line with a changed word falls below the similarity bound.
SHINGLE_CHARS = 4
SIMILARITY = 0.8
# Bands of a signature and values in each: lines at the similarity bound meet in
# some band with a chance of 1 - (1 - 0.8**5)**10, over 98 %, and slightly closer ones almost always.
BANDS, ROWS = 10, 5
# Earlier lines of a bucket that a line is tied to at once.  If it may be like more, it is first tied to the closest.
ANCHORS = 4
# Lines of a bucket that one task compares with each other.  In larger buckets all are first compared with ``ANCHORS`` lines.
BUCKET = 1 << 14
# Lines of a bucket that one task compares with as many others afterwards.
BLOCK = 4096
# Line hashes that a task remembers, so as not to give out a common line again and again.
RECENT = 1 << 18
# Bits of 126 in which the sketches of similar lines may differ.  At the similarity bound 13 do on average, and more than
# this in about one pair of 50,000.
SKETCH_BITS = 34
# Filled bins of a signature from which on its values are told to be reliable; the sketches of shorter lines mark their shingles.
SKETCH_BINS = 30
# Most filled bins of lines that may be similar to one with fewer than ``SKETCH_BINS``: they have up to a quarter more shingles,
# of which each new one fills another bin in fewer than half of all cases.
MIDDLING_BINS = 42
# Values of two signatures that must agree in their last eight bits.  At the similarity bound 40 do on average, and fewer
# than this in about one pair of 100,000.
AGREEING = 26
# Sketches compared at a time.
PAIRS = 1 << 18
# Words of 64 bits in the filters that pick out the lines and documents to look at.
MARKS = 1 << 20
# Bits of the bitmaps that rule out unlike texts before they are compared exactly, and bytes of texts compared at a time.
WIDTH, BITMAP_BYTES = 1024, 1 << 18
# Characters hashed at a time.
CHUNK = 1 << 19

_EMPTY = np.uint64(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(28))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


def _hashed(lines: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all shingles of ``lines``, and the number of the line that each is from, in chunks."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    ends = np.cumsum(lengths + 1)
    owner_from = np.r_[0, ends[:-1]]
    text = "\n".join(lines) + "\n" * SHINGLE_CHARS
    for start in range(0, int(ends[-1]) if len(lines) else 0, CHUNK):
        codes = _code_points(text[start:start + CHUNK + SHINGLE_CHARS - 1])
        hashes, step = codes, 1
        while step < SHINGLE_CHARS:  # each pass doubles the stretch that a hash covers
            hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:] * np.uint64(2 * step + 1)
            hashes ^= hashes >> np.uint64(29)
            step *= 2
        at = np.arange(start, start + len(hashes))
        owner = np.searchsorted(ends, at, side="right") if len(lines) < 64 else np.repeat(
            np.arange(len(lines)), np.diff(np.clip(np.r_[owner_from, ends[-1]], start, start + len(hashes))))
        at, hashes = at[:len(owner)], hashes[:len(owner)]
        inside = (at + SHINGLE_CHARS < ends[owner]) | (at == owner_from[owner])
        yield owner[inside], _mix(hashes[inside])


def shingle_sets(lines: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each line as sorted hashes of 64 bits."""
    owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for owner, some in _hashed(lines):
        owners.append(owner)
        hashes.append(some)
    ends = np.searchsorted(np.concatenate(owners), np.arange(len(lines) + 1))
    every, sets = np.concatenate(hashes), []
    for start, end in zip(ends[:-1], ends[1:]):
        own = np.sort(every[start:end])
        sets.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own)
    return sets


def bitmaps(lines: list[str], width: int) -> np.ndarray:
    """A column for each line: ``width`` bits, of which every shingle sets one, then the number of distinct shingles."""
    return _bitmaps_of(shingle_sets(lines), width)


def _bitmaps_of(sets: list[np.ndarray], width: int) -> np.ndarray:
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    bits = np.zeros(len(sets) * width, bool)
    marks = np.concatenate([np.zeros(0, np.uint64), *sets]) % np.uint64(width)
    bits[np.repeat(np.arange(len(sets)) * width, sizes) + marks.astype(np.int64)] = True
    return np.vstack([np.packbits(bits).view(np.int64).reshape(-1, width // 64).T, sizes])


def may_be_alike(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """False for pairs of columns of ``bitmaps`` that rule out a Jaccard similarity of ``least``.

    A bit that only one line has stands for at least one shingle that the other lacks.
    """
    only_a, only_b = (np.bitwise_count((x[:-1] & ~y[:-1]).view(np.uint64)).sum(axis=0, dtype=np.int64)
                      for x, y in ((a, b), (b, a)))
    both = np.minimum(a[-1] - only_a, b[-1] - only_b)
    return both >= least * (a[-1] + b[-1] - both)


def signatures(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """MinHash signatures, one row for each line, and how many bins of each its shingles filled.

    Every shingle is hashed once and falls into one of ``BANDS * ROWS`` bins,
    which keeps its smallest hash; a bin without shingles borrows from the next
    one that has some.
    """
    bins = BANDS * ROWS
    low = np.full(len(lines) * bins, _EMPTY)
    for owner, hashes in _hashed(lines):
        np.minimum.at(low, owner * bins + (hashes >> np.uint64(33)).astype(np.int64) % bins, hashes)
    low = low.reshape(-1, bins)
    filled = (low != _EMPTY).sum(axis=1)
    full, gaps = low.copy(), np.flatnonzero(filled < bins)
    for step in range(1, bins):
        if not len(gaps):
            break
        lent = np.roll(low[gaps], -step, axis=1)
        own = full[gaps]
        full[gaps] = np.where((own == _EMPTY) & (lent != _EMPTY), lent + np.uint64(step), own)
        gaps = gaps[(full[gaps] == _EMPTY).any(axis=1)]
    return full, filled


def band_keys(full: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` keys for each signature."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
    for row in range(ROWS):
        keys = _mix(keys * np.uint64(0x2545F4914F6CDD1D) + full[:, row::ROWS])
    return keys


def sketches(full: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Two words for each signature: two or three bits of each value.

    The last bit is set, alone, if the line is too short, and the one before it if such a line may be similar.
    """
    mixed = _mix(full)
    bits = np.hstack([mixed & np.uint64(1), mixed >> np.uint64(1) & np.uint64(1), mixed >> np.uint64(2) & np.uint64(1)])[:, :128]
    bits[:, 126], bits[:, 127] = filled <= MIDDLING_BINS, 0
    bits[filled < SKETCH_BINS] = np.arange(128) == 127
    return np.packbits(bits.astype(bool), axis=1).view(">i8").astype(np.int64)


def short_sketches(lines: list[str]) -> np.ndarray:
    """Two words for each short line: every shingle sets one of 126 bits, and the last bit is set."""
    bits = np.zeros((len(lines), 128), bool)
    bits[:, 127] = True
    for owner, hashes in _hashed(lines):
        bits[owner, (hashes % np.uint64(126)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(">i8").astype(np.int64)


def sketch_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits in which sketches differ, 255 if the lines can't be similar.

    A bit that only one short line has stands for at least one shingle that the other lacks: a ninth
    of their shingles at most, and 36 is more than those that share a bit with others.
    A short and a middling line may always be similar.
    """
    one, two = a[..., 0] ^ b[..., 0], a[..., 1] ^ b[..., 1]
    differ = np.bitwise_count(one.view(np.uint64)) + np.bitwise_count(two.view(np.uint64))
    far = differ > SKETCH_BITS
    short = np.nonzero((a[..., 1] | b[..., 1]) & 1)
    if len(short[0]):
        a, b = (np.broadcast_to(x, (*differ.shape, 2))[short] for x in (a, b))
        marked = np.bitwise_count(np.hstack([a, b]).view(np.uint64)).sum(axis=1, dtype=np.int64) - 2
        both = (a[:, 1] & b[:, 1] & 1).astype(bool)
        far[short] = np.where(both, 9 * differ[short].astype(np.int64) > marked + 36, ((a[:, 1] | b[:, 1]) & 2) == 0)
    differ[far] = 255
    return differ


def sketches_agree(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether lines with these sketches may be similar."""
    return sketch_distances(a, b) < 255


@lru_cache(maxsize=64)
def _shingles(line: str) -> frozenset[str]:
    return frozenset([line[i:i + SHINGLE_CHARS] for i in range(max(1, len(line) - SHINGLE_CHARS + 1))])


def alike(a: str, b: str, least: float) -> bool:
    """Whether the Jaccard similarity of two lines' sets of character shingles is at least ``least``."""
    one, two = sorted((_shingles(a), _shingles(b)), key=len)
    if len(one) < least * len(two):  # the similarity is at most the ratio of the sizes
        return False
    both = len(one & two)
    return both >= least * (len(one) + len(two) - both)


def sets_alike(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """``alike`` for two lines' ``shingle_sets``."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return False
    every = np.sort(np.concatenate([a, b]))
    both = np.count_nonzero(every[1:] == every[:-1])
    return bool(both >= least * (len(every) - both))


def short_signatures(full: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """The last eight bits of each value in rows of whole words; only zeros if the line is too short."""
    octets = np.zeros((len(full), -(-full.shape[1] // 8) * 8), np.uint8)
    octets[:, :full.shape[1]] = np.where(filled[:, None] < SKETCH_BINS, np.uint64(0), _mix(full) & np.uint64(255))
    return octets.view(np.int64)


def signatures_agree(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether lines with these short signatures, a row each, may be similar."""
    one, two = (np.ascontiguousarray(x).view(np.uint8)[:, :BANDS * ROWS] for x in (a, b))
    return ((one == two).sum(axis=1) >= AGREEING) | ~a.any(axis=1) | ~b.any(axis=1)


_SIGNATURE = [f"s{i}" for i in range(-(-BANDS * ROWS // 8))]
# What is found in the buckets: pairs of lines (without a band), and lines (a) to compare again, with their sketches (b, c).
_FOUND = "band int, a long, b long, c long"


def _batch(rows: np.ndarray, names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(row) for row in rows], names.split(", "))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], np.int64).reshape(batch.num_columns, -1)


def _lines_of(texts: pa.Array) -> set[str]:
    """The different lines of ``texts`` that are compared: one shorter than a shingle is like no other."""
    return {line for text in texts for line in (text.as_py() or "").split("\n")
            if len(line) >= SHINGLE_CHARS and line.strip(" ")}


def _hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode(), 42)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each band of each line: the line, its sketch and the band's bucket."""
    recent: set[int] = set()
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            new = {h: line for line in _lines_of(batch.column("text").slice(start, 256)) if (h := _hash(line)) not in recent}
            if len(recent) >= RECENT:
                recent.clear()
            recent.update(new)
            texts = list(new.values())
            full, filled = signatures(texts)
            own, sketch = np.fromiter(new, np.uint64, len(new)).view(np.int64), sketches(full, filled)
            short = np.flatnonzero(filled < SKETCH_BINS)
            sketch[short] = short_sketches([texts[i] for i in short])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(x, BANDS)) for x in (own, *sketch.T)]
                + [pa.array((band_keys(full).ravel() >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                ["line", "sketch", "more", "band"])


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    none = pa.nulls(len(a), pa.int64())
    return pa.RecordBatch.from_arrays([none.cast(pa.int32()), pa.array(a), pa.array(b), none], ["band", "a", "b", "c"])


def _listed(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[0].astype(np.int32)), *map(pa.array, rows[1:])], ["band", "a", "b", "c"])


def _in_large_bucket(rows: np.ndarray, told: int) -> Iterator[pa.RecordBatch]:
    """All rows of a bucket but the first ``told``, each with the closest of the bucket's first lines."""
    sketch, place = rows[2:].T, np.arange(rows.shape[1])
    distance = np.array([np.where(place > i, sketch_distances(sketch[i], sketch), 255) for i in range(min(ANCHORS, len(place)))])
    near = np.flatnonzero((distance.min(axis=0) < 255) & (place >= told))
    yield _pairs(rows[1, distance.argmin(axis=0)[near]], rows[1, near])
    yield _listed(rows[:, told:])


def _in_whole_buckets(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pairs of lines that may be alike; and the lines to compare again, where some may be like many."""
    count = rows.shape[1]
    sketch, found = rows[2:].T, [np.zeros((2, 0), np.int64)]
    partners, paired = np.zeros(count, np.int64), np.zeros(count, bool)
    closest, distance = np.zeros(count, np.int64), np.full(count, 255, np.uint8)
    step, a = 1, np.flatnonzero(rows[0, :-1] == rows[0, 1:])
    while len(a):  # each line with the one that comes ``step`` later
        apart = sketch_distances(sketch[a], sketch[a + step])
        near = np.flatnonzero(apart < 255)
        if len(near):
            one, apart = a[near], apart[near]
            two = one + step
            paired[one] = paired[two] = True
            partners[two] += 1
            closer = apart <= distance[two]
            closest[two[closer]], distance[two[closer]] = one[closer], apart[closer]
            few = partners[two] <= ANCHORS
            found.append(np.array([one[few], two[few]]))
        step += 1
        a = a[a + step < count]
        a = a[rows[0, a] == rows[0, a + step]]
    many = np.flatnonzero(partners > ANCHORS)
    one, two = np.hstack(found)
    few = partners[two] <= ANCHORS
    yield _pairs(rows[1, np.r_[one[few], closest[many]]], rows[1, np.r_[two[few], many]])
    yield _listed(rows[:, paired & np.isin(rows[0], rows[0, many])])


def _in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_FOUND`` from rows (band, line, sketch, more) in order of bucket and line."""
    rows, last, told = np.zeros((4, 0), np.int64), None, 0
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            new = _rows(batch)
            # Copies of a line follow each other.
            before = np.c_[new[:2, :1] - 1 if last is None else last, new[:2, :-1]]
            last = new[:2, -1:]
            rows = np.hstack([rows, new[:, (new[:2] != before).any(axis=0)]])
        if told:  # the first lines of a large bucket, which may go on
            end = int(np.searchsorted(rows[0], rows[0, 0], side="right"))
            yield from _in_large_bucket(rows[:, :end], told)
            rows, told = (rows[:, :told], told) if end == rows.shape[1] else (rows[:, end:], 0)
        if told or not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1], True])
        sizes = np.diff(starts)
        # The last bucket may go on in the next batch.
        whole = len(sizes) - (batch is not None)
        for i in np.flatnonzero(sizes > BUCKET):
            yield from _in_large_bucket(rows[:, starts[i]:starts[i + 1]], 0)
        yield from _in_whole_buckets(rows[:, :starts[whole]][:, np.repeat(sizes[:whole] <= BUCKET, sizes[:whole])])
        rows = rows[:, starts[whole]:]
        if rows.shape[1] > BUCKET:
            rows, told = rows[:, :ANCHORS], ANCHORS


def _between_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of lines of different components that may be alike, of rows in order of bucket and pair of blocks."""
    rows = np.zeros((8 + len(_SIGNATURE), 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = np.hstack([rows, _rows(batch)])
        if not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.r_[True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)])
        # The last group may go on in the next batch.
        ends = [*starts[1:], *([rows.shape[1]] if batch is None else [])]
        for start, end in zip(starts, ends):
            group = rows[:, start:end]
            within = group[1, 0] == group[2, 0]
            first = group[5] == group[1, 0]  # the members of the first block
            one, two = group[:, first], group if within else group[:, ~first]
            step = max(1, PAIRS // group.shape[1])
            for i in range(0, one.shape[1], step):
                part = one[:, i:i + step]
                apart = (part[4][:, None] != two[4]) & sketches_agree(part[6:8].T[:, None], two[6:8].T)
                if within:  # each pair once
                    apart &= part[3][:, None] < two[3]
                a, b = np.nonzero(apart)
                near = signatures_agree(part[8:, a].T, two[8:, b].T)
                a, b = a[near], b[near]
                if len(a):
                    yield _batch(np.array([part[3, a], two[3, b]]), "a, b")
        rows = rows[:, starts[-1]:] if batch is not None else rows[:, :0]


def _marks(numbers: DataFrame) -> np.ndarray:
    """A filter of fixed size that has a bit set for each of ``numbers`` (n), and for few others."""
    word = F.pmod(F.shiftright("n", 6), F.lit(MARKS)).cast("int")
    bit = F.expr("shiftleft(1L, cast(n & 63 AS int))")
    found = numbers.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(MARKS, np.int64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marks


def _is_marked(marks: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return (marks[(numbers >> 6) % MARKS] >> (numbers & 63) & 1).astype(bool)


def _marked(marks: np.ndarray, signed: bool):
    """The lines of texts that ``marks`` may hold: their hashes, and their short signatures or else the lines themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                lines = list(_lines_of(batch.column("text").slice(start, 256)))
                own = np.fromiter(map(_hash, lines), np.uint64, len(lines)).view(np.int64)
                kept = np.flatnonzero(_is_marked(marks, own))
                lines = [lines[i] for i in kept]
                if signed:
                    yield _batch(np.vstack([own[kept], short_signatures(*signatures(lines)).T]), ", ".join(["line", *_SIGNATURE]))
                else:
                    yield pa.RecordBatch.from_arrays([pa.array(own[kept]), pa.array(lines, pa.string())], ["line", "content"])
    return run


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose short signatures agree, of rows with both lines and both signatures."""
    for batch in batches:
        rows, half = _rows(batch), 2 + len(_SIGNATURE)
        yield _batch(rows[:2, signatures_agree(rows[2:half].T, rows[half:].T)], "a, b")


def _verify(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(by_bytes(whole, "text_a", BITMAP_BYTES) for whole in batches):
            one, two = (batch.column(c).to_pylist() for c in ("text_a", "text_b"))
            number = {line: i for i, line in enumerate({*one, *two})}
            sets = shingle_sets(list(number))
            bits = _bitmaps_of(sets, WIDTH)
            one, two = ([number[line] for line in side] for side in (one, two))
            near = may_be_alike(bits[:, one], bits[:, two], least)
            found = [bool(n) and sets_alike(sets[i], sets[j], least) for n, i, j in zip(near, one, two)]
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))
    return run


def _occurrences(docs: DataFrame) -> DataFrame:
    """A row for each line that isn't blank: its document, its place in it and its hash.

    Rows that repeat an id with the same text count as one document.
    """
    whole = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("body"), "text")
    return (whole.select("doc_id", "body", F.posexplode(F.split("text", "\n")).alias("place", "content"))
            .where(F.trim("content") != "")
            .select("doc_id", "body", "place", "content", F.xxhash64("content").alias("line")))


def _blocks(large: DataFrame, roots: DataFrame, signed: DataFrame) -> DataFrame:
    """Rows of the buckets whose lines aren't all in one component yet, once for each pair of blocks they belong to."""
    rows = large.join(checked_broadcast(roots), F.col("line") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "line")).drop("node")
    open_ = (rows.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("most"))
             .where(F.col("least") != F.col("most")).select("band", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("line"), F.col("blocks"))
    return (rows.join(open_, "band").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    "line", "root", "own", "sketch", "more")
            .join(signed, "line").select("band", "i", "j", "line", "root", "own", "sketch", "more", *_SIGNATURE))


def line_components(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(node, root) for the hash of every line that is tied to one with a smaller hash.

    Lines are tied by chains of lines that each have at least that similarity to
    the next.  A bucket's lines are not compared all with all: thousands of
    variants of one line are tied by a few comparisons each.
    """
    texts = docs.select("text")
    found = (texts.mapInArrow(_bands, "line long, sketch long, more long, band int")
             .repartition("band").sortWithinPartitions("band", "line").select("band", "line", "sketch", "more")
             .mapInArrow(_in_buckets, _FOUND).checkpoint())

    pairs = found.where("band is null").select("a", "b").distinct()
    large = found.where("band is not null").select("band", F.col("a").alias("line"), F.col("b").alias("sketch"), F.col("c").alias("more"))
    marks = _marks(found.select(F.explode(F.when(F.col("band").isNull(), F.array("a", "b")).otherwise(F.array("a"))).alias("n")))
    signed = (texts.mapInArrow(_marked(marks, True), ", ".join(f"{c} long" for c in ["line", *_SIGNATURE]))
              .dropDuplicates(["line"]).checkpoint())

    def of(side: str) -> DataFrame:
        return signed.select(F.col("line").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in _SIGNATURE])

    def verified(pairs: DataFrame) -> DataFrame:
        # Only the texts of lines that may be alike are moved.
        pairs = pairs.distinct().checkpoint()
        marks = _marks(pairs.select(F.explode(F.array("a", "b")).alias("n")))
        marked = texts.mapInArrow(_marked(marks, False), "line long, content string").dropDuplicates(["line"])
        return (pairs.join(marked.select(F.col("line").alias("a"), F.col("content").alias("text_a")), "a")
                .join(marked.select(F.col("line").alias("b"), F.col("content").alias("text_b")), "b")
                .select("a", "b", "text_a", "text_b").mapInArrow(_verify(least), "a long, b long"))

    near = (pairs.join(of("a"), "a").join(of("b"), "b")
            .select("a", "b", *[f"{side}_{c}" for side in "ab" for c in _SIGNATURE]).mapInArrow(_agreeing, "a long, b long"))
    roots = components(verified(near))
    more = verified(_blocks(large, roots, signed).repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
                    .mapInArrow(_between_components, "a long, b long")).checkpoint()
    if more.isEmpty():
        return roots
    return components(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def dedup_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with each text reduced to the lines that no earlier line repeats, exactly or nearly.

    Earlier means a smaller ``doc_id``, then an earlier place in the text.  Lines
    are compared as they stand; blank lines stay.  A text may end up empty, and a
    null text stays null.  Rows without an id are neither changed nor counted.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    roots = line_components(docs.where("doc_id is not null"), least)
    lines = _occurrences(docs).drop("content").join(
        checked_broadcast(roots), F.col("line") == F.col("node"), "left").select(
        "doc_id", "body", "place", F.coalesce("root", "line").alias("root")).checkpoint()
    here = F.struct("doc_id", "place", "body")
    repeated = (lines.groupBy("root").agg(F.min(here).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("root", "first"))
    dropped = (lines.join(checked_broadcast(repeated), "root").where(here != F.col("first"))
               .groupBy(F.col("doc_id").alias("_id"), F.col("body").alias("_body"))
               .agg(F.collect_set("place").alias("_dropped")).checkpoint())
    marks = _marks(dropped.select(F.xxhash64("_id").alias("n")))

    @F.arrow_udf("boolean")
    def changes(ids: pa.Array) -> pa.Array:
        return pa.array(_is_marked(marks, ids.to_numpy(zero_copy_only=False)))

    # Only documents that may lose lines are moved.
    changed = docs.where(changes(F.xxhash64("doc_id")))
    lines_of = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines_of) - 1), "_dropped")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines_of, i)), "\n"))
    return (changed.join(dropped.hint("shuffle_hash"),
                         (changed["doc_id"] == dropped["_id"]) & (F.xxhash64(changed["text"]) == dropped["_body"]), "left")
            .select(*[text.alias(c) if c == "text" else changed[c] for c in docs.columns])
            .unionByName(docs.where(~changes(F.xxhash64("doc_id")))))
