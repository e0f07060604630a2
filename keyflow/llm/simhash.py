"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has one bit for each of 64 majority votes of the hashes of a
text's word shingles, so similar texts differ in few bits.  All pairs of
fingerprints within a bit distance are found with vantage-point trees: points
are split by their distance from a vantage point, and by the triangle
inequality a point's neighbours can only lie in branches whose distances
overlap its own, widened by the search radius.

Trees over whole fingerprints prune poorly, since unrelated fingerprints all
lie about 32 bits apart.  The 64 bits are therefore cut into bands, one tree
each: of ``d`` differing bits at most ``d // bands`` fall into some band, which
is that band's search radius.  With four bands and three bits it is zero, so
every fingerprint visits one shard for each band.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import components
from keyflow.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BANDS = 4
# Levels of the trees that spread fingerprints over shards; each splits up to 65 ways.
LEVELS = 6
# Members up to which a shard is searched pair by pair.
SMALL = 24

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of a text; zero if it has no words.

    A-Z are lower-cased, words end at ASCII white space, and a text with fewer
    words than a shingle is one shingle.  A bit is set if more than half of the
    shingles' XXH64 hashes (seed 42) have it.
    """
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    n = max(1, len(found) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def shards(codes: np.ndarray, bits: int, radius: int, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """Leaves of a vantage-point tree that each code's search ball reaches.

    Returns positions in ``codes`` and leaf numbers.  Each node's vantage point
    is drawn from its own number; its branches are the distances from it, and a
    code takes every branch within ``radius`` of its own distance.  Two codes
    within ``radius`` bits share a leaf: the branches that one takes include the
    other's own.
    """
    at = np.arange(len(codes))
    node = np.zeros(len(codes), np.uint64)
    mask = np.uint64((1 << bits) - 1)
    for _ in range(levels):
        mixed = (node + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        vantage = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(64 - 48)
        vantage = (vantage ^ (vantage >> np.uint64(17))) & mask
        distance = np.bitwise_count(codes[at] ^ vantage).astype(np.int64)
        if radius:
            reach = 2 * radius + 1
            distance = (distance[:, None] + np.arange(-radius, radius + 1)).ravel()
            at, node = np.repeat(at, reach), np.repeat(node, reach)
            inside = (distance >= 0) & (distance <= bits)
            at, node, distance = at[inside], node[inside], distance[inside]
        node = (node ^ (distance.astype(np.uint64) + np.uint64(1))) * np.uint64(0xD6E8FEB86659FD93)
        node ^= node >> np.uint64(32)
    return at, node


def _scatter(bands: int, distance: int):
    width = 64 // bands

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for band in range(bands):
                low = band * width
                bits = 64 - low if band == bands - 1 else width
                codes = prints >> np.uint64(low) & np.uint64((1 << bits) - 1)
                at, leaf = shards(codes, bits, distance // bands)
                leaf = leaf * np.uint64(bands) + np.uint64(band)
                yield pa.RecordBatch.from_arrays([pa.array(leaf.view(np.int64)), pa.array(prints[at].view(np.int64))],
                                                 ["shard", "fingerprint"])
    return run


def join_close(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each of distinct ``prints``, the position of the first member of its component.

    Components are those of the graph that links prints within ``distance``
    bits.  Each print found is searched for among those not yet found, which
    are kept in order of their distance from a vantage point: only the stretch
    that the triangle inequality allows is compared.
    """
    away = np.bitwise_count(prints ^ prints[0]).astype(np.int64)
    left = np.argsort(away, kind="stable")
    root = np.full(len(prints), -1)
    while len(left):
        first = left[0]
        root[first], queue, left = first, [first], left[1:]
        while queue and len(left):
            x = queue.pop()
            low, high = np.searchsorted(away[left], [away[x] - distance, away[x] + distance + 1])
            near = np.bitwise_count(prints[left[low:high]] ^ prints[x]) <= distance
            if near.any():
                found = left[low:high][near]
                root[found] = first
                queue.extend(found.tolist())
                left = np.delete(left, np.flatnonzero(near) + low)
    return root


def _links(distance: int):
    def search(shard: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        sizes = np.diff(np.r_[starts, len(shard)])
        size = np.repeat(sizes, sizes)
        a, b = [], []
        for step in range(1, min(SMALL, int(sizes.max()))):  # small shards: all pairs, by how far apart they stand
            near = np.flatnonzero((shard[step:] == shard[:-step]) & (size[step:] <= SMALL))
            near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= distance]
            a.append(prints[near])
            b.append(prints[near + step])
        for start, length in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
            own = np.unique(prints[start:start + length])
            root = join_close(own, distance)
            a.append(own)
            b.append(own[root])
        a, b = np.concatenate([*a, prints[:0]]), np.concatenate([*b, prints[:0]])
        return a[a != b], b[a != b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                shard = np.r_[shard, batch.column("shard").to_numpy(zero_copy_only=False)]
                prints = np.r_[prints, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)]
            if not len(shard):
                continue
            # The last shard may go on in the next batch.
            whole = len(shard) if batch is None else int(np.searchsorted(shard, shard[-1]))
            if whole:
                a, b = search(shard[:whole], prints[:whole])
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                shard, prints = shard[whole:], prints[whole:]
    return run


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, bands: int = BANDS) -> DataFrame:
    """Links (a, b) that join all distinct ``prints`` within ``distance`` bits of each other.

    Small shards give every such pair; in large ones a component gives one link
    for each member, so the links never outnumber the rows of the shards.
    """
    spread = prints.select("fingerprint").mapInArrow(_scatter(bands, distance), "shard long, fingerprint long")
    return (spread.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(_links(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    bands: int = BANDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and ``component_id`` is the smallest id that links reach.  Texts without
    words (empty or null) all have fingerprint zero and so belong together.  Rows
    without an id get a component too, or null if all its rows lack one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(link_fingerprints(distinct, distance, bands))
    tied = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    lowest = tied.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(tied.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
