"""Shards, hard negatives and spelling variants against brute-force versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import negatives, sharding, spellings

DOCS = "doc_id long, text string, shard string"
ODD = [None, "", " ", "\n\n", "x" * 5000, "漢字 かな", "Émile's naïve café — 50 %"]


def documents(spark, texts):
    """Documents with an extra column whose name clashes with one of the results, and rows without an id."""
    rows = [(i, t, "given") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None), (None, "no id", None)], DOCS)


# -- shards --------------------------------------------------------------------

def test_shards_are_numbered_without_gaps_and_cover_every_row(spark):
    docs = documents(spark, [*ODD, *(f"text {i % 40}" for i in range(900))])
    docs = docs.unionByName(docs.where("doc_id < 3"))
    rows = sharding.assign_shards(docs, sharding.shard_tree(8)).collect()
    assert len(rows) == docs.count()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["doc_id"], set()).add(r["shard"])
    assert all(len(shards) == 1 for shards in by_id.values())
    for shard in range(8):
        slots = sorted((r["slot"], r["doc_id"] or -1) for r in rows if r["shard"] == shard)
        assert [s for s, _ in slots] == list(range(len(slots))) and slots
        assert [d for _, d in slots] == sorted(d for _, d in slots)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.where("doc_id IS NOT NULL").collect()}
    for r in rows:
        text = texts.get(r["doc_id"], "no id").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))


def test_large_shards_are_numbered_in_blocks(spark):
    docs = documents(spark, ["t"] * 3000)
    plain = sharding.assign_shards(docs, sharding.shard_tree(4)).orderBy("doc_id", "slot").collect()
    spark.conf.set("spark.keyflow.ordered.blockRows", "100")
    try:
        split = sharding.assign_shards(docs, sharding.shard_tree(4)).orderBy("doc_id", "slot").collect()
    finally:
        spark.conf.unset("spark.keyflow.ordered.blockRows")
    assert split == plain


@pytest.mark.parametrize("shards", [1, 5, 8, 9, 12])
def test_one_more_shard_takes_rows_only_into_itself(spark, shards):
    ids = spark.range(20000)
    before, after = (sharding.choose_shard(F.col("id"), sharding.shard_tree(n, planned=shards)) for n in (shards, shards + 1))
    moved = ids.select(before.alias("a"), after.alias("b")).where("a != b").groupBy("b").count().collect()
    assert [r["b"] for r in moved] == [shards]
    assert abs(moved[0]["count"] - 20000 / (shards + 1)) < 600


def test_weights_decide_shares_and_confine_movement(spark):
    tree = {"east": {"e1": {0: 1.0, 1: 3.0}, "e2": {2: 2.0}}, "west": {"w1": {3: 2.0, 4: 0.0}}}
    heavier = {**tree, "east": {"e1": {0: 1.0, 1: 3.0}, "e2": {2: 4.0}}}
    ids = spark.range(40000)
    rows = ids.select(sharding.choose_shard(F.col("id"), tree).alias("a"), sharding.choose_shard(F.col("id"), heavier).alias("b"))
    counts = Counter(r["a"] for r in rows.collect())
    assert {s: round(n / 5000) for s, n in counts.items()} == {0: 1, 1: 3, 2: 2, 3: 2}
    moves = {(r["a"], r["b"]) for r in rows.where("a != b").collect()}
    # Documents enter the region and the rack that gained weight; none leave them or move elsewhere.
    assert moves and all(a != 2 and b != 3 and not {a, b} <= {0, 1} for a, b in moves)
    with pytest.raises(ValueError):
        sharding.choose_shard(F.lit(1), {"east": {"e1": {0: 0.0}}})


def test_no_documents_give_no_shards(spark):
    assert sharding.assign_shards(spark.createDataFrame([], DOCS), sharding.shard_tree(8), sharding.shard_tree(9)).count() == 0


# -- hard negatives --------------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


def slow_negatives(rows, step, positives=5, negatives_=5):
    """Every anchor scored against every row."""
    usable = [(i, np.array([int(np.floor(256 * np.float64(np.float32(x)))) for x in v], object), label) for i, v, label, _ in rows
              if i is not None and v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for anchor, q, label in usable:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, other) for i, v, other in usable)
        same = [(-s, i) for s, i, other in scored if other == label and i != anchor][:positives]
        for score, positive in same:
            hard = [(i, -s) for s, i, other in scored if other != label and 80 * score <= 100 * -s <= 100 * score][:negatives_]
            out |= {(anchor, positive, n + 1, i, score, s) for n, (i, s) in enumerate(hard)}
    return out


@pytest.mark.parametrize("width, values, block", [(4, None, 1 << 23), (3, [-0.5, 0.0, 0.25, 0.5], 1 << 23), (24, None, 6000)])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, width, values, block):
    monkeypatch.setattr(negatives, "BLOCK_BYTES", block)
    rng = random.Random(width)
    rows = [(i, [rng.choice(values) if values else rng.gauss(0.3, 1) for _ in range(width)], rng.choice([1, 1, 2, 3]), "given")
            for i in range(700)]
    rows += [(None, rows[0][1], 1, None), (1000, None, 1, None), (1001, [float("nan")] * width, 1, None), (1050, [None] * width, 1, None),
             (1100, [float("inf")] * width, 2, None), (1150, rows[3][1], None, None), (1200, [0.0] * width, 1, None),
             (1250, [], 1, None), (1300, [0.5] * width, 9, None)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 50 == 0)
    got = [tuple(r) for r in got.collect()]
    assert set(got) == slow_negatives(rows, 50) and len(got) == len(set(got))


def test_many_groups_of_anchors_find_the_same(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0.2, 1) for _ in range(6)], i % 3, None) for i in range(300)]
    monkeypatch.setattr(negatives, "BATCH_ANCHORS", 8)
    monkeypatch.setattr(negatives, "SENT_BATCHES", 2)
    got = negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, 2, 3)
    assert {tuple(r) for r in got.collect()} == slow_negatives(rows, 5, 2, 3)


def test_searches_stop_before_the_end_of_the_lists():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * rng.normal(size=(4000, 2)))
    block = negatives.Block(np.arange(4000), np.zeros(4000), vectors)
    scored = []
    block.vectors = type("Counted", (), {"shape": vectors.shape, "__getitem__": lambda _, rows: scored.extend(rows) or vectors[rows]})()
    anchor = np.array([300.0, -200.0])
    found = list(block.best(anchor, np.ones(4000, bool), np.array([[-np.inf, np.inf]]), 5))
    assert [s for _, _, s in found] == sorted(vectors @ anchor, reverse=True)[:5]
    assert len(scored) == len(set(scored)) < 1000


def test_no_vectors_give_no_negatives(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


# -- spelling variants ------------------------------------------------------------

def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_variants(texts, shortest=6, least=5, ratio=5):
    counts = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), word)] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= ratio * counts[w] else None for w in counts}
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spellings, "SLICE_CHARS", 50)
    monkeypatch.setattr(spellings, "HELD_WORDS", 20)
    rng = random.Random(7)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abcdéÿ÷") for _ in range(rng.randrange(6, 9)))
        for step, copies in enumerate([1, 6, 40, 220]):  # chains of variants, each more common than the last
            words += [word if rng.random() < 0.8 else word[0].upper() + word[1:]] * (copies * rng.randrange(1, 3))
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1:]])
    rng.shuffle(words)
    texts = [*ODD * 5, *(" ".join(words[i:i + 90]) + ". " for i in range(0, len(words), 90)), "short run"]
    rows = [tuple(r) for r in spellings.spelling_variants(documents(spark, texts)).collect()]
    expected = slow_variants([*texts, "no id", "no id"])
    assert set(rows) == expected and len(rows) == len(expected)
    assert any(root not in (word, form) for word, form, root, *_ in rows)


def test_edit_codes_are_the_codes_of_all_edits():
    def code(symbols):
        return sum(s * pow(int(spellings.FACTOR), len(symbols) - 1 - i, 1 << 64) for i, s in enumerate(symbols)) % (1 << 64)

    for word in ["a", "ab", "naïve", "variant"]:
        symbols, alphabet = [int(s) for s in spellings.reduced(word)], range(1, spellings.SYMBOLS + 1)
        edits = {tuple(symbols[:i] + symbols[i + 1:]) for i in range(len(symbols))}
        edits |= {tuple(symbols[:i] + [c] + symbols[i + 1:]) for i in range(len(symbols)) for c in alphabet}
        edits |= {tuple(symbols[:i] + [c] + symbols[i:]) for i in range(len(symbols) + 1) for c in alphabet}
        got = spellings.edit_codes(word)
        assert sorted(int(c) % (1 << 64) for c in got) == sorted(code(e) for e in edits)
        assert spellings.reduced_code(word) in got


def test_texts_without_words_have_no_variants(spark):
    assert spellings.spelling_variants(documents(spark, ODD[:4])).count() == 0
    assert spellings.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
