"""Corpus operations against brute-force versions, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflow.llm import decontamination, language, lines, main_text, pieces, quality, simhash, spots, token_files, tokens
from keyflow.llm.components import components
from tests.conftest import data_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " ", "\n\n", "the", "!!!", "a  b\n \tc ", "漢字 かな", "x" * 3000, "Émile's naïve café — 50 %"]


def documents(spark, texts, langs=None):
    rows = [(i, t, (langs or {}).get(i), None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], DOCS)


def prose(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_components_equal_a_sequential_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(40)]
    root = {n: n for link in links for n in link}
    for _ in range(len(root)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n != r}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_are_majority_votes():
    def slow(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes) > 0)

    texts = [*ODD, prose(random.Random(2), 90), "A b C A b C A b C"]
    assert [simhash.fingerprint(t) for t in texts] == [slow(t) for t in texts]


@pytest.mark.parametrize("bands", [1, 2, 4])
def test_all_close_fingerprints_are_joined(spark, bands):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:20]:
        prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(3)}
    centre = rng.getrandbits(64)  # more variants of one print than are compared pair by pair
    prints |= {centre ^ (1 << i) for i in range(40)}
    root = {p: p for p in prints}
    close = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 3]
    for _ in range(10):
        for a, b in close:
            root[a] = root[b] = min(root[a], root[b])
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 3, bands if bands > 1 else 2)
    got = components(links)
    groups = {}
    for r in got.collect():
        groups.setdefault(r["root"], {r["root"]}).add(r["node"])
    want = {}
    for p, r in root.items():
        want.setdefault(r, set()).add(int(np.uint64(p).astype(np.int64)))
    assert {frozenset(g) for g in groups.values()} == {frozenset(g) for g in want.values() if len(g) > 1}


def test_near_duplicates_have_the_smallest_id(spark):
    text = prose(random.Random(4), 300)
    got = {r["doc_id"]: r["component_id"] for r in
           simhash.near_duplicates(documents(spark, ["other words here now", text, text.upper(), text.replace(" ", "\n\t"), None, ""])).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4, None: None}


def test_lines_keep_their_first_occurrence(spark):
    rng = random.Random(5)
    line = prose(rng, 60)
    near = line.replace(line.split()[30], "changed", 1)
    got = {r["doc_id"]: r["text"] for r in lines.dedup_lines(
        documents(spark, [f"one of a kind\n{line}", f"{near}\n\nlast line of this text", f"{line}\n{line}", None, ""])).collect()}
    assert got == {0: f"one of a kind\n{line}", 1: "\nlast line of this text", 2: "", 3: None, 4: "", None: "no id"}


def test_short_lines_with_a_changed_word_are_near_copies(spark):
    copies = [
        ("Share this page with all of us", "Share this page with all of it"),
        ("All prices include tax and delivery to you", "All prices include tax and delivery to us"),
        ("The museum is open from ten to five on every day but Monday",
         "The museum is open from ten to five on every day but Sunday"),
        ("Please read the terms of use and the notes on privacy before you write a comment",
         "Please read the terms of use and the notes on privacy before you post a comment"),
        ("Our newsletter brings you the best recipes of the week, straight from the kitchen to your inbox",
         "Our newsletter brings you the best recipes of the month, straight from the kitchen to your inbox"),
        ("This article was first printed in the spring edition of the magazine and is shown here with the consent of its author",
         "This article was first printed in the autumn edition of the magazine and is shown here with the consent of its author"),
    ]
    others = ["The museum shop sells books, cards and a few old maps of the town", "Share your best recipes with us"]
    first, changed = zip(*copies)
    got = lines.dedup_lines(documents(spark, [*first, *others, *changed])).where("doc_id is not null").orderBy("doc_id")
    assert [r["text"] for r in got.collect()] == [*first, *others, *[""] * len(copies)]


def test_similar_lines_are_tied_like_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK", 16)  # large buckets are compared in several blocks
    rng = random.Random(6)
    texts = [prose(rng, 40) for _ in range(60)]
    for t in texts[:30]:
        words = t.split()
        for _ in range(rng.randrange(1, 3)):
            words[rng.randrange(40)] = "new"
        texts.append(" ".join(words))
    words = prose(rng, 60).split()
    for i in range(60):  # each line is like the next ones only, yet many share a bucket
        words[i] = f"changed{i}"
        texts.append(" ".join(words))
    hashes = {t: int(np.uint64(xxhash.xxh64_intdigest(t.encode(), 42)).astype(np.int64)) for t in texts}
    root = {t: t for t in texts}
    alike = [pair for pair in combinations(root, 2) if lines.alike(*pair, 0.8)]
    for _ in range(len(texts)):
        for a, b in alike:
            root[a] = root[b] = min(root[a], root[b])
    want = {frozenset(hashes[t] for t in texts if root[t] == r) for r in set(root.values())}
    groups = {h: {h} for h in hashes.values()}
    for r in lines.line_components(documents(spark, texts).where("doc_id is not null")).collect():
        groups[r["root"]] |= groups.pop(r["node"])
    assert {frozenset(g) for g in groups.values()} == want
    assert max(map(len, want)) > lines.ANCHORS + 1


def test_lines_at_the_similarity_bound_share_a_band():
    rng = random.Random(13)
    pairs = []
    while len(pairs) < 2000:
        line = prose(rng, rng.randrange(6, 40))
        words = line.split()
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(99)}"
        other = " ".join(words)
        if lines.alike(line, other, 0.8) and not lines.alike(line, other, 0.85):
            pairs.append((line, other))
    one, two = (lines.band_keys(lines.signatures(list(side))[0]) for side in zip(*pairs))
    assert (one == two).any(axis=1).mean() > 0.985


def test_sketches_tell_most_unlike_lines_apart_but_no_similar_ones():
    rng = random.Random(14)
    texts = [prose(rng, rng.randrange(30, 90)) for _ in range(300)]
    changed = [t.replace(rng.choice(t.split()), "x", 1) for t in texts]
    alike = [lines.alike(a, b, 0.8) for a, b in zip(texts, changed)]
    assert sum(alike) > 250
    for made, agree in ((lines.sketches, lines.sketches_agree), (lines.short_signatures, lines.signatures_agree)):
        one, two = (made(*lines.signatures(side)) for side in (texts, changed))
        assert agree(one, two)[alike].all()
        assert agree(one, np.roll(one, 1, axis=0)).mean() < 0.1


def test_sketches_of_short_lines_agree_if_the_lines_are_similar():
    rng = random.Random(15)
    texts = [prose(rng, rng.randrange(2, 40)) for _ in range(2000)]
    changed = [t[:i] + "x" + t[i + 1:] for t in texts for i in [rng.randrange(len(t))]]

    def made(side):
        full, filled = lines.signatures(side)
        short = np.flatnonzero(filled < lines.SKETCH_BINS)
        sketch = lines.sketches(full, filled)
        sketch[short] = lines.short_sketches([side[i] for i in short])
        return sketch

    one, two = made(texts), made(changed)
    alike = [lines.alike(a, b, 0.8) for a, b in zip(texts, changed)]
    assert sum(alike) > 500
    assert lines.sketches_agree(one, two)[alike].all()
    few, many = (one[[i for i, t in enumerate(texts) if low <= len(t) < high]] for low, high in ((20, 40), (150, 190)))
    assert lines.sketches_agree(few, np.roll(few, 1, axis=0)).mean() < 0.1
    assert lines.sketches_agree(few[:50], many[:50]).mean() < 0.2


@pytest.mark.parametrize("bucket", [1 << 14, 20])
def test_unlike_lines_of_one_bucket_are_neither_paired_nor_looked_at_again(monkeypatch, bucket):
    monkeypatch.setattr(lines, "BUCKET", bucket)
    rng = random.Random(16)
    texts = [prose(rng, 60, 5000) for _ in range(300)]
    texts += [t.replace(t.split()[9], "x", 1) for t in texts[:40]]
    sketch = lines.sketches(*lines.signatures(texts))
    rows = np.vstack([np.full(len(texts), 7), np.arange(len(texts)), sketch.T])
    parts = [pa.RecordBatch.from_arrays(list(map(pa.array, rows[:, i:i + 50])), list("blsm")) for i in range(0, len(texts), 50)]
    found = pa.Table.from_batches(lines._in_buckets(iter(parts))).to_pylist()
    pairs = {(r["a"], r["b"]) for r in found if r["band"] is None}
    again = [r["a"] for r in found if r["band"] is not None]
    if bucket > len(texts):
        assert pairs >= {(i, 300 + i) for i in range(40)} and len(pairs) < 150 and not again
    else:  # too large to compare at once: every line is looked at again, once
        assert sorted(again) == list(range(len(texts)))


def test_shingle_sets_tell_similar_lines_like_the_lines_themselves():
    rng = random.Random(17)
    texts = [prose(rng, rng.randrange(1, 40)) for _ in range(200)] + ["a", "漢字 かな", "a" * 50]
    changed = [t.replace(rng.choice(t.split()), "x", 1) for t in texts]
    for a, b, one, two in zip(texts, changed, lines.shingle_sets(texts), lines.shingle_sets(changed)):
        assert lines.sets_alike(one, two, 0.8) == lines.alike(a, b, 0.8)


def test_bitmaps_never_rule_out_a_similar_pair():
    rng = random.Random(12)
    base = [prose(rng, rng.randrange(2, 40)) for _ in range(40)]
    texts = base + [t.replace(rng.choice(t.split()), "x", 1) for t in base] + ["a" * 8, "a" * 9, "a" * 30]
    rows = lines.bitmaps(texts, 128)
    for (i, a), (j, b) in combinations(enumerate(texts), 2):
        assert lines.may_be_alike(rows[:, [i]], rows[:, [j]], 0.8)[0] or not lines.alike(a, b, 0.8)


def test_short_benchmark_items_are_found_inside_long_documents(spark):
    rng = random.Random(14)
    items = ["Only four words here", "two words", "single", "", None]
    docs = [f"{prose(rng, 3000)}. ONLY four, words here! {prose(rng, 50)}", "a single text of two\nwords", "only four words", "Single.", *ODD]
    found = decontamination.contained_items(documents(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(0, 0, 1.0), (1, 1, 1.0), (3, 2, 1.0)]


def test_benchmark_items_are_found_inside_long_documents(spark):
    rng = random.Random(7)
    items = [prose(rng, n) for n in (3, 9, 30, 70, 150)]
    docs = [prose(rng, 4000) + " " + items[i % 5].upper() + ". " + prose(rng, 10) for i in range(10)] + [prose(rng, 50), *ODD]
    table = spark.createDataFrame([*enumerate(items), (9, None), (None, "x")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(documents(spark, docs), table).collect()}
    assert got == {(i, i % 5) for i in range(10)}
    assert decontamination.decontaminate(documents(spark, docs), table).count() == len(docs) + 1 - 10
    assert decontamination.contained_items(documents(spark, docs), table.where("false")).count() == 0


def test_pieces_equal_the_librarys_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    rng = random.Random(8)
    texts = [*ODD, "".join(rng.choice("abcdehinort ") for _ in range(4000)), "".join(rng.choice("abehinort") for _ in range(3000))]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in pieces.encode_and_decode(documents(spark, texts), model).where("doc_id is not null").collect():
        assert r["ids"] == library.encode(texts[r["doc_id"]] or "") and r["text"] == (texts[r["doc_id"]] or "")


def test_piece_memories_stay_small_and_change_no_ids(monkeypatch):
    for name in ("MEMORY_WORDS", "MEMORY_PARTS", "MEMORY_PAIRS"):
        monkeypatch.setattr(pieces, name, 60)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        encoder = pieces.Pieces(file.read())
    library, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(17)
    for _ in range(200):
        text = " ".join("".join(rng.choice("abehinort漢字.") for _ in range(rng.randrange(1, 9))) for _ in range(10))
        assert encoder.encode(text).tolist() == library.encode(text)
    held = [value for value in vars(encoder).values() if isinstance(value, pieces.Memory)]
    assert len(held) == 3 and all(len(memory) + len(memory._older) <= 80 for memory in held)


def test_token_files_hold_the_librarys_ids_in_order(spark, tmp_path):
    texts = [*ODD, "it's the <|endoftext|>, don't!", prose(random.Random(9), 500)]
    tokenizer = Tokenizer.from_str(definition("word_bpe_49k.json"))
    want, start = [], 0
    docs = documents(spark, texts).where("doc_id is not null")
    for text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    token_files.write_token_files(docs, definition("word_bpe_49k.json"), 2, f"{tmp_path}/files")
    got = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("doc_id")
    assert [(r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in got.collect()] == want
    counts = tokens.count_tokens(docs, definition("word_bpe_49k.json")).orderBy("doc_id").collect()
    assert [r["n_tokens"] + 1 for r in counts] == [n for _, n, _ in want]


def test_packed_numbers_come_back():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for count in range(len(numbers) + 1):
        assert token_files.unpack(*token_files.pack(numbers[:count]), count).tolist() == numbers[:count].tolist()


def test_spots_of_next_documents_and_copies(spark):
    rng = random.Random(10)
    texts = [" the ".join(prose(rng, 3) for _ in range(40)) for _ in range(30)]
    texts += [texts[0], texts[1] + " more words", None]
    rows = spots.with_next(documents(spark, texts).where("doc_id is not null")).collect()
    assert {r["doc_id"]: r["next_text"] for r in rows} == {i: texts[i - 1] or "" for i in range(len(texts))}
    prints = spots.with_spots(documents(spark, texts), {"spots": "text"}).select("doc_id", "spots")
    copies = {r["doc_id"]: r["copy_of"] for r in spots.near_copies(prints).where("doc_id is not null").collect()}
    assert copies == {**{i: i for i in range(len(texts))}, 30: 0, 31: 1}


def test_near_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spots, "BLOCK", 16)  # large buckets are compared in several blocks
    rng = random.Random(13)
    sets, drifting = [], list(range(100, 140))
    for i in range(80):  # each set is like the next ones only, yet many share a bucket
        drifting[rng.randrange(8, 40)] = 1000 + i
        sets.append(sorted(drifting))
    sets += [sorted(rng.sample(range(12), rng.randrange(4, 8))) for _ in range(60)]
    order = rng.sample(range(len(sets)), len(sets))
    sets = [sets[i] for i in order]
    root = list(range(len(sets)))
    close = [(a, b) for a, b in combinations(root, 2)
             if 5 * len(set(sets[a]) & set(sets[b])) >= 4 * len(set(sets[a]) | set(sets[b]))]
    for _ in range(len(sets)):
        for a, b in close:
            root[a] = root[b] = min(root[a], root[b])
    got = spots.near_copies(spark.createDataFrame([*enumerate(sets)], "doc_id long, spots array<int>"))
    assert {r["doc_id"]: r["copy_of"] for r in got.collect()} == dict(enumerate(root))


def test_quality_and_language_of_held_out_documents(spark):
    root = f"{data_root()}/sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = quality.score_documents(docs, quality.train(docs, labels)).join(labels, "doc_id").where(unseen)
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    known = docs.where(unseen & F.col("lang").isNotNull()).select("doc_id", "lang")
    found = language.predict(docs, language.train(docs)).join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_is_learned_from_every_labelled_document(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, len(quality.FEATURES)))
    good = x[:, 0] + rng.normal(size=400) > 0.5
    rows = spark.createDataFrame([(list(map(float, a)), bool(g)) for a, g in zip(x, good)], "features array<double>, good boolean")
    model = quality.fit_pairs(rows)
    z = quality._expand(x, np.array(model.centre), np.array(model.scale))
    w = np.zeros(z.shape[1])
    diff = (z[good][:, None] - z[~good]).reshape(-1, len(w))  # all pairs
    for _ in range(20):
        p = 1 / (1 + np.exp(diff @ w))
        w -= np.linalg.solve((diff * (p * (1 - p))[:, None]).T @ diff / len(diff) + 1e-3 * np.eye(len(w)), 1e-3 * w - diff.T @ p / len(diff))
    assert np.abs(np.array(model.weights) - w).max() < 0.02
    assert (z @ np.array(model.weights) >= model.threshold).sum() == good.sum()


def test_odd_documents_get_defined_results(spark):
    docs = documents(spark, ODD)
    none = docs.where("false")
    model = quality.train(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_documents(docs, model).where("predicted = 1").count() == len(ODD) + 1
    prototypes = language.train(documents(spark, ["the cat and the dog"], {0: "en"}))
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, prototypes).collect()}
    assert [found[i] for i in range(7)] == ["und", "und", "und", "und", "en", "und", "en"]
    for empty in (simhash.near_duplicates(none), lines.dedup_lines(none), spots.with_next(none)):
        assert empty.count() == 0


PAGE = """<html><body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies.</div>
<div class="sidebar"><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></div><div class="post-content"><h2>A  title</h2>
<p>First <b>paragraph</b> with a number of words in it &amp; more, to read.<p>Short.</p><div class="ad-box">Buy!</div>
<p>Second paragraph with a number of words in it, to read.</div><section id="comments"><p>I like this article very much and
have read all of it.</p></section><form>Mail</form><script>var a = "<p>no</p>";</script><footer>(c)</footer>"""


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE).split("\n") == [
        "A title", "First paragraph with a number of words in it & more, to read.", "Short.",
        "Second paragraph with a number of words in it, to read."]
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(11)
    for _ in range(200):
        n = rng.randrange(1, 8)
        terminal = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [{} for _ in range(n)]
        for i, j in combinations(range(n), 2):
            if rng.random() < 0.5:
                edges[i][j] = edges[j][i] = rng.uniform(0, 2)

        def cost(label):
            return (sum(max(0, -t if own else t) for t, own in zip(terminal, label))
                    + sum(c for i in range(n) for j, c in edges[i].items() if i < j and label[i] != label[j]))

        best = min(cost([bool(mask >> i & 1) for i in range(n)]) for mask in range(2**n))
        found = main_text._Graph(list(terminal), [dict(e) for e in edges]).settle()
        assert cost(found) == pytest.approx(best)
