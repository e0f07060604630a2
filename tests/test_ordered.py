"""Ordered scans agree with a plain sequential walk, with and without hot-key splits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyflow.operators.ordered import Split, running, with_stream_time


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", "c", None]
    rows = []
    for i in range(n):
        seq = i * 7 + rnd.randint(0, 5)
        rows.append((rnd.choice(keys), seq, rnd.randint(-50, 100), rnd.choice([None, 1, 2, 3])))
    rnd.shuffle(rows)
    return rows


def _model(rows):
    """Sequential walk per key in seq order."""
    out = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: r[1]):
        state = by_key.setdefault(r[0], {"sum": 0, "count": 0, "max": None, "prev": None})
        state["sum"] += r[2]
        state["count"] += r[3] is not None
        state["max"] = r[2] if state["max"] is None else max(state["max"], r[2])
        out[r[1]] = (state["sum"], state["count"], state["max"], state["prev"])
        state["prev"] = (r[2], r[3])
    return out


SPLITS = [None, Split(block_rows=20, max_hot_keys=4, max_blocks=16), Split(block_rows=5, max_hot_keys=100)]


@pytest.mark.parametrize("split", SPLITS)
@pytest.mark.parametrize("seed", [1, 2])
def test_running_matches_sequential_model(spark, split, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k string, seq long, v int, w int")
    got = running(df, ["k"], [F.col("seq")],
                  aggs={"s": ("sum", F.col("v")), "c": ("count", F.col("w")), "m": ("max", F.col("v"))},
                  previous=["v", "w"], split=split)
    want = _model(rows)
    result = {r["seq"]: (r["s"], r["c"], r["m"], None if r["previous"] is None else tuple(r["previous"]))
              for r in got.collect()}
    assert result == want


@pytest.mark.parametrize("split", SPLITS)
def test_stream_time_is_running_max_of_event_time(spark, split):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 10_000)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, t long").withColumn("ts", F.timestamp_millis("t"))
    got = {r["seq"]: r["st"] for r in with_stream_time(df, split=split)
           .select("seq", F.unix_millis("stream_time").alias("st")).collect()}
    best = -1
    for seq, t in rows:
        best = max(best, t)
        assert got[seq] == best


def test_struct_maximum_keeps_latest_version(spark):
    rows = [("k", 1, "a"), ("k", 3, "c"), ("k", 2, "b"), ("j", 5, "x")]
    df = spark.createDataFrame(rows, "k string, seq long, v string")
    got = running(df, ["k"], [F.col("seq")], aggs={"cur": ("max", F.struct("seq", "v"))},
                  split=Split(block_rows=1, max_hot_keys=10))
    assert {r["seq"]: r["cur"]["v"] for r in got.collect()} == {1: "a", 2: "b", 3: "c", 5: "x"}


def test_split_settings_come_from_the_session(spark):
    from keyflow.operators.ordered import layout_of
    df = spark.range(100).withColumn("k", F.lit("only"))
    assert layout_of(df, ["k"], "id").hot is None
    spark.conf.set("spark.keyflow.ordered.blockRows", "10")
    try:
        layout = layout_of(df, ["k"], "id")
        assert layout.hot == [(("only",), list(range(9, 100, 10)))]
    finally:
        spark.conf.unset("spark.keyflow.ordered.blockRows")


@pytest.mark.parametrize("seed", [7, 8])
def test_interval_join_matches_brute_force(spark, seed):
    from keyflow.operators.joins import interval_join
    rnd = random.Random(seed)
    bound = 100
    left = [(i, rnd.choice(["u", "u", "u", "v", "w"]), rnd.randint(0, 2000)) for i in range(120)]
    right = [(1000 + i, rnd.choice(["u", "v", "x"]), rnd.choice([0, 100, 101, 99]) + rnd.randint(0, 20) * 100)
             for i in range(120)]
    ldf = spark.createDataFrame(left, "lid long, k string, lt long").withColumn("lts", F.timestamp_millis("lt"))
    rdf = spark.createDataFrame(right, "rid long, k string, rt long").withColumn("rts", F.timestamp_millis("rt"))
    got = sorted((r["lid"], r["rid"]) for r in interval_join(ldf, rdf, "k", "lts", "rts", bound).collect())
    want = sorted((a, b) for a, ka, ta in left for b, kb, tb in right if ka == kb and abs(ta - tb) <= bound)
    assert got == want


@pytest.mark.parametrize("strict", [True, False])
@pytest.mark.parametrize("split", [None, Split(block_rows=5, max_hot_keys=4)])
def test_as_of_matches_brute_force(spark, strict, split):
    from keyflow.operators.joins import as_of
    rnd = random.Random(11)
    table = [(rnd.choice(["hot", "hot", "a", None]), rnd.randint(0, 50), v, rnd.choice(["x", "y", None]))
             for v in range(80)]
    queries = [(q, rnd.choice(["hot", "a", "b", None]), rnd.randint(0, 50)) for q in range(60)]
    tdf = spark.createDataFrame(table, "k string, t long, v long, payload string")
    qdf = spark.createDataFrame(queries, "qid long, k string, t long")
    got = {r["qid"]: (r["match"]["version"], r["match"]["payload"]) if r["match"] else None
           for r in as_of(qdf, tdf, F.col("k"), F.col("t"), F.col("k"), F.col("t"), F.col("v"),
                          ["payload"], strict=strict, split=split).collect()}
    want = {}
    for qid, k, t in queries:
        cands = [(v, p) for tk, tt, v, p in table
                 if k is not None and tk == k and (tt < t if strict else tt <= t)]
        want[qid] = max(cands) if cands else None
    assert got == want


def _hits(spark):
    """Hits of one busy address with pauses, some delivered twice; made up for the tests."""
    rows = [(i, 1_000 * i + 90_000 * (i // 7), f"/{i * i % 5}", "a" if i % 9 else "b") for i in range(80)]
    return (spark.createDataFrame(rows + rows[::3], "seq long, ms long, page string, remote_address string")
            .select("seq", F.timestamp_millis("ms").alias("ts"), "page", "remote_address"))


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lateness_of_a_large_log_goes_through_its_records_once(spark):
    from keyflow.plans.delivery import lateness

    deliveries = _hits(spark).select(F.lit("web_hits").alias("log"), "seq", "ts")
    split = lateness(deliveries, Split(block_rows=5))
    assert split.collect() == lateness(deliveries).collect()
    assert "seq#" not in _plan(split)
