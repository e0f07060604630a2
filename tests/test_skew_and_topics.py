"""Busy keys cut at their own quantiles, and topic records read as logs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from keyflow.functions.codecs import decode_shot
from keyflow.functions.retail import reward_points
from keyflow.operators.ordered import Split, layout_of, running
from keyflow.streaming.topics import from_topic_records


def test_a_burst_is_spread_over_blocks(spark):
    # One key sends 10,000 records within 10,000 of 10,000,000 time units.
    rows = (spark.range(10_000).select(F.lit("busy").alias("k"), (F.col("id") + 5_000_000).alias("t"))
            .unionByName(spark.range(1_000).select(F.lit("calm").alias("k"), (F.col("id") * 10_000).alias("t"))))
    layout = layout_of(rows, ["k"], "t", Split(block_rows=1_000, max_hot_keys=100))
    (key, cuts), = layout.hot
    times = [r["t"] for r in rows.where("k = 'busy'").collect()]
    sizes = [sum(1 for t in times if low < t <= high) for low, high in zip([-1, *cuts], [*cuts, 10**9])]
    assert key == ("busy",) and max(sizes) <= 2_000


@pytest.mark.parametrize("split", [Split(), Split(block_rows=3, max_hot_keys=50)])
def test_running_sums_skip_nulls_and_start_before_zero(spark, split):
    values = [None, None, 1.5, None, 2.0, None, None, None, 3.0, None, 4.0, None]
    rows = spark.createDataFrame([("k", i - 6, v) for i, v in enumerate(values)], "k string, t long, v double")
    got = running(rows, ["k"], ["t"], {"total": ("sum", F.col("v"))}, split=split).orderBy("t").collect()
    want, total = [], None
    for v in values:
        total = total if v is None else (total or 0.0) + v
        want.append(total)
    assert [r["total"] for r in got] == want


def test_text_after_a_shot_is_corrupt(spark):
    texts = ['{"score":1} xyz', '{"score":1}', ' {"playerName":"a } b","score":2} ', '{"score":1}{"score":2}']
    got = spark.createDataFrame([(t,) for t in texts], "v string").select(decode_shot(F.col("v")).alias("s")).collect()
    assert [r["s"] is None for r in got] == [True, False, False, True]


def test_missing_price_gives_no_points(spark):
    assert spark.range(1).select(reward_points(F.lit(None).cast("double"), F.lit(2)).alias("p")).first()["p"] is None


def test_topic_records_arrive_in_append_order_and_keep_their_fields(spark):
    purchase = json.dumps({"firstName": "Ada", "customerId": "C1", "quantity": 2, "price": 3.5})
    records = spark.createDataFrame(
        [(b"a", purchase.encode(), p, o, t) for p, o, t in [(0, 7, 1), (1, 3, 2), (0, 8, 3)]],
        "key binary, value binary, partition int, offset long, at long").withColumn("timestamp", F.timestamp_millis("at"))
    got = from_topic_records(records, "purchase_log").orderBy("seq").collect()
    assert [r["ts"].microsecond for r in got] == [1000, 2000, 3000]
    assert {(r["first_name"], r["customer_id"], r["price"]) for r in got} == {("Ada", "C1", 3.5)}


def test_topic_records_of_one_millisecond_keep_their_order_and_identity(spark):
    places = [(0, 4095), (0, 4096), (0, 8191), (0, 8192), (1024, 4095), (0, 4095)]  # the last is a repeated delivery
    records = spark.createDataFrame([(b"a", f"{p}-{o}".encode(), p, o) for p, o in places],
                                    "key binary, value binary, partition int, offset long")
    got = from_topic_records(records.withColumn("timestamp", F.timestamp_millis(F.lit(1))), "user_info", after=10)
    assert [(r["seq"], r["value"]) for r in got.orderBy("seq").collect()] == [
        (11, "0-4095"), (12, "0-4096"), (13, "0-8191"), (14, "0-8192"), (15, "1024-4095")]


def test_null_text_deletes_a_topic_key(spark):
    records = spark.createDataFrame([(b"a", b"null", 0, 0, 1)], "key binary, value binary, partition int, offset long, at long")
    got = from_topic_records(records.withColumn("timestamp", F.timestamp_millis("at")), "room_changes").first()
    assert got["key"] == "a" and got["deleted"]
