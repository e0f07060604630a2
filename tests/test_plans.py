"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from pyspark.sql import functions as F

from keyflow.operators import ordered
from keyflow.plans import  retail, text, users
from tests.conftest import data_root


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("simple")
    return out.getvalue()


def test_word_count_combines_before_the_shuffle(spark):
    plan = plan_of(text.word_count(spark, f"{data_root()}/sf0.001"))
    assert "partial_count" in plan


def test_lookup_join_broadcasts_the_checked_table(spark):
    plan = plan_of(users.user_address_global_join(spark, f"{data_root()}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_filters_run_before_the_deduplication_shuffle(spark):
    plan = plan_of(retail.keyed_purchases(spark, f"{data_root()}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and "GreaterThan(price,5.0)" in scan[0]


def test_split_running_total_carries_between_blocks(spark):
    rows = [("hot", i, 1) for i in range(500)] + [("cold", 1000 + i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, seq long, v int")
    out = ordered.running(df, ["k"], [F.col("seq")], aggs={"s": ("sum", F.col("v"))},
                          split=ordered.Split(block_rows=50, max_hot_keys=4))
    assert "_carry_" in plan_of(out)
    got = {r["seq"]: r["s"] for r in out.collect()}
    assert got[499] == 500 and got[1004] == 5
