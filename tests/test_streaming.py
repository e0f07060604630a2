"""Streaming jobs equal their batch jobs when a log is replayed in arrival order."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyflow.plans import  staff, text
from keyflow.sources.logs import read_log
from tests.conftest import data_root

CHUNKS = 4


def replay_folder(spark, name: str, first: int = 1, last: int = CHUNKS, folder: str | None = None):
    """Write chunks ``first..last`` of log ``name`` (odd tables, split in seq order) as files."""
    src = read_log(spark, f"{data_root()}/odd", name)
    folder = folder or tempfile.mkdtemp(prefix=f"keyflow-{name}-")
    ranked = src.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy("seq")))
    for i in range(first, last + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return folder


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_topic_records_decode_to_the_log_layout(spark):
    from keyflow.streaming.topics import from_topic_records, to_topic_records
    # Made-up topic records for the test, in the record layout of a Kafka topic.
    value = '{"empNo":"7","name":"Ann","department":"Data&Cloud","age":40,"salary":5000.0}'
    records = spark.createDataFrame(
        [("e7", value, "staff", 0, 5, 1000), ("e7", None, "staff", 0, 6, 2000), ("e8", "{bad", "staff", 1, 0, 1500)],
        "k string, v string, topic string, partition int, offset long, t long").select(
        F.encode("k", "UTF-8").alias("key"), F.encode("v", "UTF-8").alias("value"), "topic", "partition", "offset",
        F.timestamp_millis("t").alias("timestamp"))
    log = from_topic_records(records, "staff_changes")
    assert log.columns == ["seq", "ts", "key", "deleted", "emp_no", "name", "department", "age", "salary",
                           "title", "total_salary"]
    # In order of append time across the partitions.
    got = [(r["key"], r["deleted"], r["emp_no"], r["name"], r["age"]) for r in log.orderBy("seq").collect()]
    assert got == [("e7", False, "7", "Ann", 40), ("e8", True, None, None, None), ("e7", True, None, None, None)]
    back = to_topic_records(log, F.col("key"), F.col("name"))
    assert back.columns == ["key", "value"]
