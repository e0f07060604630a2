"""Live jobs: the same result however the logs are cut into batches, after a stop, and as reference SQL states."""

from __future__ import annotations

import os
import random
import tempfile
import time
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyflow.plans.health import HEARTBEAT_WINDOW_STATE_SQL, PATIENT_ROOM_JOIN_SQL, patient_room_changelog
from keyflow.plans.retail import retail_fanout
from keyflow.plans.users import USER_ADDRESS_GLOBAL_JOIN_SQL, USER_TABLE_JOIN_CHANGES_SQL
from keyflow.sources.logs import read_log
from keyflow.streaming import  purchases, silence


def land(spark, root: str, job, source: str, files: dict[str, int], part: int = 0, parts: int = 1) -> None:
    """Write part ``part`` of ``parts`` of each log of ``job`` in arrival order, replayed copies last, as a number of files."""
    for name in job.logs:
        log = read_log(spark, source, name)
        copy = F.row_number().over(Window.partitionBy("seq").orderBy("ts"))
        pieces = files[name]
        cut = log.withColumn("copy", copy).withColumn("file", F.ntile(pieces * parts).over(Window.orderBy("copy", "seq")) - 1)
        for i in range(part * pieces, (part + 1) * pieces):
            cut.where(F.col("file") == i).drop("copy", "file").coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
            time.sleep(0.02)


def slow_sessions(hits, gap):
    """Closed sessions, one hit after another."""
    clock, opened, closed = None, [], []
    for _, address, time in sorted(hits):
        clock = time if clock is None else max(clock, time)
        near = [s for s in opened if s[0] == address and s[1] - gap <= time <= s[2] + gap]
        merged = (address, min([time, *(s[1] for s in near)]), max([time, *(s[2] for s in near)]), 1 + sum(s[3] for s in near))
        if merged[2] + gap > clock:
            opened = [s for s in opened if s not in near] + [merged]
        closed += [s for s in opened if s[2] + gap <= clock]
        opened = [s for s in opened if s[2] + gap > clock]
    return sorted(closed)


def slow_sliding(hits, size, grace):
    """Closed sliding windows, each hit compared with each window."""
    clock, timed = 0, []
    for _, page, time in sorted(hits):
        clock = max(clock, time)
        timed.append((page, time, clock))
    ends = {(p, e) for p, t, st in timed for e in (t, t + size + 1) if st < e + grace <= clock}
    counted = [(p, e - size, e, sum(q == p and e - size <= t <= e and st < e + grace for q, t, st in timed)) for p, e in ends]
    return sorted(w for w in counted if w[3])


def duck_folder(root: str):
    """A DuckDB connection with the logs written as folders of files as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        con.execute(f"CREATE VIEW {name.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{root}/{name}/*.parquet')")
    return con


def slow_silences(beats):
    """Silences, each patient looked at after each beat."""
    clock, last, silent, found = 0, {}, set(), []
    for seq, patient, time in sorted(beats):
        clock, last[patient] = max(clock, time), max(time, last.get(patient, time))
        now = {p for p, t in last.items() if clock - t >= 60_000}
        found += [(seq, p, "silent", last[p]) for p in now - silent] + [(seq, p, "resumed", last[p]) for p in silent - now]
        silent = now
    return sorted(found)


def test_events_of_silent_monitors_do_not_read_the_beats_again(spark, tmp_path):
    beats = spark.range(200).select(F.concat(F.lit("p"), F.col("id") % 3).alias("patient_id"), F.col("id").alias("seq"),
                                    F.timestamp_seconds(F.col("id") * 40).alias("ts"))
    beats.write.parquet(f"{tmp_path}/beats")
    beats, last = spark.read.parquet(f"{tmp_path}/beats"), spark.createDataFrame([], "patient_id string, last_beat timestamp")
    events, ends = silence.silences(beats, last, None)
    assert events.count() and ends.count() == 3
    assert not events.inputFiles() and not ends.inputFiles()


def test_silences_work_out_the_time_of_the_beats_once(spark, monkeypatch):
    kept, checkpoint = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df: kept.append(df._jdf.queryExecution().analyzed().toString()) or checkpoint(df))
    beats = spark.createDataFrame([("a", 1, 10), ("b", 2, 50), ("a", 3, 100), ("a", 4, 20)], "patient_id string, seq long, s long").select(
        "patient_id", "seq", F.timestamp_seconds("s").alias("ts"))
    last = spark.createDataFrame([("b", 5), ("c", 8)], "patient_id string, s long").select("patient_id", F.timestamp_seconds("s").alias("last_beat"))
    events, ends = silence.silences(beats, last, 8_000)
    assert sum("_in_stream_time" in plan for plan in kept) == 1
    assert {(r["patient_id"], r["s"]) for r in ends.select("patient_id", F.unix_seconds("last_beat").alias("s")).collect()} == {
        ("a", 100), ("b", 50), ("c", 8)}
    assert {(r["seq"], r["patient_id"], r["event"]) for r in events.collect()} == {(3, "c", "silent")}
