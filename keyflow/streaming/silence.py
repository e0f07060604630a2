"""Live watch for heartbeat monitors that fall silent, and for those that resume.

A patient is silent while their latest beat is a minute or more behind the
latest beat of all patients.  Others' beats tell the time, so a silence is noticed at
the first beat, of any patient, that is a minute past the silent patient's last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.joins import as_of, lookup_layout
from keyflow.operators.ordered import layout_of, running
from keyflow.session import ensure_checkpoint_dir
from keyflow.streaming.arrivals import ArrivalJob, Tables, replay
from keyflow.streaming.patients import LOGS, PATIENT_DDL, ROOM_DDL, live_rows, table_changes
from keyflow.streaming.windows import carried_stream_time, reached_ms

SILENCE_MS = 60_000
# Above every arrival number.
NEVER = (1 << 63) - 1


def silences(beats: DataFrame, last: DataFrame, reached: int | None) -> tuple[DataFrame, DataFrame]:
    """Silences that begin and end with ``beats``, and each patient's latest beat after them.

    ``last`` has the patients' latest beats before (patient_id, last_beat), ``reached``
    the latest of all in milliseconds.  Output: seq, patient_id, event and last_beat.
    The few beats around silences are written to the checkpoint folder, so that the
    beats are put in order once and not again for each kind of event.
    """
    ensure_checkpoint_dir(beats.sparkSession)
    limit = F.unix_millis("last_beat") + SILENCE_MS
    timed = carried_stream_time(beats, reached)
    before = last.select("patient_id", F.lit(-1).cast("long").alias("seq"), F.col("last_beat").alias("ts"),
                         F.timestamp_millis(F.lit(reached).cast("long")).alias("stream_time"))
    # A row after each patient's last tells from the row before it how the patient was left.
    after = (beats.select("patient_id").unionByName(last.select("patient_id")).distinct()
             .select("patient_id", F.lit(NEVER).alias("seq"), *[F.lit(None).cast("timestamp").alias(name) for name in ("ts", "stream_time")]))
    known = timed.select(*before.columns).unionByName(before).unionByName(after)
    layout = layout_of(beats, ["patient_id"], "seq")
    aged = (running(known, ["patient_id"], [F.col("seq")], {"last_beat": ("max", F.col("ts"))}, layout=layout)
            .select("patient_id", "seq", "last_beat", "stream_time", (F.unix_millis("stream_time") >= limit).alias("silent")))
    steps = running(aged, ["patient_id"], [F.col("seq")], previous=["last_beat", "silent", "stream_time"], layout=layout)

    # A patient who wasn't silent may have become so by the next beat, or by the end.
    is_first = F.col("previous").isNull() & F.col("silent") & (F.col("seq") >= 0)
    is_pause = ~F.col("previous.silent") & (F.unix_millis("stream_time") >= F.unix_millis("previous.last_beat") + SILENCE_MS)
    is_later = F.col("previous.silent") & ~F.col("silent")
    is_end = F.col("seq") == NEVER
    steps = steps.where(is_end | is_first | is_pause | is_later).checkpoint()
    ends = steps.where(is_end).select("patient_id", "previous.last_beat", "previous.stream_time")
    first, pauses = steps.where(is_first), steps.where(is_pause)
    quiet = (pauses.select("patient_id", F.col("previous.last_beat").alias("last_beat"), F.col("seq").alias("next"),
                           F.col("last_beat").alias("next_beat"), F.col("silent").alias("next_silent"))
             .unionByName(ends.where(F.unix_millis("stream_time") < limit)
                          .select("patient_id", "last_beat", F.lit(NEVER).alias("next"), F.lit(None).cast("timestamp").alias("next_beat"),
                                  F.lit(True).alias("next_silent"))))
    # The first beat to arrive whose time is at the limit or past it: the smallest seq among later times.
    noticed = as_of(quiet, beats, F.lit(0), -limit, F.lit(0), -F.unix_millis("ts"), -F.col("seq"), [], strict=False,
                    layout=lookup_layout([(beats, F.lit(0), -F.unix_millis("ts"))]), keep_unkeyed=False)
    noticed = noticed.withColumn("seq", -F.col("match.version")).where(F.col("seq") < F.col("next")).checkpoint()
    columns = ["seq", "patient_id", "event", "last_beat"]
    began = noticed.withColumn("event", F.lit("silent")).select(*columns)
    soon = (noticed.where(~F.col("next_silent"))
            .select(F.col("next").alias("seq"), "patient_id", F.lit("resumed").alias("event"), F.col("next_beat").alias("last_beat")))
    later = steps.where(is_later).withColumn("event", F.lit("resumed")).select(*columns)
    events = began.unionByName(soon).unionByName(later).unionByName(first.withColumn("event", F.lit("silent")).select(*columns))
    return events, ends.select("patient_id", "last_beat")


def placed(events: DataFrame, patients: DataFrame, rooms: DataFrame) -> DataFrame:
    """Events with the patient, room and doctor as they stood at their beat; null where missing."""
    patient_layout, room_layout = (lookup_layout([(df, F.col("key"), F.col("seq"))]) for df in (patients, rooms))
    known = as_of(events, patients, F.col("patient_id"), F.col("seq"), F.col("key"), F.col("seq"), F.col("seq"),
                  ["deleted", "patient_name", "sick_room_id"], layout=patient_layout, keep_unkeyed=False)
    known = known.select(*events.columns, *[F.when(~F.col("match.deleted"), F.col(f"match.{name}")).alias(name)
                                            for name in ("patient_name", "sick_room_id")])
    found = as_of(known, rooms, F.col("sick_room_id"), F.col("seq"), F.col("key"), F.col("seq"), F.col("seq"),
                  ["deleted", "doctor_name"], layout=room_layout)
    return found.select(*known.columns, F.when(~F.col("match.deleted"), F.col("match.doctor_name")).alias("doctor_name"))


def watch(rows: DataFrame, state: Tables, after: int) -> tuple[Tables, Tables]:
    """Alerts when a monitor falls silent or resumes.  State: each patient's latest beat, patients and rooms."""
    beats = rows.where((F.col("log") == "heartbeats") & F.col("patient_id").isNotNull()).select("patient_id", "seq", "ts")
    events, last = silences(beats, state["last"], reached_ms(state["last"].select(F.col("last_beat").alias("ts"))))
    patients, rooms = table_changes(rows, state)
    return ({"alerts": placed(events, patients, rooms)},
            {"last": last, "patients": live_rows(patients), "rooms": live_rows(rooms)})


WATCH = ArrivalJob(LOGS, {"last": "patient_id string, last_beat timestamp", "patients": PATIENT_DDL, "rooms": ROOM_DDL}, watch)


def monitor_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of the live watch: a patient's monitor falls silent for a minute, or resumes."""
    return replay(spark, WATCH, root)[0]["alerts"]


# -- reference SQL (DuckDB) ----------------------------------------------------------------

MONITOR_SILENCE_ALERTS_SQL = """
WITH b AS (SELECT patient_id, seq, epoch_ms(ts) AS ms, max(epoch_ms(ts)) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS clock
           FROM (SELECT DISTINCT * FROM heartbeats) WHERE patient_id IS NOT NULL),
l AS (SELECT *, max(ms) OVER w AS last, lead(seq) OVER w AS next FROM b WINDOW w AS (PARTITION BY patient_id ORDER BY seq)),
k AS (SELECT clock, min(seq) AS noticed FROM b GROUP BY clock),
q AS (SELECT l.*, CASE WHEN k.noticed IS NOT NULL THEN greatest(k.noticed, l.seq) END AS noticed FROM l ASOF LEFT JOIN k ON l.last + 60000 <= k.clock),
s AS (SELECT *, coalesce(noticed < coalesce(next, noticed + 1), false) AS quiet FROM q),
f AS (SELECT *, coalesce(lag(quiet) OVER (PARTITION BY patient_id ORDER BY seq), false) AS was FROM s),
e AS (SELECT noticed AS seq, patient_id, 'silent' AS event, last FROM f WHERE quiet AND NOT (was AND noticed = seq)
      UNION ALL SELECT seq, patient_id, 'resumed', last FROM f WHERE was AND clock < last + 60000),
p AS (SELECT DISTINCT * FROM patient_changes WHERE key IS NOT NULL),
r AS (SELECT DISTINCT * FROM room_changes WHERE key IS NOT NULL),
ep AS (SELECT e.*, CASE WHEN NOT deleted THEN patient_name END AS patient_name, CASE WHEN NOT deleted THEN sick_room_id END AS room
       FROM e ASOF LEFT JOIN p ON p.key = e.patient_id AND e.seq > p.seq)
SELECT ep.seq, patient_id, event, make_timestamp(last * 1000) AS last_beat, patient_name, room AS sick_room_id,
       CASE WHEN NOT deleted THEN doctor_name END AS doctor_name
FROM ep ASOF LEFT JOIN r ON r.key = ep.room AND ep.seq > r.seq"""
