"""Live patient monitoring: minute counts of heartbeats, alerts, and the patient-room table.

A minute closes at the first beat, of any patient, a second or more past its
end.  That beat decides which beats count and which version of the patient and
of the room an alert shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.changelog import latest_per_key
from keyflow.operators.joins import as_of, lookup_layout
from keyflow.plans.health import (ALERT_AGE_ABOVE, ALERT_BEATS, CANDIDATE_BEATS_ABOVE, GRACE_MS, PATIENT_PAYLOAD, ROOM_PAYLOAD,
                                  WINDOW_MS, joined_changes, patient_room_table)
from keyflow.streaming.arrivals import ArrivalJob, Tables, replay
from keyflow.streaming.windows import carried_counts, reached_ms

LOGS = ("heartbeats", "patient_changes", "room_changes")
PATIENT_DDL = "key string, seq long, deleted boolean, patient_id string, patient_name string, patient_age int, sick_room_id string"
ROOM_DDL = "key string, seq long, deleted boolean, doctor_name string"
OPEN_DDL = "patient_id string, window_start timestamp, heart_beats long"


def table_changes(rows: DataFrame, state: Tables) -> tuple[DataFrame, DataFrame]:
    """Patients and rooms as they were left, with their changes since."""
    keyed = rows.where(F.col("key").isNotNull())
    patients = keyed.where(F.col("log") == "patient_changes").select("key", "seq", "deleted", *PATIENT_PAYLOAD)
    rooms = keyed.where(F.col("log") == "room_changes").select("key", "seq", "deleted", *ROOM_PAYLOAD)
    return state["patients"].unionByName(patients), state["rooms"].unionByName(rooms)


def live_rows(changes: DataFrame) -> DataFrame:
    """The latest row of each key that isn't deleted."""
    return latest_per_key(changes).where(~F.col("deleted"))


def alerts(closed: DataFrame, patients: DataFrame, rooms: DataFrame) -> DataFrame:
    """Closed minutes with many beats, with the patient and the room as they stood at the closing beat."""
    # The lookups are cut by the tables alone, so that no beats are counted to plan them.
    patient_layout, room_layout = (lookup_layout([(df, F.col("key"), F.col("seq"))]) for df in (patients, rooms))
    busy = closed.where(F.col("heart_beats") > CANDIDATE_BEATS_ABOVE)
    known = as_of(busy, patients, F.col("patient_id"), F.col("closed_by"), F.col("key"), F.col("seq"), F.col("seq"),
                  ["deleted", "patient_name", "patient_age", "sick_room_id"], layout=patient_layout, keep_unkeyed=False)
    known = (known.where(~F.col("match.deleted") & ((F.col("heart_beats") >= ALERT_BEATS) | (F.col("match.patient_age") > ALERT_AGE_ABOVE)))
             .select(*closed.columns, "match.patient_name", "match.patient_age", "match.sick_room_id"))
    placed = as_of(known, rooms, F.col("sick_room_id"), F.col("closed_by"), F.col("key"), F.col("seq"), F.col("seq"),
                   ["deleted", "doctor_name"], layout=room_layout, keep_unkeyed=False)
    return (placed.where(~F.col("match.deleted"))
            .select("patient_id", "window_start", "window_end", "heart_beats", "patient_name", "patient_age", "sick_room_id",
                    "match.doctor_name"))


def monitor(rows: DataFrame, state: Tables, after: int) -> tuple[Tables, Tables]:
    """Alerts and closed minutes.

    State: counts of open minutes, the latest beat's time, patients and rooms.
    """
    beats = rows.where((F.col("log") == "heartbeats") & F.col("patient_id").isNotNull()).select("patient_id", "seq", "ts")
    clock = state["clock"].unionByName(beats.select("ts")).agg(F.max("ts").alias("ts"))
    counts = carried_counts(beats, state["open"], reached_ms(state["clock"]), "patient_id", "heart_beats", WINDOW_MS, WINDOW_MS, GRACE_MS)
    closed = counts.where(F.col("closed_by").isNotNull())

    patients, rooms = table_changes(rows, state)
    left = {"open": counts.where(F.col("closed_by").isNull()).select("patient_id", "window_start", "heart_beats"), "clock": clock,
            "patients": live_rows(patients), "rooms": live_rows(rooms)}
    return {"alerts": alerts(closed, patients, rooms), "minutes": closed.drop("added", "closed_by")}, left


MONITOR = ArrivalJob(LOGS, {"open": OPEN_DDL, "clock": "ts timestamp", "patients": PATIENT_DDL, "rooms": ROOM_DDL}, monitor)


def minute_counts(outputs: Tables, state: Tables) -> DataFrame:
    """Closed and open minute counts of the monitor as one table, both as of the same beat."""
    end = F.timestamp_millis(F.unix_millis("window_start") + WINDOW_MS)
    return outputs["minutes"].unionByName(state["open"].withColumn("window_end", end))


def join_rooms(rows: DataFrame, state: Tables, after: int) -> tuple[Tables, Tables]:
    """Changes of the patient-room table.  State: both tables, which tell who lies in a room that changes."""
    patients, rooms = table_changes(rows, state)
    changes = joined_changes(patients, rooms).where(F.col("seq") > after)
    return {"changes": changes}, {"patients": live_rows(patients), "rooms": live_rows(rooms)}


PATIENT_ROOMS = ArrivalJob(LOGS[1:], {"patients": PATIENT_DDL, "rooms": ROOM_DDL}, join_rooms)


def patient_rooms(state: Tables) -> DataFrame:
    """The patient-room table from the state of either job."""
    return patient_room_table(state["patients"], state["rooms"])


def heartbeat_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of the live monitor for patients with many heartbeats in a minute."""
    return replay(spark, MONITOR, root)[0]["alerts"]


def patient_room_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Every change of the patient-room table, from both tables kept as state."""
    return replay(spark, PATIENT_ROOMS, root)[0]["changes"]


# -- reference SQL (DuckDB) ----------------------------------------------------------------

HEARTBEAT_ALERTS_STREAM_SQL = """
WITH b AS (SELECT patient_id, seq, epoch_ms(ts) AS ms, epoch_ms(ts) // 60000 * 60000 AS start,
                  max(epoch_ms(ts)) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS clock
           FROM (SELECT DISTINCT * FROM heartbeats) WHERE patient_id IS NOT NULL),
c AS (SELECT patient_id, start, count(*) AS heart_beats FROM b WHERE clock < start + 61000 GROUP BY ALL),
k AS (SELECT c.*, (SELECT min(seq) FROM b WHERE b.clock >= c.start + 61000) AS at FROM c WHERE heart_beats > 80),
p AS (SELECT DISTINCT * FROM patient_changes WHERE key IS NOT NULL),
r AS (SELECT DISTINCT * FROM room_changes WHERE key IS NOT NULL),
kp AS (SELECT k.*, p.* EXCLUDE (patient_id, seq, ts) FROM k ASOF JOIN p ON p.key = k.patient_id AND k.at > p.seq)
SELECT kp.patient_id, make_timestamp(start * 1000) AS window_start, make_timestamp((start + 60000) * 1000) AS window_end, heart_beats,
       patient_name, patient_age, kp.sick_room_id, doctor_name
FROM kp ASOF JOIN r ON r.key = kp.sick_room_id AND kp.at > r.seq
WHERE NOT kp.deleted AND NOT r.deleted AND (heart_beats >= 100 OR patient_age > 25)"""
