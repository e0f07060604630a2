"""Patient monitoring jobs: heartbeat windows, patient and room tables, alerts.

A heartbeat record is one beat; its value is the patient id.  Beats are
counted per patient and minute with one second of grace.  Patient and room
changelogs are tables; the patient-room table is a foreign-key join (each
patient points at its sick room) kept up to date as either log changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.changelog import table_snapshot
from keyflow.operators.joins import as_of, lookup_layout
from keyflow.operators.ordered import Split, running
from keyflow.operators.windows import arrival_cutoffs, closed, counted_windows
from keyflow.session import ensure_checkpoint_dir
from keyflow.sources.logs import read_distinct, read_log

WINDOW_MS = 60_000
GRACE_MS = 1_000
# Windows with more beats than this are candidates; alerts need this many beats
# or a patient older than ALERT_AGE_ABOVE.
CANDIDATE_BEATS_ABOVE = 80
ALERT_BEATS = 100
ALERT_AGE_ABOVE = 25
PATIENT_PAYLOAD = ["patient_id", "patient_name", "patient_age", "sick_room_id"]
ROOM_PAYLOAD = ["doctor_name"]
JOINED_COLUMNS = ["key", "patient_id", "patient_name", "patient_age", "sick_room_id", "doctor_name"]


def heartbeats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct beats that name a patient."""
    return read_distinct(spark, root, "heartbeats", F.col("patient_id").isNotNull())


def patient_changes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patient changes with a key (null keys are not part of the table)."""
    return read_distinct(spark, root, "patient_changes", F.col("key").isNotNull())


def room_changes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct room changes with a key."""
    return read_distinct(spark, root, "room_changes", F.col("key").isNotNull())


def beat_cutoffs(spark: SparkSession, root: str, split: Split | None = None) -> DataFrame:
    """Per minute window, the first arrival that closes it, measured on the stored beats."""
    raw = read_log(spark, root, "heartbeats").where(F.col("patient_id").isNotNull())
    return arrival_cutoffs(raw, WINDOW_MS, WINDOW_MS, GRACE_MS, split=split)


def beat_counts(beats: DataFrame, split: Split | None = None, cutoffs: DataFrame | None = None) -> DataFrame:
    """Counted beats per patient and minute window (1 s grace), open windows included."""
    rows = beats.where(F.col("patient_id").isNotNull())
    return counted_windows(rows, "patient_id", WINDOW_MS, WINDOW_MS, GRACE_MS, count_name="heart_beats",
                           cutoffs=cutoffs, split=split)


def patient_room_table(patients: DataFrame, rooms: DataFrame) -> DataFrame:
    """Live patients joined to their live room through the patient's room id."""
    live_patients = table_snapshot(patients, F.col("deleted"))
    live_rooms = table_snapshot(rooms, F.col("deleted")).select(
        F.col("key").alias("_room_key"), "doctor_name")
    joined = live_patients.join(live_rooms, live_patients["sick_room_id"] == live_rooms["_room_key"])
    return joined.select(*JOINED_COLUMNS)


def alerts(beats: DataFrame, patients: DataFrame, rooms: DataFrame,
           split: Split | None = None, cutoffs: DataFrame | None = None,
           horizon: DataFrame | None = None) -> DataFrame:
    """High-beat windows, closed, enriched with patient and room as of the window's end.

    The tables are read as they stood at the window end: per key, the row with
    the greatest seq among rows with event time before the end.  Unknown or
    deleted patients and rooms give no alert.  ``horizon`` is a frame with the
    same largest ``ts`` as ``beats`` that is cheaper to scan (the stored log).
    """
    counts = beat_counts(beats, split, cutoffs).where(F.col("heart_beats") > CANDIDATE_BEATS_ABOVE)
    last = (beats if horizon is None else horizon).select(F.max("ts")).scalar()
    # Candidates are few (one row per patient and busy minute).  They are written
    # once to the checkpoint folder, anew for each call, and the lookups are cut
    # by the table logs alone, so no step recounts the beats.
    ensure_checkpoint_dir(beats.sparkSession)
    candidates = closed(counts, "window_end", GRACE_MS, last).checkpoint()
    return enrich_alerts(candidates, patients, rooms, split,
                         patient_layout=lookup_layout([(patients, F.col("key"), F.col("ts"))], split),
                         room_layout=lookup_layout([(rooms, F.col("key"), F.col("ts"))], split))


def enrich_alerts(candidates: DataFrame, patients: DataFrame, rooms: DataFrame,
                  split: Split | None = None, patient_layout=None, room_layout=None) -> DataFrame:
    """Join closed high-beat windows to patient and room as of each window's end, then alert.

    ``candidates``: patient_id, window_start, window_end, heart_beats.
    """
    with_patient = as_of(candidates, patients, F.col("patient_id"), F.col("window_end"), F.col("key"),
                         F.col("ts"), F.col("seq"), ["deleted", *PATIENT_PAYLOAD], split=split,
                         layout=patient_layout, keep_unkeyed=False)
    with_patient = (with_patient.where(F.col("match").isNotNull() & ~F.col("match.deleted"))
                    .select("patient_id", "window_start", "window_end", "heart_beats",
                            "match.patient_name", "match.patient_age", "match.sick_room_id"))
    with_room = as_of(with_patient, rooms, F.col("sick_room_id"), F.col("window_end"), F.col("key"),
                      F.col("ts"), F.col("seq"), ["deleted", *ROOM_PAYLOAD], split=split,
                      layout=room_layout, keep_unkeyed=False)
    found = with_room.where(F.col("match").isNotNull() & ~F.col("match.deleted"))
    return (found.where((F.col("heart_beats") >= ALERT_BEATS) | (F.col("patient_age") > ALERT_AGE_ABOVE))
            .select("patient_id", "window_start", "window_end", "heart_beats", "patient_name",
                    "patient_age", "sick_room_id", F.col("match.doctor_name").alias("doctor_name")))


def _room_fanout(versions: DataFrame, rooms: DataFrame, split: Split | None = None) -> DataFrame:
    """For each room change, a row per patient version pointing at the room at that moment.

    One ordered scan per room numbers its changes (1, 2, ...) and tells each
    version how many changes came before its start and before its end; the
    version was present for exactly the changes numbered in between.  Those
    numbers are exploded and equi-joined with the numbered changes, so the
    work equals the rows emitted however many versions a room has seen.
    """
    # A version without an end outlasts every room change.  Its mark stands right
    # after the last one, so that it doesn't stretch the range that is cut into blocks.
    last = rooms.select(F.max("seq")).first()[0] or 0
    never = F.greatest(F.col("_from"), F.lit(last)) + 1
    marks = rooms.select(F.col("key").alias("_r"), F.col("seq").alias("_at"), F.lit(1).alias("_change"),
                         F.lit(None).cast("string").alias("_vkey"), F.lit(None).cast("long").alias("_vfrom"),
                         F.lit(None).cast("boolean").alias("_end"))
    probes = versions.select(
        F.col("sick_room_id").alias("_r"), F.explode(F.array(
            F.struct(F.col("_from").alias("at"), F.lit(False).alias("end")),
            F.struct(F.coalesce(F.col("_until"), never).alias("at"), F.lit(True).alias("end")))).alias("p"),
        F.col("key").alias("_vkey"), F.col("_from").alias("_vfrom")).select(
        "_r", F.col("p.at").alias("_at"), F.lit(0).alias("_change"), "_vkey", "_vfrom",
        F.col("p.end").alias("_end"))
    scanned = running(marks.unionByName(probes), ["_r"], [F.col("_at"), F.col("_change")],
                      aggs={"_n": ("sum", F.col("_change").cast("long"))}, split=split)
    numbered = (scanned.where(F.col("_change") == 1)
                .select("_r", "_n", F.col("_at").alias("_room_seq")))
    spans = (scanned.where(F.col("_change") == 0).groupBy("_vkey", "_vfrom")
             .agg(F.max(F.when(~F.col("_end"), F.col("_n"))).alias("_before"),
                  F.max(F.when(F.col("_end"), F.col("_n"))).alias("_last")))
    present = (versions.join(spans, (versions["key"] == spans["_vkey"]) & (versions["_from"] == spans["_vfrom"]))
               .where(F.col("_last") > F.col("_before"))
               .select("key", *PATIENT_PAYLOAD,
                       F.explode(F.sequence(F.col("_before") + 1, F.col("_last"))).alias("_n")))
    hit = present.join(numbered, (present["sick_room_id"] == numbered["_r"]) & (present["_n"] == numbered["_n"]))
    changes = rooms.select(F.col("seq").alias("_room_seq"), F.col("deleted").alias("_room_deleted"),
                           "doctor_name")
    return hit.join(changes, "_room_seq").select(
        F.col("_room_seq").alias("seq"), "key", F.col("_room_deleted").alias("deleted"), *PATIENT_PAYLOAD,
        "doctor_name")


def joined_changes(patients: DataFrame, rooms: DataFrame, split: Split | None = None) -> DataFrame:
    """Every change of the patient-room table, in the order the logs changed.

    * A patient change emits that patient's joined row, using its room as it
      stood at that arrival, or a delete when it no longer joins.
    * A room change re-emits every patient pointing at the room at that
      moment: with the new doctor, or as deletes when the room is deleted.
    Deletes of rows that are already absent are dropped.  Output: seq, key,
    deleted, the joined columns (null on deletes).
    """
    p = patients.where(F.col("key").isNotNull())
    r = rooms.where(F.col("key").isNotNull())
    # Patient-triggered rows: the room current at the patient change's arrival.
    by_patient = as_of(p.select("seq", "key", "deleted", *PATIENT_PAYLOAD), r,
                       F.col("sick_room_id"), F.col("seq"), F.col("key"), F.col("seq"), F.col("seq"),
                       ["deleted", *ROOM_PAYLOAD], split=split)
    joins = (~F.col("deleted") & F.col("match").isNotNull() & ~F.col("match.deleted"))
    from_patients = by_patient.select("seq", "key", (~joins).alias("deleted"), *PATIENT_PAYLOAD,
                                      F.col("match.doctor_name").alias("doctor_name"))
    # Room-triggered rows: patient versions live at the room change, pointing at it.
    versions = running(p.select("seq", "key", "deleted", *PATIENT_PAYLOAD), ["key"], [-F.col("seq")],
                       previous=["seq"], split=split)
    versions = (versions.where(~F.col("deleted") & F.col("sick_room_id").isNotNull())
                .select(F.col("seq").alias("_from"), F.col("previous.seq").alias("_until"), "key",
                        *PATIENT_PAYLOAD))
    from_rooms = _room_fanout(versions, r, split)
    emitted = from_patients.unionByName(from_rooms)
    blank = [F.when(~F.col("deleted"), F.col(c)).alias(c) for c in [*PATIENT_PAYLOAD, "doctor_name"]]
    emitted = emitted.select("seq", "key", "deleted", *blank)
    walked = running(emitted, ["key"], [F.col("seq")], previous=["deleted"], split=split)
    was_joined = F.col("previous").isNotNull() & ~F.col("previous.deleted")
    return walked.where(~F.col("deleted") | was_joined).drop("previous")


# -- jobs ----------------------------------------------------------------------------

def heartbeat_window_state(spark: SparkSession, root: str) -> DataFrame:
    """Per-patient minute counts as the monitor's window state holds them."""
    return beat_counts(heartbeats(spark, root), cutoffs=beat_cutoffs(spark, root))


def heartbeat_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for patients with high heartbeats in a closed minute."""
    return alerts(heartbeats(spark, root), patient_changes(spark, root), room_changes(spark, root),
                  cutoffs=beat_cutoffs(spark, root), horizon=read_log(spark, root, "heartbeats"))


def patient_room_join(spark: SparkSession, root: str) -> DataFrame:
    """The table of live patients joined to their sick room and doctor."""
    return patient_room_table(patient_changes(spark, root), room_changes(spark, root))


def patient_room_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Every change of the patient-room table as either log changes."""
    return joined_changes(patient_changes(spark, root), room_changes(spark, root))


def patient_table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The patient changelog read as a table."""
    return table_snapshot(patient_changes(spark, root), F.col("deleted")).select(
        "key", "seq", "ts", *PATIENT_PAYLOAD)


# -- reference SQL (DuckDB) ----------------------------------------------------------

_COUNTS = ("t AS (SELECT *, epoch_ms(ts) AS ms, epoch_ms(max(ts) OVER (ORDER BY seq ROWS BETWEEN "
           "UNBOUNDED PRECEDING AND CURRENT ROW)) AS st FROM (SELECT DISTINCT * FROM heartbeats) "
           "WHERE patient_id IS NOT NULL), "
           "c AS (SELECT patient_id, make_timestamp((ms // 60000) * 60000 * 1000) AS window_start, "
           "make_timestamp(((ms // 60000) * 60000 + 60000) * 1000) AS window_end, count(*) AS heart_beats "
           "FROM t WHERE st < (ms // 60000) * 60000 + 60000 + 1000 GROUP BY ALL)")
_TABLE = ("(SELECT * FROM (SELECT DISTINCT * FROM {t}) WHERE key IS NOT NULL "
          "QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)")

HEARTBEAT_WINDOW_STATE_SQL = f"WITH {_COUNTS} SELECT * FROM c"
HEARTBEAT_ALERTS_SQL = (
    f"WITH {_COUNTS}, k AS (SELECT * FROM c WHERE heart_beats > 80 AND "
    "epoch_ms(window_end) + 1000 <= (SELECT epoch_ms(max(ts)) FROM heartbeats)), "
    "p AS (SELECT DISTINCT * FROM patient_changes WHERE key IS NOT NULL), "
    "r AS (SELECT DISTINCT * FROM room_changes WHERE key IS NOT NULL), "
    "kp AS (SELECT k.*, arg_max(p, p.seq) AS pr FROM k JOIN p ON p.key = k.patient_id "
    "AND epoch_ms(p.ts) < epoch_ms(k.window_end) GROUP BY ALL), "
    "kpl AS (SELECT * FROM kp WHERE NOT pr.deleted), "
    "kr AS (SELECT kpl.*, arg_max(r, r.seq) AS rr FROM kpl JOIN r ON r.key = kpl.pr.sick_room_id "
    "AND epoch_ms(r.ts) < epoch_ms(kpl.window_end) GROUP BY ALL) "
    "SELECT patient_id, window_start, window_end, heart_beats, pr.patient_name AS patient_name, "
    "pr.patient_age AS patient_age, pr.sick_room_id AS sick_room_id, rr.doctor_name AS doctor_name FROM kr "
    "WHERE NOT rr.deleted AND (heart_beats >= 100 OR pr.patient_age > 25)")
PATIENT_ROOM_JOIN_SQL = (
    f"SELECT p.key, p.patient_id, p.patient_name, p.patient_age, p.sick_room_id, r.doctor_name "
    f"FROM {_TABLE.format(t='patient_changes')} p JOIN {_TABLE.format(t='room_changes')} r "
    "ON p.sick_room_id = r.key WHERE NOT p.deleted AND NOT r.deleted")
PATIENT_TABLE_SNAPSHOT_SQL = (
    f"SELECT key, seq, ts, patient_id, patient_name, patient_age, sick_room_id "
    f"FROM {_TABLE.format(t='patient_changes')} WHERE NOT deleted")
