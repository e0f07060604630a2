"""The patient-room change stream equals an event-by-event walk of both changelogs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keyflow.operators.ordered import Split
from keyflow.plans import health

T0 = dt.datetime(2026, 6, 1)


def _logs(seed: int):
    """Random changelogs (made up for the test): patients moving between a few rooms."""
    rnd = random.Random(seed)
    patients, rooms, seq = [], [], 0
    for _ in range(160):
        seq += 1
        ts = T0 + dt.timedelta(seconds=seq)
        if rnd.random() < 0.3:
            room = rnd.choice(["r1", "r2", "r3"])
            if rnd.random() < 0.2:
                rooms.append((seq, ts, room, True, None, None))
            else:
                rooms.append((seq, ts, room, False, room, rnd.choice(["A", "B", None])))
        else:
            key = rnd.choice(["p1", "p2", "p3", "p4", "p5"])
            if rnd.random() < 0.15:
                patients.append((seq, ts, key, True, None, None, None, None))
            else:
                room = rnd.choice(["r1", "r2", "r3", "r9", None])
                patients.append((seq, ts, key, False, key, "N", rnd.randint(1, 90), room))
    return patients, rooms


def _model(patients, rooms):
    events = sorted([("p", r) for r in patients] + [("r", r) for r in rooms], key=lambda e: e[1][0])
    pstate, rstate, joined, out = {}, {}, {}, []

    def emit(seq, key):
        p = pstate.get(key)
        room = rstate.get(p[7]) if p and p[7] is not None else None
        row = (p[4], p[5], p[6], p[7], room[5]) if p and room else None
        if row is None and joined.get(key) is None:
            return
        joined[key] = row
        out.append((seq, key, row is None) + (row or (None,) * 5))

    for kind, r in events:
        if kind == "p":
            pstate[r[2]] = None if r[3] else r
            emit(r[0], r[2])
        else:
            rstate[r[2]] = None if r[3] else r
            for key, p in sorted(pstate.items()):
                if p and p[7] == r[2]:
                    emit(r[0], key)
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("split", [None, Split(block_rows=4, max_hot_keys=8, max_blocks=64)])
def test_change_stream_matches_sequential_walk(spark, seed, split):
    patients, rooms = _logs(seed)
    p = spark.createDataFrame(patients, "seq long, ts timestamp, key string, deleted boolean, patient_id string, "
                                        "patient_name string, patient_age int, sick_room_id string")
    r = spark.createDataFrame(rooms, "seq long, ts timestamp, key string, deleted boolean, sick_room_id string, "
                                     "doctor_name string")
    got = health.joined_changes(p, r, split=split).select(
        "seq", "key", "deleted", "patient_id", "patient_name", "patient_age", "sick_room_id", "doctor_name")
    assert sorted(map(tuple, got.collect()), key=repr) == _model(patients, rooms)
