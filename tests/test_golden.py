"""Small hand-derived cases for each rule, run through the real jobs.

Each test writes a few records (made up for the test) as a log folder and runs
the job over it, so reading, de-duplication and the rule are all exercised.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from keyflow.plans import games, health, retail, staff, text, users
from keyflow.sources.logs import LOG_DDL

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture
def logs(spark):
    root = tempfile.mkdtemp(prefix="keyflow-golden-")

    def write(name: str, rows: list[tuple]) -> str:
        spark.createDataFrame(rows, LOG_DDL[name]).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
        return root
    return write


def lines_log(logs, values, keys=None):
    keys = keys or [None] * len(values)
    return logs("text_lines", [(i + 1, at(i), k, v) for i, (k, v) in enumerate(zip(keys, values))])


def test_clean_text_keeps_long_lines_upper_cased(spark, logs):
    root = lines_log(logs, ["hello", "hello!", None, "straße"])
    got = sorted(r["value"] for r in text.clean_text(spark, root).collect())
    assert got == ["HELLO!", "STRASSE"]


def test_key_value_upper_writes_null_parts(spark, logs):
    root = lines_log(logs, ["ab"])
    assert [r["value"] for r in text.key_value_upper(spark, root).collect()] == ["NULL---AB"]


def test_word_split_rules(spark, logs):
    root = lines_log(logs, [" a  b ", "", "  ", None, "x\ty"])
    got = sorted((r["seq"], r["position"], r["word"]) for r in text.word_lengths(spark, root).collect())
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, "b"), (2, 0, ""), (5, 0, "x"), (5, 1, "y")]


def test_branches_first_match_and_merge(spark, logs):
    root = lines_log(logs, ["kafka apache", "streams sky", "grey", None])
    got = sorted((r["seq"], r["branch"], r["value"]) for r in text.keyword_branches(spark, root).collect())
    assert got == [(1, "apache", "kafka apache"), (2, "streams", "STREAMS SKY"), (3, "default", "grey"),
                   (4, "default", None)]
    merged = sorted((r["seq"], r["value"]) for r in text.branch_merge(spark, root).collect())
    assert merged == [(2, "STREAMS SKY"), (3, "grey"), (4, None)]


def test_word_counts_and_occurrences(spark, logs):
    root = lines_log(logs, ["a b", "a A"])
    counts = {r["word"]: r["word_count"] for r in text.word_count(spark, root).collect()}
    assert counts == {"a": 2, "b": 1, "A": 1}
    occ = sorted((r["seq"], r["position"], r["word"], r["occurrence"])
                 for r in text.word_occurrence_numbers(spark, root).collect())
    assert occ == [(1, 0, "a", 1), (1, 1, "b", 1), (2, 0, "a", 2), (2, 1, "A", 1)]


def purchase(seq, card="1111-2222-3333-4444", customer="c1", department="BOOKS", qty=1, price=1.0):
    return (seq, at(seq), "F", "L", customer, card, "item", department, qty, price, at(seq), "01234")


def test_card_masking(spark, logs):
    cards = ["1111-2222-3333-4444", "1111222233334444", "1-2-3-", "1-2-3-45678-9", "1111-2222--4444", None, "xxx"]
    root = logs("purchase_log", [purchase(i + 1, card=c) for i, c in enumerate(cards)])
    got = [r["credit_card_number"] for r in
           retail.mask_card_numbers(spark, root).orderBy("seq").collect()]
    assert got == ["xxxx-xxxx-xxxx-4444", "xxx", "xxx", "xxxx-xxxx-xxxx-45678", "xxxx-xxxx-xxxx-4444",
                   "xxx", "xxx"]


def test_reward_points_and_loyalty_totals(spark, logs):
    root = logs("purchase_log", [purchase(1, qty=2, price=4.99), purchase(2, qty=100, price=0.29),
                                 purchase(2, qty=100, price=0.29), purchase(3, qty=-1, price=6.9)])
    got = [(r["reward_points"], r["total_points"]) for r in retail.retail_loyalty(spark, root).orderBy("seq").collect()]
    assert got == [(9, 9), (28, 37), (-6, 31)]


def test_keyed_purchases_need_unit_price_above_five(spark, logs):
    root = logs("purchase_log", [purchase(1, qty=10, price=5.00), purchase(2, qty=1, price=5.01)])
    assert [r["seq"] for r in retail.keyed_purchases(spark, root).collect()] == [2]


def test_routes_ignore_case_only_when_asked(spark, logs):
    root = logs("purchase_log", [purchase(1, department="coffee"), purchase(2, department=" COFFEE"),
                                 purchase(3, department="ELECT")])
    assert sorted(r["seq"] for r in retail.department_routes(spark, root).collect()) == [1, 3]
    strict = retail.routed(retail.purchases(spark, root), ignore_case=False)
    assert [r["seq"] for r in strict.collect()] == [3]


def staff_row(seq, key, dept="X", age=30, salary=100.0, deleted=False):
    if deleted:
        return (seq, at(seq), key, True, None, None, None, None, None, None, None)
    return (seq, at(seq), key, False, key, "N", dept, age, salary, "stale", 1.0)


def test_salary_titles(spark, logs):
    rows = [staff_row(i + 1, f"e{i}", "Data&Cloud", 40, s) for i, s in enumerate([4999.99, 5000.0, 9999.99, 10000.0])]
    root = logs("staff_changes", rows)
    got = [(r["title"], r["total_salary"]) for r in staff.employee_titles(spark, root).orderBy("key").collect()]
    assert got == [("LOW", 4999.99), ("MEDIUM", 5000.0), ("MEDIUM", 9999.99), ("HIGH", 10000.0)]


def test_titles_drop_an_employee_who_turns_66(spark, logs):
    root = logs("staff_changes", [staff_row(1, "e1", "data&cloud", 65), staff_row(2, "e1", "data&cloud", 66)])
    assert staff.employee_titles(spark, root).count() == 0


def test_department_aggregates_keep_emptied_groups(spark, logs):
    root = logs("staff_changes", [staff_row(1, "e1", "X", salary=100.0), staff_row(2, "e2", "X", salary=50.0),
                                  staff_row(3, "e1", "Y", salary=120.0), staff_row(4, "e2", deleted=True)])
    heads = {r["department"]: r["headcount"] for r in staff.department_headcount(spark, root).collect()}
    totals = {r["department"]: r["total_salary"] for r in staff.department_salary_totals(spark, root).collect()}
    assert heads == {"X": 0, "Y": 1}
    assert totals == {"X": 0.0, "Y": 120.0}
    signs = sorted((r["seq"], r["sign"], r["department"]) for r in
                   staff.department_regroup_changes(spark, root).collect())
    assert signs == [(1, 1, "X"), (2, 1, "X"), (3, -1, "X"), (3, 1, "Y"), (4, -1, "X")]


def test_retirement_tombstones_delete_only_the_old(spark, logs):
    root = logs("staff_changes", [staff_row(1, "e1", age=66), staff_row(2, "e2", age=65),
                                  staff_row(3, "e3", age=70), staff_row(4, "e3", deleted=True)])
    assert [r["key"] for r in staff.staff_retirement_tombstones(spark, root).collect()] == ["e1"]


def test_table_snapshot_last_write_wins_and_deletes(spark, logs):
    root = logs("user_address", [(1, at(1), "a", "1"), (2, at(2), "b", "2"), (3, at(3), "a", "3"),
                                 (4, at(4), "b", None), (5, at(5), None, "4")])
    assert [(r["key"], r["value"]) for r in users.address_table_snapshot(spark, root).collect()] == [("a", "3")]
    changes = [(r["seq"], r["deleted"]) for r in users.address_changelog(spark, root).orderBy("seq").collect()]
    assert changes == [(1, False), (2, False), (3, False), (4, True)]


def test_shot_decoding(spark, logs):
    values = ['{bad', 'null', '{"score":1,"x":2}', '{}', '{"playerName":"P","score":"8"}',
              '{ "score" : 7 , "playerName" : "Q" }', None]
    root = logs("shot_log", [(i + 1, at(i), "k", v) for i, v in enumerate(values)])
    got = [(r["player_name"], r["score"], r["deleted"], r["corrupt"]) for r in
           games.shot_json_decode(spark, root).orderBy("seq").collect()]
    assert got == [(None, None, True, True), (None, None, True, True), (None, None, True, True),
                   (None, 0, False, False), (None, None, True, True), ("Q", 7, False, False),
                   (None, None, True, False)]


def test_scoreboard_counts_ten_shots_and_resets_on_delete(spark, logs):
    scores = [5, 8] + [1] * 8 + [10, 10, None, 9]
    values = [None if s is None else f'{{"playerName":"P","score":{s}}}' for s in scores]
    root = logs("shot_log", [(i + 1, at(i), "k", v) for i, v in enumerate(values)])
    got = [(r["count"], r["best_score"], r["last_score"]) for r in
           games.game_scoreboard(spark, root).orderBy("seq").collect()]
    assert got == [(c, 8, 8 if c == 2 else 1) for c in range(2, 11)] + [(1, 9, 9)]


def info_address(logs, info, address):
    logs("user_info", info)
    return logs("user_address", address)


def test_interval_join_bounds_are_inclusive(spark, logs):
    root = info_address(logs, [(1, at(0), None, "u,L")],
                        [(2, at(60), None, "u,R1"), (3, at(60.001), None, "u,R2")])
    got = [r["joined"] for r in users.user_interval_join_inner(spark, root).collect()]
    assert got == ["u,L---u,R1"]


def test_eager_left_join_reports_then_pairs(spark, logs):
    root = info_address(logs, [(1, at(0), None, "u,L")], [(2, at(30), None, "u,R")])
    assert [r["joined"] for r in users.user_interval_join_left(spark, root).collect()] == ["u,L---u,R"]
    eager = sorted(r["joined"] for r in users.user_interval_join_left_eager(spark, root).collect())
    assert eager == ["u,L---null", "u,L---u,R"]


def test_stream_table_join_sees_table_as_of_arrival(spark, logs):
    info = [(1, at(1), "n", "e1"), (3, at(3), "n", "e2"), (5, at(5), "n", "e3"), (7, at(7), "n", "e4")]
    address = [(2, at(2), "n", "CN"), (4, at(4), "n", "US"), (6, at(6), "n", None)]
    root = info_address(logs, info, address)
    left = [r["joined"] for r in users.user_address_enrich_left(spark, root).orderBy("info_seq").collect()]
    assert left == ["e1 come from null", "e2 come from CN", "e3 come from US", "e4 come from null"]
    inner = [r["joined"] for r in users.user_address_enrich(spark, root).orderBy("info_seq").collect()]
    assert inner == ["e2 come from CN", "e3 come from US"]


def hit(seq, seconds, address="a", page="/"):
    return (seq, at(seconds), page, address)


def test_heartbeat_alerts_thresholds(spark, logs):
    cases = {"p1": (80, 30), "p2": (81, 25), "p3": (81, 26), "p4": (99, 25), "p5": (100, 25)}
    beats, seq = [], 0
    for pid, (n, _) in cases.items():
        for i in range(n):
            seq += 1
            beats.append((seq, at(60 + i * 0.5), pid))
    beats.append((seq + 1, at(200), "p1"))
    logs("heartbeats", beats)
    logs("patient_changes", [(i + 1, at(0), pid, False, pid, "Name", age, "r1")
                             for i, (pid, (_, age)) in enumerate(cases.items())])
    root = logs("room_changes", [(1, at(0), "r1", False, "r1", "Doc")])
    got = sorted((r["patient_id"], r["heart_beats"], r["doctor_name"]) for r in
                 health.heartbeat_alerts(spark, root).collect())
    assert got == [("p3", 81, "Doc"), ("p5", 100, "Doc")]


def test_foreign_key_join_follows_room_changes(spark, logs):
    logs("patient_changes", [(2, at(2), "p1", False, "p1", "A", 30, "r1"),
                             (3, at(3), "p2", False, "p2", "B", 40, "r1")])
    root = logs("room_changes", [(1, at(1), "r1", False, "r1", "DocA"), (4, at(4), "r1", False, "r1", "DocB"),
                                 (5, at(5), "r1", True, None, None)])
    got = sorted((r["seq"], r["key"], r["deleted"], r["doctor_name"]) for r in
                 health.patient_room_changelog(spark, root).collect())
    assert got == [(2, "p1", False, "DocA"), (3, "p2", False, "DocA"), (4, "p1", False, "DocB"),
                   (4, "p2", False, "DocB"), (5, "p1", True, None), (5, "p2", True, None)]
    assert health.patient_room_join(spark, root).count() == 0
