"""Relations that must hold between jobs, on the sf0.01 and odd tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyflow.operators.changelog import table_snapshot
from keyflow.plans import health, staff, text
from keyflow.sources.logs import read_log
from keyflow.streaming.logs import append_tombstones
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_filters_partition_the_lines(spark, folder):
    root = f"{data_root()}/{folder}"
    kept = {r["seq"] for r in text.keyword_filter(spark, root).collect()}
    rest = {r["seq"] for r in text.keyword_filter_not(spark, root).collect()}
    every = {r["seq"] for r in text.lines(spark, root).select("seq").collect()}
    assert not kept & rest and kept | rest == every


@pytest.mark.parametrize("folder", FOLDERS)
def test_joined_changelog_folds_to_joined_table(spark, folder):
    root = f"{data_root()}/{folder}"
    folded = table_snapshot(health.patient_room_changelog(spark, root), F.col("deleted"))
    want = health.patient_room_join(spark, root)
    assert sorted(folded.select(*health.JOINED_COLUMNS).collect()) == sorted(want.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_signed_changes_sum_to_headcount(spark, folder):
    root = f"{data_root()}/{folder}"
    summed = {r["department"]: r["n"] for r in staff.department_regroup_changes(spark, root)
              .groupBy("department").agg(F.sum("sign").alias("n")).collect()}
    heads = {r["department"]: r["headcount"] for r in staff.department_headcount(spark, root).collect()}
    assert summed == heads


def test_appended_tombstones_retire_only_the_old(spark):
    root = f"{data_root()}/odd"
    log = tempfile.mkdtemp(prefix="keyflow-staff-")
    target = os.path.join(log, "staff_changes.parquet")
    read_log(spark, root, "staff_changes").write.parquet(target)
    before = {r["key"]: r for r in staff.staff_snapshot(spark, log).collect()}
    tombstones = staff.staff_retirement_tombstones(spark, log)
    retired = {r["key"] for r in tombstones.collect()}
    append_tombstones(tombstones, read_log(spark, log, "staff_changes"), target)
    after = {r["key"]: r for r in staff.staff_snapshot(spark, log).collect()}
    assert retired and all(before[k]["age"] > 65 for k in retired)
    assert set(after) == set(before) - retired
    assert all(after[k] == before[k] for k in after)
