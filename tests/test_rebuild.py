"""The snapshot rebuild covers every table and report, and a rerun resumes instead of redoing work."""

from __future__ import annotations

import glob
import os

from workshop_samples import data_dir, normalized_rows
from wrenchworks import jobs
from wrenchworks.plans import reports
from wrenchworks.plans.reports import REPORTS
from wrenchworks.schema import TABLES
from wrenchworks.sources.tables import Workshop


def _attempts(run_dir):
    return sorted(glob.glob(os.path.join(run_dir, "**", "attempt=*"), recursive=True))


def test_rebuild_resumes_without_redoing_steps(spark, scratch):
    run_dir = os.path.join(scratch, "rebuild")
    first = normalized_rows(jobs.rebuild_workshop_snapshot(spark, data_dir("sf0.001"), run_dir).collect())
    steps = {(step, name) for step, name, _ in first}
    assert {("clean", n) for n in TABLES} <= steps
    assert {("report", n) for n in REPORTS} <= steps
    rows = {(step, name): n for step, name, n in first}
    for name in TABLES:
        raw = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").count()
        assert rows["clean", name] + rows["quarantined", name] == raw
    written = _attempts(run_dir)
    again = normalized_rows(jobs.rebuild_workshop_snapshot(spark, data_dir("sf0.001"), run_dir).collect())
    assert again == first
    assert _attempts(run_dir) == written


def test_rebuilt_report_matches_report_of_rebuilt_tables(spark, scratch):
    run_dir = os.path.join(scratch, "rebuild-direct")
    jobs.rebuild_workshop_snapshot(spark, data_dir("sf0.001"), run_dir).collect()

    def snapshot(*parts):
        return spark.read.parquet(glob.glob(os.path.join(run_dir, *parts, "attempt=*"))[0])

    teams = snapshot("judged", "teams").where("size(_reasons) = 0")
    db = Workshop({"employees": snapshot("derived", "employees"), "teams": teams})
    direct = normalized_rows(reports.team_salary_split_up(db).collect())
    assert normalized_rows(snapshot("reports", "team_salary_split_up").collect()) == direct
