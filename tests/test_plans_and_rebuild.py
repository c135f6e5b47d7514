"""Physical plans stay in the JVM, and the dataset rebuild keeps its laws."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from vaxflow import jobs
from vaxflow.operators import analytics, reports, validate, views
from vaxflow.plans import refresh, snapshot
from vaxflow.plans.snapshot import current_snapshot
from vaxflow.sources.parquet import Tables, load_tables, read_table
from vaxflow.streaming import feed

AS_OF = dt.date(2025, 12, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda t: reports.vaccination_history(t, AS_OF), lambda t: reports.avg_vaccinations_by_sex(t, AS_OF),
    lambda t: validate.validate_row_rules(t, AS_OF), validate.check_foreign_keys, views.remaining_vials,
    lambda t: analytics.repeat_doses_within_season(t, AS_OF), lambda t: reports.top_centers(t, AS_OF, 5),
    lambda t: analytics.provider_site_mismatches(t, AS_OF), lambda t: analytics.batch_adverse_signal(t, AS_OF),
])
def test_plans_have_no_python_or_cartesian_steps(spark, small, build):
    plan = _plan(build(load_tables(spark, small)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    # Every window is partitioned (its spec starts with a key, not a sort
    # direction), except one numbering the few rows of a top-k.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        m = re.search(r"Window \[.*?windowspecdefinition\(([^,)]*)", line)
        if m and ("ASC" in m.group(1) or "DESC" in m.group(1)):
            assert "TakeOrderedAndProject" in lines[i + 1], line


def test_filters_and_columns_reach_the_scan(spark, small):
    t = load_tables(spark, small)
    plan = _plan(reports.patient_vaccination_history(t, 1, AS_OF))
    # The patient filter reaches both the appointment probe scan and the patient scan.
    assert plan.count("EqualTo(PatientId,1)") >= 2
    assert "ReadSchema: struct<AppointmentId:bigint,PatientId:bigint>" in plan


def test_rebuild_laws(spark, medium, scratch_dir):
    t = load_tables(spark, medium)
    counts = {r.table_name: (r.accepted, r.rejected)
              for r in refresh.refresh_dataset(t, scratch_dir + "/ds", AS_OF).collect()}
    for table, (acc, rej) in counts.items():
        assert acc + rej == refresh.source_rows(t, table).count()
    snap = current_snapshot(spark, scratch_dir + "/ds")
    accepted = {tb: spark.read.parquet(f"{snap}/{tb}") for tb in counts}
    st = Tables(spark, None, accepted)
    assert validate.check_foreign_keys(st).count() == 0
    assert validate.check_primary_key(st).count() == 0
    assert validate.check_prefix_key(st).count() == 0
    assert validate.check_vial_reuse(st).count() == 0
    assert validate.validate_row_rules(st, AS_OF).count() == 0
    assert spark.table("remaining_vials").count() > 0
    again = refresh.rebuild(t, scratch_dir + "/ds2", AS_OF)
    for tb in counts:
        a = accepted[tb].exceptAll(again.accepted[tb]).count() + again.accepted[tb].exceptAll(accepted[tb]).count()
        assert a == 0, tb
    q = refresh.read_quarantine(spark, snap)
    assert q.where(F.col("rule").isNull()).count() == 0


def test_decided_rows_are_not_exchanged_again(spark, small, scratch_dir):
    # References, keys and vials are marked by sending the few rows concerned, not by moving the tables.
    t = load_tables(spark, small)
    for table in ("ehr", "vaccines", "appointments"):
        plan = _plan(refresh.decide_table(t, table, {}, AS_OF, False, f"{scratch_dir}/{table}"))
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_snapshot_keeps_high_water_marks(spark, small, scratch_dir):
    t = load_tables(spark, small)
    rb = refresh.rebuild(t, scratch_dir + "/hw", AS_OF)
    marks = refresh.read_high_water(spark, rb.staging)
    assert marks["appointments"] == t["appointments"].agg(F.max("AppointmentId")).first()[0]
    assert set(marks) == set(refresh.AUTO_ID_COLUMNS)


def test_a_deletion_publishes_the_whole_dataset(spark, small, scratch_dir):
    jobs.refresh_dataset(spark, small, out=scratch_dir).collect()
    before = snapshot.current_snapshot(spark, scratch_dir)
    jobs.delete_patients_cascade(spark, before, [3], out=scratch_dir).collect()
    old, new = load_tables(spark, before), load_tables(spark, snapshot.current_snapshot(spark, scratch_dir))
    counts = {n: (old[n].count(), new[n].count()) for n in new.names()}
    assert counts["patients"][1] == counts["patients"][0] - 1
    assert all(a == b for n, (a, b) in counts.items() if n not in ("patients", "ehr", "patient_phones"))


def test_tables_are_found_by_address_in_both_layouts(spark, small, scratch_dir):
    read_table(spark, small, "centers").write.parquet(f"{scratch_dir}/centers")
    for base in (f"file://{small}", f"file://{scratch_dir}"):
        assert read_table(spark, base, "centers").count() and feed.read_feed(spark, base, "centers").isStreaming


def test_a_failed_move_raises(spark, scratch_dir, monkeypatch):
    class Refusing:
        def rename(self, src, dst):
            return False

    real = snapshot._fs
    monkeypatch.setattr(snapshot, "exists", lambda *_: False)
    monkeypatch.setattr(snapshot, "_fs", lambda s, path: (Refusing(), real(s, path)[1]))
    with pytest.raises(RuntimeError):
        snapshot.write_once(spark.range(3), f"{scratch_dir}/t")
