"""Validated inserts and updates on the small clinic network (incoming rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from brute_force import replay_inserts
from seed import seed_tables

from vaxflow import jobs
from vaxflow.operators import admission, validate
from vaxflow.plans.snapshot import current_snapshot
from vaxflow.sources.parquet import load_tables

AS_OF = dt.date(2024, 5, 1)
D = dt.date.fromisoformat


def _new_appointments(spark, rows):
    # Made-up bookings for the test: (seq, id, patient, vial, batch, date, time).
    return spark.createDataFrame(
        [(s, a, p, v, b, D(d), tm) for s, a, p, v, b, d, tm in rows],
        "_seq long, AppointmentId long, PatientId long, VialId long, BatchId long, Date date, Time string")


def test_append_appointments(spark):
    t = seed_tables(spark)
    rows = _new_appointments(spark, [
        (1, None, 1, 6, 2, "2024-06-01", "10:00:00"),   # ok, gets id 12
        (2, None, 2, 1, 1, "2024-06-01", "10:00:00"),   # vial 1 of batch 1 already used
        (3, None, 3, 7, 2, "2024-06-02", "25:00:00"),   # invalid time
        (4, None, 4, 6, 2, "2024-06-03", "10:00:00"),   # same new pair as _seq 1: later loses
        (5, 5, 5, None, None, "2024-06-03", "10:00:00"),  # id 5 is stored
        (6, None, 99, None, None, "2024-06-03", "10:00:00"),  # unknown patient
        (7, None, 6, None, 1, "2024-06-04", "9:00"),    # batch without vial never conflicts
        (8, None, 7, None, 1, "2024-06-04", "09:00"),
    ])
    res = admission.append_rows(t, "appointments", rows, AS_OF)
    rules = {r._seq: r.rule for r in res.rejected.collect()}
    assert rules == {2: "vial_reuse", 3: "type", 4: "vial_reuse", 5: "primary_key", 6: "foreign_key"}
    got = {r.AppointmentId: (r.PatientId, r.AdverseEffectEvent) for r in res.accepted.collect()}
    assert got == {12: (1, "None"), 13: (6, "None"), 14: (7, "None")}
    assert res.table.count() == 14
    after = seed_tables(spark, appointments=res.table)
    assert validate.check_vial_reuse(after).count() == 0 and validate.check_foreign_keys(after).count() == 0


def test_append_raises_on_request(spark):
    t = seed_tables(spark)
    rows = _new_appointments(spark, [(1, None, 1, 1, 1, "2024-06-01", "10:00:00")])
    with pytest.raises(admission.RejectedRows):
        admission.append_rows(t, "appointments", rows, AS_OF, on_error="raise")


def test_append_patients_and_phones(spark):
    t = seed_tables(spark)
    pats = spark.createDataFrame(
        [(1, "Ann Lee", "52242", D("1990-01-01")), (2, "Bo", "52242", D("1990-01-01")),
         (3, "Cy Dee", "52242", D("2024-05-02")), (4, "Di Eve", "5224", None)],
        "_seq long, Name string, ZipCode string, DateOfBirth date")
    res = admission.append_rows(t, "patients", pats, AS_OF)
    assert {r._seq: r.rule for r in res.rejected.collect()} == {2: "name", 3: "birth_date", 4: "zip_code"}
    assert [(r.PatientId, r.Name) for r in res.accepted.collect()] == [(8, "Ann Lee")]
    phones = spark.createDataFrame([(1, 1, "3195551111"), (2, 1, "3195551111"), (3, 2, "3195551111"),
                                    (4, 99, "3195559999")], "_seq long, PatientId long, PhoneNumber string")
    res = admission.append_rows(t, "patient_phones", phones, AS_OF)
    assert {r._seq: r.rule for r in res.rejected.collect()} == {2: "primary_key", 4: "foreign_key"}


def test_update_appointments(spark):
    t = seed_tables(spark)
    changes = spark.createDataFrame(
        [(1, 9, 2, 5), (2, 1, 1, 3), (3, 2, 1, 2), (4, 99, 1, 6), (5, 4, None, 1)],
        "_seq long, AppointmentId long, BatchId long, VialId long")
    res = admission.update_rows(t, "appointments", changes, AS_OF)
    rules = {r._seq: r.rule for r in res.rejected.collect()}
    # Appointment 1 cannot take vial 3 of batch 1 while 6 holds it; 2 keeps its own pair;
    # 99 is not stored; a NULL batch is set as given.
    assert rules == {2: "vial_reuse", 4: "missing_key"}
    table = {r.AppointmentId: (r.BatchId, r.VialId) for r in res.table.collect()}
    assert table[9] == (2, 5) and table[2] == (1, 2) and table[4] == (None, 1) and table[1] == (1, 1)
    assert res.table.count() == 11


def test_update_refuses_vial_swaps_and_future_births(spark):
    t = seed_tables(spark)
    swap = spark.createDataFrame([(1, 1, 1, 2), (2, 2, 1, 1)], "_seq long, AppointmentId long, BatchId long, VialId long")
    res = admission.update_rows(t, "appointments", swap, AS_OF)
    assert sorted(r._seq for r in res.rejected.collect()) == [1, 2]
    births = spark.createDataFrame([(1, 1, D("2024-05-02")), (2, 2, D("2024-05-01"))],
                                   "_seq long, PatientId long, DateOfBirth date")
    res = admission.update_rows(t, "patients", births, AS_OF)
    assert {r._seq: r.rule for r in res.rejected.collect()} == {1: "birth_date"}


def test_ids_continue_after_the_high_water_mark(spark):
    t = seed_tables(spark)
    rows = _new_appointments(spark, [(1, None, 1, None, None, "2024-06-01", "10:00:00")])
    res = admission.append_rows(t, "appointments", rows, AS_OF, high_water=40)
    assert [r.AppointmentId for r in res.accepted.collect()] == [41]


def test_refused_rows_hold_neither_key_nor_vial(spark):
    t = seed_tables(spark)
    rows = _new_appointments(spark, [
        (1, 50, 1, 1, 1, "2024-06-01", "10:00"),  # its vial is used, so id 50 stays free
        (2, 50, 1, 6, 2, "2024-06-01", "10:00"),  # takes id 50 and vial 6
        (3, 50, 1, 7, 2, "2024-06-01", "10:00"),  # refused for its id, so vial 7 stays free
        (4, 51, 1, 7, 2, "2024-06-01", "10:00"),
        (5, 52, 1, 7, 2, "2024-06-01", "10:00"),  # refused for its vial, so id 52 stays free
        (6, 52, 1, None, None, "2024-06-01", "10:00")])
    res = admission.append_rows(t, "appointments", rows, AS_OF)
    assert {r._seq: r.rule for r in res.rejected.collect()} == {1: "vial_reuse", 3: "primary_key", 5: "vial_reuse"}
    changes = spark.createDataFrame([(1, 9, 1, 1), (2, 9, 2, 6)],
                                    "_seq long, AppointmentId long, BatchId long, VialId long")
    res = admission.update_rows(t, "appointments", changes, AS_OF)
    assert {r._seq: r.rule for r in res.rejected.collect()} == {1: "vial_reuse"}


def test_inserts_equal_a_replay_and_keep_the_other_tables(spark, odd, medium, scratch_dir):
    for name, base in (("odd", odd), ("medium", medium)):
        frames = {n: pd.read_parquet(f"{base}/{n}.parquet") for n in
                  ("appointments", "patients", "providers", "centers", "vaccines", "batches")}
        known = {c: set(frames[n][c].dropna()) for n, c in
                 (("patients", "PatientId"), ("providers", "ProviderId"), ("centers", "CenterId"),
                  ("vaccines", "VialId"), ("batches", "BatchId"))}
        since = frames["appointments"]["RecordedAt"].quantile(0.6)
        got = jobs.append_rows(spark, base, since.to_pydatetime(), out=f"{scratch_dir}/{name}").collect()
        want = replay_inserts(frames["appointments"], known, since)
        assert len(got) == len(want) and {r.Seq: r.Inserted for r in got} == want
        after = load_tables(spark, current_snapshot(spark, f"{scratch_dir}/{name}"))
        assert all(after[n].count() for n in after.names())
        refused = spark.read.parquet(f"{scratch_dir}/{name}/quarantine")
        assert refused.count() == sum(not ok for ok in want.values()) and "Time" in refused.columns
