"""Change requests against a replay, and staffing against its rules, on rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from brute_force import replay_requests
from seed import seed_tables

from vaxflow import jobs
from vaxflow.operators import staffing
from vaxflow.operators.requests import SETTABLE, apply_requests
from vaxflow.plans.snapshot import current_snapshot
from vaxflow.sources.parquet import load_tables
from vaxflow.sources.schema import SCHEMAS

AS_OF = dt.date(2024, 5, 1)
REQUESTS = "Seq long, AppointmentId long, sets array<string>, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["appointments"] if f.name in SETTABLE)


def _requests(spark, requests):
    return spark.createDataFrame([(seq, key, list(changes), *[changes.get(c) for c in SETTABLE]) for seq, key, changes in requests], REQUESTS)


@pytest.mark.parametrize("seed", [1, 2])
def test_requests_equal_a_replay(spark, scratch_dir, seed):
    """Few batches and vials for many appointments, so that most decisions hang on earlier ones."""
    rng = random.Random(seed)
    t = seed_tables(spark)
    ids = {"PatientId": [1, 2, 3, None, 999], "ProviderId": [1, 2, None], "CenterId": [1, 2, 999], "VialId": [1, 2, 3, None], "BatchId": [1, 2, None]}
    free = {"Time": ["10:00", "9:30:00", "24:00", None], "Date": [dt.date(2024, 6, 1), None], "AdverseEffectEvent": ["None", "x" * 256, None]}
    stored = {i: dict(PatientId=1, Time="10:00", Date=dt.date(2024, 6, 1), ProviderId=None, CenterId=1, VialId=rng.choice([1, 2, 3, None]),
                      BatchId=rng.choice([1, 2]), AdverseEffectEvent="None") for i in range(1, 13)}
    rows = [(i, row["PatientId"], row["Time"], row["Date"], row["ProviderId"], row["CenterId"], row["VialId"], row["BatchId"],
             row["AdverseEffectEvent"], i, None) for i, row in stored.items()]
    t = t.with_current(appointments=spark.createDataFrame(rows, SCHEMAS["appointments"]))
    requests = []
    for seq in range(400):
        columns = rng.choice([["VialId"], ["BatchId"], ["VialId", "BatchId"], ["ProviderId"], [rng.choice(SETTABLE)], []])
        requests.append((seq, rng.randrange(1, 14), {c: rng.choice((ids | free)[c]) for c in columns}))
    known = {c: {r[0] for r in t[table].select(c).collect()} for c, table in (
        ("PatientId", "patients"), ("ProviderId", "providers"), ("CenterId", "centers"), ("VialId", "vaccines"), ("BatchId", "batches"))}
    want = replay_requests(stored, requests, known)
    done = apply_requests(t, _requests(spark, requests))
    got = {r.Seq: (r.AppointmentId, r.Applied, {c: r[c] for c in SETTABLE}) for r in done.results.collect()}
    unknown = {seq for seq, (key, *_) in want.items() if key not in stored}
    assert {s: r for s, r in got.items() if s not in unknown} == {s: r for s, r in want.items() if s not in unknown}
    assert all(not got[seq][1] for seq in unknown)
    assert {r.Seq for r in done.refused.collect()} == {seq for seq, (_, ok, _) in want.items() if not ok}
    last = {key: row for _, (key, _, row) in sorted(want.items()) if row}
    assert {r.AppointmentId: {c: r[c] for c in SETTABLE} for r in done.table.collect()} == stored | last


def test_stored_rows_are_worked_out_once(spark, scratch_dir):
    """Stored rows may be the result of costly steps, which must not run again for each step of an update."""
    worked_out = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    t = seed_tables(spark)
    rows = [(i, 1, "10:00", dt.date(2024, 6, 1), None, 1, 1, 1, "None", i, None) for i in range(1, 6)]
    stored = spark.createDataFrame(rows, SCHEMAS["appointments"])
    done = apply_requests(t.with_current(appointments=stored.mapInArrow(count, stored.schema)), _requests(spark, [(1, 2, {"VialId": 2})]))
    assert done.table.count() == 5 and done.results.count() == 1 and done.refused.count() == 0
    assert worked_out.value == 5


def test_changed_table_is_not_put_together_again(spark, scratch_dir):
    """The step that decides requests also gives the table, without another exchange of all appointments."""
    done = apply_requests(seed_tables(spark), _requests(spark, [(1, 2, {"VialId": 3}), (2, 2, {"ProviderId": 2})]))
    assert "Exchange" not in done.table._jdf.queryExecution().executedPlan().toString()
    changed = done.table.where("AppointmentId = 2").first()
    assert (changed.VialId, changed.ProviderId, changed.Seq) == (2, 2, 2) and done.table.count() == 11


def test_odd_stored_rows(spark, scratch_dir):
    """Rows that share an id are changed together and keep their places; rows without an id are left out."""
    rows = [(key, 1, "10:00", dt.date(2024, 6, 1), None, 1, vial, 1, None, seq, None)
            for key, vial, seq in [(1, 1, 1), (1, 2, 2), (None, 3, 3), (2, 4, 4), (3, None, 5)]]
    t = seed_tables(spark).with_current(appointments=spark.createDataFrame(rows, SCHEMAS["appointments"]))
    done = apply_requests(t, _requests(spark, [(1, 1, {"CenterId": 2}), (2, 3, {"VialId": 4}), (3, None, {"CenterId": 2}), (4, 3, {"VialId": 3})]))
    assert sorted((r.AppointmentId, r.Seq, r.CenterId) for r in done.table.collect()) == [(1, 1, 2), (1, 2, 2), (2, 4, 1), (3, 5, 1)]
    assert {r.Seq: r.Applied for r in done.results.collect()} == {1: True, 2: False, 3: False, 4: True}


def test_updates_are_published_and_other_tables_linked(spark, small, scratch_dir):
    t = load_tables(spark, small)
    row = t["appointments"].orderBy("Seq").first()
    results = jobs.update_rows(spark, small, _requests(spark, [(1, row.AppointmentId, {"AdverseEffectEvent": "made-up fever"}),
                                                                (2, row.AppointmentId, {"Time": "noon"})]), scratch_dir)
    assert [r.Applied for r in results.orderBy("Seq").collect()] == [True, False]
    after = load_tables(spark, current_snapshot(spark, scratch_dir))
    assert after["appointments"].where(f"AppointmentId = {row.AppointmentId}").first().AdverseEffectEvent == "made-up fever"
    assert all(after[name].count() == t[name].count() for name in t.names() if name != "appointments")
    assert [r.rule for r in spark.read.parquet(scratch_dir + "/quarantine").collect()] == ["type"]


@pytest.mark.parametrize("first_look", [1, 32])
def test_staff_are_free_and_nobody_free_is_left_over(spark, scratch_dir, first_look):
    """Few people work at several of many centers, and many appointments fall on one moment."""
    rng = random.Random(9)
    day, later = dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    works = [(rng.randrange(12), rng.randrange(1, 41), rng.choice([None, day, later])) for _ in range(90)] + [(1, 77, None), (None, 3, None)]
    times = ["10:00", "10:00:00", "11:00", None, "noon"]
    rows = [(i, 1, rng.choice(times), rng.choice([day, day, later, AS_OF]), rng.choice([None, None, 500, rng.randrange(1, 41)]),
             rng.choice([None, *range(13)]), None, None, None, i, None) for i in range(400)]
    t = seed_tables(spark).replace(
        works_at=spark.createDataFrame(works, SCHEMAS["works_at"]),
        providers=spark.createDataFrame([(i, None, "Made Up") for i in range(1, 41)], SCHEMAS["providers"])
    ).with_current(appointments=spark.createDataFrame(rows, SCHEMAS["appointments"]))
    got = {r.AppointmentId: r.NewProviderId for r in staffing.reassign_appointments(t, AS_OF, scratch_dir, first_look).collect()}
    clock = {"10:00": 10, "10:00:00": 10, "11:00": 11}
    upcoming = [r for r in rows if r[3] > AS_OF]
    due = {r[0]: r for r in upcoming if r[4] not in range(1, 41)}
    assert set(got) == set(due) and len([p for p in got.values() if p]) > 20
    busy = {(r[4], r[3], clock[r[2]]) for r in upcoming if r[0] not in due and r[2] in clock}
    candidates = {i: {p for c, p, since in works if c == r[5] and c is not None and p <= 40 and (since is None or since <= r[3])}
                  for i, r in due.items()}
    for i, provider in got.items():
        if provider is not None:
            moment = (provider, due[i][3], clock[due[i][2]])
            assert provider in candidates[i] and moment not in busy
            busy.add(moment)
    for i, provider in got.items():
        if provider is None and due[i][2] in clock:
            assert all((p, due[i][3], clock[due[i][2]]) in busy for p in candidates[i])
