"""Merges, clusters and id assignment against plain row-at-a-time implementations."""

from __future__ import annotations

import datetime as dt

import random

import pandas as pd
from brute_force import identity_clusters, replay_appointments
from seed import seed_frames, seed_tables

from vaxflow.operators import clusters, ids, merge
from vaxflow.operators.components import connected_components
from vaxflow.sources.parquet import load_tables, read_table
from vaxflow.sources.schema import SCHEMAS


def _read(base, table):
    return pd.read_parquet(f"{base}/{table}.parquet")


def test_appointment_merge_equals_sequential_replay(spark, odd, medium):
    for base in (odd, medium):
        m = merge.upsert_appointments(load_tables(spark, base))
        got = {r.AppointmentId: (r.Seq, r.Time) for r in m.merged.collect()}
        exp = replay_appointments(*[_read(base, t) for t in
                                    ("appointments", "patients", "providers", "centers", "vaccines", "batches")])
        assert got == {k: (v["Seq"], v["Time"]) for k, v in exp.items()}


def test_appointment_merge_chain_of_conflicts(spark):
    """A vial freed by a later version can be taken; a swap in one step is refused.

    The feed rows are made up for the test.
    """
    frames = seed_frames(spark)
    base = frames["appointments"].where("AppointmentId = 1").collect()[0].asDict()
    mk = lambda a, seq, v: tuple({**base, "AppointmentId": a, "Seq": seq, "BatchId": 1, "VialId": v}[f.name]
                                 for f in SCHEMAS["appointments"].fields)
    rows = [mk(1, 1, 1), mk(2, 2, 1),   # 2 is refused: 1 holds vial 1
            mk(1, 3, 2),                # 1 moves to vial 2, freeing vial 1
            mk(2, 4, 1),                # now 2 may take vial 1
            mk(3, 5, 2),                # refused: 1 holds vial 2
            mk(1, 6, 1),                # refused: 2 holds vial 1, so 1 keeps vial 2
            mk(3, 7, 3)]
    t = seed_tables(spark, appointments=spark.createDataFrame(rows, SCHEMAS["appointments"]))
    m = merge.upsert_appointments(t)
    assert {r.AppointmentId: (r.Seq, r.VialId) for r in m.merged.collect()} == {1: (3, 2), 2: (4, 1), 3: (7, 3)}
    assert sorted((r.Seq, r.VialId, r.rule) for r in m.quarantine.collect()) == [
        (2, 1, "vial_reuse"), (5, 2, "vial_reuse"), (6, 1, "vial_reuse")]


def test_patient_merge_quarantines_each_broken_rule(spark, small):
    m = merge.upsert_patients(load_tables(spark, small), dt.date(2025, 12, 1))
    merged = m.merged.collect()
    assert len({r.PatientId for r in merged}) == len(merged)
    refused = m.quarantine.collect()
    assert refused and all(r.rules for r in refused)
    assert {rule for r in refused for rule in r.rules} <= {"not_null", "type", "zip_code", "email", "sex", "name",
                                                           "birth_date"}
    assert m.quarantine.columns == [*SCHEMAS["patients"].fieldNames(), "rules"]


def test_identity_clusters_equal_union_find(spark, odd, medium):
    for base in (odd, medium):
        got = {r.PatientId: (r.ClusterId, r.ClusterSize)
               for r in clusters.patient_identity_clusters(load_tables(spark, base)).collect()}
        assert got == identity_clusters(_read(base, "patients"), _read(base, "patient_phones"))


def test_components_of_a_long_chain(spark):
    # Two chains with ids in no order, and a star around one node.
    n = 3000
    ids_ = random.Random(5).sample(range(10 * n), n)
    edges = [(a, b) for i, (a, b) in enumerate(zip(ids_, ids_[1:])) if i != 999] + [(-1, -i) for i in range(2, 1000)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    want = {i: min(part) for part in (ids_[:1000], ids_[1000:], range(-999, 0)) for i in part}
    assert len(got) == len(want) and {r.node: r.component for r in got} == want


def test_ids_are_consecutive_and_split_independent(spark, medium):
    regs = read_table(spark, medium, "patients").select("PatientId", "UpdatedAt").distinct()
    a = {(r.PatientId, r.UpdatedAt): r.NewId for r in ids.assign_ids(regs, ["UpdatedAt", "PatientId"], 5, partitions=3).collect()}
    b = {(r.PatientId, r.UpdatedAt): r.NewId for r in ids.assign_ids(regs.repartition(11), ["UpdatedAt", "PatientId"], 5,
                                                                      partitions=17).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(5, 5 + len(a)))
    order = sorted(a, key=lambda k: (k[1], k[0]))
    assert [a[k] for k in order] == list(range(5, 5 + len(a)))


def test_refused_rows_are_marked_without_moving_the_feed(spark, small):
    plan = merge.upsert_appointments(load_tables(spark, small)).quarantine._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
