"""Vial stock by place, allocation and moves, dose tables, and removal of inactive patients."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same, rows_of, sql_rows

from vaxflow import jobs
from vaxflow.functions.sql import render
from vaxflow.operators import doses, stock
from vaxflow.plans.snapshot import current_snapshot
from vaxflow.sources.parquet import load_tables
from vaxflow.sources.schema import SCHEMAS

AS_OF = dt.date(2025, 12, 1)
MIDNIGHT = f"{AS_OF}T00:00:00Z"

CASES = {
    "build_dose_facts": (lambda t: doses.build_dose_facts(t, AS_OF), doses.BUILD_DOSE_FACTS_SQL, {"as_of": AS_OF}),
    "research_extract": (lambda t: doses.research_extract(t, AS_OF, 4), doses.RESEARCH_EXTRACT_SQL,
                         {"as_of": AS_OF, "k": 4}),
    "allergy_screening": (lambda t: doses.allergy_screening(t, AS_OF), doses.ALLERGY_SCREENING_SQL,
                          {"as_of": AS_OF, "allergens": doses.ALLERGENS}),
    "center_vial_stock": (lambda t: stock.center_vial_stock(t, AS_OF), stock.CENTER_VIAL_STOCK_SQL,
                          {"midnight": MIDNIGHT}),
    "allocate_vials": (lambda t: stock.allocate_vials(t, AS_OF).drop("VialId", "BatchId"), stock.SERVED_APPOINTMENTS_SQL,
                       {"as_of": AS_OF, "midnight": MIDNIGHT}),
}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, request, name, folder):
    job, sql, params = CASES[name]
    base = request.getfixturevalue(folder)
    assert_same(rows_of(job(load_tables(spark, base))), sql_rows(base, render(sql, **params)))


def test_vials_are_given_and_moved_once(spark, medium, scratch_dir):
    given = jobs.allocate_vials(spark, medium, AS_OF, scratch_dir + "/given").where("HasVial").collect()
    places = {(r.VialId, r.BatchId): r for r in stock.vial_places(load_tables(spark, medium), AS_OF).collect()}
    assert given and len({(r.VialId, r.BatchId) for r in given}) == len(given)
    for r in given:
        place = places[r.VialId, r.BatchId]
        assert not place.Used and place.CenterId == r.CenterId
        assert place.Year == r.Date.year - (r.Date.month < 9)
    booked = spark.read.parquet(current_snapshot(spark, scratch_dir + "/given") + "/appointments")
    stored = {r.AppointmentId: (r.VialId, r.BatchId) for r in booked.collect()}
    assert all(stored[r.AppointmentId] == (r.VialId, r.BatchId) for r in given)

    moves = jobs.plan_vial_moves(spark, medium, AS_OF, scratch_dir + "/moves").collect()
    vials = {(r.VialId, r.BatchId) for r in moves}
    assert moves and len(vials) == len(moves) and not vials & {(r.VialId, r.BatchId) for r in given}
    assert all(r.FromCenterId == places[r.VialId, r.BatchId].CenterId != r.ToCenterId for r in moves)
    centers = {r.CenterId for r in load_tables(spark, medium)["centers"].collect()}
    lacking = [r for r in spark.read.parquet(scratch_dir + "/moves/allocation").where("not HasVial").collect()
               if r.CenterId in centers and r.Date < dt.date(2026, 9, 1)]
    surplus = sum(p.Year == 2025 and not p.Used for p in places.values()) - sum(r.Date < dt.date(2026, 9, 1) for r in given)
    assert len(moves) == min(len(lacking), surplus)


def test_inactive_patients_go_and_their_appointments_stay(spark, small, scratch_dir):
    counts = {r.table_name: r for r in jobs.purge_inactive_patients(spark, small, out=scratch_dir + "/first").collect()}
    assert set(counts) == set(SCHEMAS)
    assert {n for n, r in counts.items() if r.RowsBefore != r.RowsAfter} == {"patients", "ehr", "patient_phones"}
    assert counts["appointments"].RowsCleared > 0
    kept = current_snapshot(spark, scratch_dir + "/first")
    again = jobs.purge_inactive_patients(spark, kept, out=scratch_dir + "/second").collect()
    assert all(r.RowsBefore == r.RowsAfter == counts[r.table_name].RowsAfter and not r.RowsCleared for r in again)


def test_seasons_are_written_apart(spark, small, scratch_dir):
    facts = jobs.build_dose_facts(spark, small, AS_OF, scratch_dir + "/facts")
    one = spark.read.parquet(scratch_dir + "/facts/Season=2023")
    assert one.count() == facts.where("Season = 2023").count() > 0
