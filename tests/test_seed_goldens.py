"""Expected results on the small clinic network, worked out by hand from its rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from seed import seed_tables

from vaxflow.operators import changes, lookups, reports, validate, views

AS_OF = dt.date(2024, 5, 1)
D = dt.date.fromisoformat


def test_history_of_patient_4(spark):
    rows = [tuple(r) for r in reports.patient_vaccination_history(seed_tables(spark), 4, AS_OF).collect()]
    assert rows == [("Patient 4", "2023 NASAL", D("2024-02-12"), "hives"),
                    ("Patient 4", "2023 CELL", D("2023-11-06"), "dizziness")]


def test_average_by_sex(spark):
    rows = [tuple(r) for r in reports.avg_vaccinations_by_sex(seed_tables(spark), AS_OF).collect()]
    assert rows == [("male", Decimal("2.0000")), ("female", Decimal("1.3333")), ("other", Decimal("1.0000"))]


def test_average_counts_doses_without_batch_once_past(spark):
    # On 2024-05-21 the vial-less booking of patient 4 is past: five doses for three women.
    rows = dict(tuple(r) for r in reports.avg_vaccinations_by_sex(seed_tables(spark), D("2024-05-21")).collect())
    assert rows["female"] == Decimal("1.6667")
    hist = reports.patient_vaccination_history(seed_tables(spark), 4, D("2024-05-21")).collect()
    assert len(hist) == 2


def test_adverse_vaccine_types(spark):
    got = {r.VaccineType for r in reports.adverse_vaccine_types(seed_tables(spark)).collect()}
    assert got == {"2023 QIV", "2023 CELL", "2023 NASAL"}


def test_busiest_center_and_counts(spark):
    t = seed_tables(spark)
    assert [tuple(r) for r in reports.busiest_center(t, AS_OF).collect()] == [(2, "Center 2")]
    counts = {r.CenterId: r.PastAppointments for r in reports.past_counts_by_center(t, AS_OF).collect()}
    assert counts == {1: 3, 2: 4, 3: 1, 4: 1}


def test_upcoming_for_patient_4(spark):
    t = seed_tables(spark)
    rows = [tuple(r) for r in reports.patient_upcoming_appointments(t, 4, AS_OF).collect()]
    assert rows == [("Patient 4", "Provider 1", "09:40:00", D("2024-05-20"), "Center 2", 19)]
    # Appointments on the reference date are neither past nor upcoming.
    assert reports.patient_upcoming_appointments(t, 4, D("2024-05-20")).count() == 0


def test_views(spark):
    t = seed_tables(spark)
    contact = views.patient_contact_info(t).collect()
    assert len(contact) == 7 and all(r.PatientPhone is not None for r in contact)
    pairs = [(r.BatchId, r.AppointmentId) for r in views.batch_appointments(t).collect()]
    assert sorted(pairs) == [(1, 1), (1, 2), (1, 6), (3, 3), (3, 4), (4, 5), (5, 7), (5, 10), (6, 8), (6, 11)]
    assert [b for b, _ in pairs] == sorted(b for b, _ in pairs)
    remaining = {r.BatchId: r.RemainingVials for r in views.remaining_vials(t).collect()}
    assert remaining == {1: 1, 2: 4, 3: 2, 4: 3, 5: 3, 6: 2}


def test_recall_of_batch_1(spark):
    rows = lookups.batch_recall_contacts(seed_tables(spark), [1]).collect()
    assert sorted((r.AppointmentId, r.PatientId) for r in rows) == [(1, 2), (2, 5), (6, 6)]


def test_seed_breaks_no_rule(spark):
    t = seed_tables(spark)
    assert validate.integrity_report(t, AS_OF).count() == 0


def _changed(cs, table, column=None):
    df = cs.changes.where(F.col("table_name") == table)
    if column:
        df = df.where(F.col("column_name") == column)
    return sorted(r.row_key for r in df.collect())


def test_delete_patient_4(spark):
    t = seed_tables(spark)
    cs = changes.delete_patients_cascade(t, [4])
    assert cs.tables["ehr"].count() == 6 and cs.tables["patient_phones"].count() == 6
    assert _changed(cs, "appointments", "PatientId") == ["4", "7", "9"]
    after = seed_tables(spark, **cs.tables)
    avg = dict(tuple(r) for r in reports.avg_vaccinations_by_sex(after, AS_OF).collect())
    assert avg["female"] == Decimal("1.0000")
    assert {r.VaccineType for r in reports.adverse_vaccine_types(after).collect()} == \
        {r.VaccineType for r in reports.adverse_vaccine_types(t).collect()}
    assert reports.busiest_center(after, AS_OF).collect()[0].CenterId == 2


def test_delete_provider_1(spark):
    cs = changes.delete_providers_cascade(seed_tables(spark), [1])
    assert cs.tables["provider_schedules"].count() == 4 and cs.tables["works_at"].count() == 5
    assert _changed(cs, "appointments", "ProviderId") == ["1", "2", "9"]
    assert reports.patient_upcoming_appointments(seed_tables(spark, **cs.tables), 4, AS_OF).count() == 0


def test_delete_center_2(spark):
    cs = changes.delete_centers_cascade(seed_tables(spark), [2])
    assert cs.tables["center_phones"].count() == 3 and cs.tables["works_at"].count() == 4
    assert _changed(cs, "appointments", "CenterId") == ["1", "2", "3", "7", "9"]
    after = seed_tables(spark, **cs.tables)
    assert reports.busiest_center(after, AS_OF).collect()[0].CenterId == 1


def test_delete_batch_1_clears_vials_through_vial_ids(spark):
    cs = changes.delete_batches_cascade(seed_tables(spark), [1])
    assert cs.tables["vaccines"].count() == 20
    assert _changed(cs, "appointments", "BatchId") == ["1", "2", "6"]
    assert _changed(cs, "appointments", "VialId") == ["1", "2", "6"]


def test_delete_formulation_qiv(spark):
    cs = changes.delete_formulations_cascade(seed_tables(spark), ["qiv"])
    assert cs.tables["batches"].count() == 4 and cs.tables["vaccines"].count() == 16
    assert _changed(cs, "appointments", "BatchId") == ["1", "2", "6"]
    assert _changed(cs, "appointments", "VialId") == ["1", "2", "6"]
    assert _changed(cs, "formulations") == ["QIV"]


def test_a_withdrawal_reads_appointments_once(spark, scratch_dir):
    """The change list and the new table come from one reading. The test makes up rows without ids and repeated vials."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    t = seed_tables(spark)
    day = dt.date(2024, 1, 2)
    rows = [(i, 1, "10:00", day, 1, 1, vial, batch, None, i, None)
            for i, (vial, batch) in enumerate([(1, 1), (None, 1), (2, None), (9, 3), (None, None), (3, 1)])]
    vials = [(1, 1), (1, 1), (2, 1), (3, 1), (3, 3), (9, 3), (None, 1), (4, None)]
    appointments = spark.createDataFrame(rows, t["appointments"].schema)
    t = t.replace(vaccines=spark.createDataFrame(vials, t["vaccines"].schema)).with_current(
        appointments=appointments.mapInArrow(count, appointments.schema))
    cs = changes.delete_formulations_cascade(t, ["qiv"])
    after = {r.AppointmentId: (r.VialId, r.BatchId) for r in cs.tables["appointments"].collect()}
    assert after == {0: (None, None), 1: (None, None), 2: (None, None), 3: (9, 3), 4: (None, None), 5: (3, None)}
    cleared = {(r.row_key, r.column_name) for r in cs.changes.where("action = 'cleared'").collect()}
    assert cleared == {("0", "BatchId"), ("1", "BatchId"), ("5", "BatchId"), ("0", "VialId"), ("2", "VialId")}
    assert {(r.VialId, r.BatchId) for r in cs.tables["vaccines"].collect()} == {(3, 3), (9, 3), (4, None)}
    assert read.value == len(rows)


def test_rekey_batch_1(spark):
    cs = changes.rekey_batches(seed_tables(spark), {1: 100})
    vials = cs.tables["vaccines"].where("BatchId = 100").collect()
    assert sorted(r.VialId for r in vials) == [1, 2, 3, 4]
    appts = cs.tables["appointments"].where("BatchId = 100").collect()
    assert sorted(r.AppointmentId for r in appts) == [1, 2, 6]
    assert validate.check_primary_key(seed_tables(spark, **cs.tables)).count() == 0


def test_rekey_refuses_repeated_keys(spark):
    t = seed_tables(spark)
    assert changes.rekey_batches(t, {1: 2}).refused is not None
    assert changes.rekey_batches(t, {1: 100, 2: 100}).refused is not None
    assert changes.rekey_batches(t, {1: 2, 2: 1}).refused is None
    assert changes.rekey_formulations(t, {"QIV": "CELL"}).refused is not None
    assert changes.rekey_formulations(t, {"QIV": "X" * 11}).refused is not None
    ok = changes.rekey_formulations(t, {"qiv": "QIV-N"})
    assert ok.refused is None and ok.changes.count() == 1 + 2


def test_changes_leave_no_dangling_reference(spark):
    t = seed_tables(spark)
    for cs in (changes.delete_patients_cascade(t, [1, 2]), changes.delete_batches_cascade(t, [1, 5]),
               changes.delete_centers_cascade(t, [1]), changes.delete_formulations_cascade(t, ["CELL"]),
               changes.rekey_patients(t, {1: 50})):
        assert validate.check_foreign_keys(seed_tables(spark, **cs.tables)).count() == 0


def test_recall_accepts_a_frame_of_batches(spark):
    t = seed_tables(spark)
    ids = spark.createDataFrame([(1,), (4,)], "BatchId long")
    rows = lookups.batch_recall_contacts(t, ids).collect()
    assert sorted(r.AppointmentId for r in rows) == [1, 2, 5, 6]
    dist = lookups.batch_distribution(t, [1]).collect()
    assert sorted((r.CenterId, r.Doses) for r in dist) == [(2, 2), (3, 1)]


def test_recall_follows_the_current_version(spark):
    from seed import seed_frames
    from vaxflow.sources.schema import SCHEMAS

    frames = seed_frames(spark)
    moved = frames["appointments"].where("AppointmentId = 1").withColumn("BatchId", F.lit(6).cast("long")) \
        .withColumn("Seq", F.lit(100).cast("long"))
    t = seed_tables(spark, appointments=frames["appointments"].unionByName(moved.select(*SCHEMAS["appointments"].fieldNames())))
    ids = spark.createDataFrame([(1,)], "BatchId long")
    # Appointment 1 moved from batch 1 to batch 6 in a later version.
    assert sorted(r.AppointmentId for r in lookups.batch_recall_contacts(t, ids).collect()) == [2, 6]
    assert sorted(r.AppointmentId for r in lookups.batch_recall_contacts(t, [1]).collect()) == [2, 6]


def test_rekey_centers_and_providers(spark):
    t = seed_tables(spark)
    cs = changes.rekey_centers(t, {2: 101})
    assert sorted(r.row_key for r in cs.changes.where("table_name = 'appointments'").collect()) == \
        ["1", "2", "3", "7", "9"]
    assert cs.tables["works_at"].where("CenterId = 101").count() == 2
    cs = changes.rekey_providers(t, {4: 105})
    assert cs.tables["provider_schedules"].where("ProviderId = 105").count() == 1
    assert sorted(r.row_key for r in cs.changes.where("table_name = 'appointments'").collect()) == ["11", "6", "8"]
    after = seed_tables(spark, **cs.tables)
    assert validate.check_foreign_keys(after).count() == 0
    assert changes.rekey_centers(t, {1: 2}).refused is not None


def test_delete_vials(spark):
    t = seed_tables(spark)
    cs = changes.delete_vials_cascade(t, [(1, 1)])
    assert cs.tables["vaccines"].count() == 23
    assert _changed(cs, "appointments", "VialId") == ["1"]
    cs = changes.delete_vials_cascade(t, [(2, 1), (9, 3)])
    assert _changed(cs, "appointments", "VialId") == ["2", "3"]
