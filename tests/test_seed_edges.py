"""Edge cases on variations of the small clinic network (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from seed import seed_frames, seed_tables

from vaxflow.operators import reports, views
from vaxflow.sources.schema import SCHEMAS

AS_OF = dt.date(2024, 5, 1)


def _appointment(base: dict, **values) -> tuple:
    return tuple({**base, **values}[f.name] for f in SCHEMAS["appointments"].fields)


def test_null_year_and_null_formulation(spark):
    frames = seed_frames(spark)
    batches = (frames["batches"].withColumn("Year", F.when(F.col("BatchId") == 5, None).otherwise(F.col("Year")))
               .withColumn("Formulation", F.when(F.col("BatchId") == 3, None).otherwise(F.col("Formulation"))))
    t = seed_tables(spark, batches=batches)
    hist = reports.patient_vaccination_history(t, 4, AS_OF).collect()
    # Appointment 4 (batch 3) loses its formulation and drops out; appointment 7 (batch 5) has no type.
    assert [(r.VaccineType, r.VaccinationDate.isoformat()) for r in hist] == [(None, "2024-02-12")]
    types = [r.VaccineType for r in reports.adverse_vaccine_types(t).collect()]
    assert types.count(None) == 1 and "2023 CELL" not in types
    assert 3 not in {r.BatchId for r in views.batch_appointments(t).collect()}
    assert 3 not in {r.BatchId for r in views.remaining_vials(t).collect()}


def test_none_spellings_and_null_events(spark):
    frames = seed_frames(spark)
    appts = frames["appointments"].withColumn(
        "AdverseEffectEvent",
        F.when(F.col("AppointmentId") == 2, "none").when(F.col("AppointmentId") == 4, None)
        .when(F.col("AppointmentId") == 7, " None").otherwise(F.col("AdverseEffectEvent")))
    types = {r.VaccineType for r in reports.adverse_vaccine_types(seed_tables(spark, appointments=appts)).collect()}
    # 'none' and NULL are not adverse; ' None' (leading space) is.
    assert types == {"2023 NASAL"}


def test_phones_zero_and_two(spark):
    frames = seed_frames(spark)
    phones = (frames["patient_phones"].where("PatientId <> 3")
              .unionByName(spark.createDataFrame([(4, "3195559999"), (4, "3195559999")], SCHEMAS["patient_phones"])))
    rows = views.patient_contact_info(seed_tables(spark, patient_phones=phones)).collect()
    by_patient = {}
    for r in rows:
        by_patient.setdefault(r.PatientId, []).append(r.PatientPhone)
    assert by_patient[3] == [None] and len(by_patient[4]) == 2 and len(rows) == 8


def test_patient_without_past_dose_is_not_averaged(spark):
    frames = seed_frames(spark)
    extra = spark.createDataFrame([(9, dt.date(1990, 1, 1), "Female", "Group", "Patient 9", None, None, None, None,
                                    dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))], SCHEMAS["patients"])
    t = seed_tables(spark, patients=frames["patients"].unionByName(extra))
    avg = dict(tuple(r) for r in reports.avg_vaccinations_by_sex(t, AS_OF).collect())
    assert str(avg["female"]) == "1.3333"


def test_overbooked_batch_goes_negative(spark):
    frames = seed_frames(spark)
    base = frames["appointments"].where("AppointmentId = 1").collect()[0].asDict()
    extra = [_appointment(base, AppointmentId=100 + i, Seq=100 + i, BatchId=2, VialId=v)
             for i, v in enumerate([6, 7, 8, 9, 10, 11])]
    appts = frames["appointments"].unionByName(spark.createDataFrame(extra, SCHEMAS["appointments"]))
    remaining = {r.BatchId: r.RemainingVials for r in views.remaining_vials(seed_tables(spark, appointments=appts)).collect()}
    assert remaining[2] == -2


def test_centers_sharing_a_name_count_apart(spark):
    frames = seed_frames(spark)
    centers = frames["centers"].withColumn("CenterName", F.when(F.col("CenterId").isin(1, 3, 4), "Twin Hall")
                                           .otherwise(F.col("CenterName")))
    t = seed_tables(spark, centers=centers)
    # Centers 1, 3 and 4 hold 5 past appointments together, which would outrank center 2 (4).
    assert reports.busiest_center(t, AS_OF).collect()[0].CenterId == 2
