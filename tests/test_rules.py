"""Passing and failing values for every integrity rule, built as small test tables.

Names, emails, zip codes and phone numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from seed import seed_frames, seed_tables

from vaxflow.operators import validate
from vaxflow.sources.schema import SCHEMAS, SPECS

AS_OF = dt.date(2024, 5, 1)
STAMP = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def patients_with(spark, **values):
    """One made-up patient row per value of a column; other columns valid."""
    ((col, vals),) = values.items()
    rows = []
    for i, v in enumerate(vals, start=100):
        row = {"PatientId": i, "DateOfBirth": dt.date(1990, 1, 1), "Sex": "Female", "Ethnicity": "Group",
               "Name": "Ann Lee", "Email": "ann@example.org", "City": "Ames", "Street": "1 Main St",
               "ZipCode": "50010", "UpdatedAt": STAMP}
        row[col] = v
        rows.append(tuple(row[f.name] for f in SCHEMAS["patients"].fields))
    return seed_tables(spark, patients=spark.createDataFrame(rows, SCHEMAS["patients"]))


def failing(df, rule):
    return sorted((r.value if r.value is not None else "<null>") for r in df.collect() if r.rule == rule)


@pytest.mark.parametrize("col,passes,fails,rule,check", [
    ("ZipCode", ["52242", "52242-1234", None], ["5224", "52242-12", "52242\n", "a52242"], "zip_code",
     validate.check_zip_code),
    ("Email", ["a.b+c@d-e.org", None, "a@bcd"], ["ab.org", "a@bc", "a b@c.org", "a@b.org\n"], "email",
     validate.check_email),
    ("Sex", ["Other", "female", None, "PREFER NOT TO SAY"], ["F", "", "female "], "sex", validate.check_sex),
    ("Name", ["Ann Lee", "Ann\tB Lee"], ["Ann", "Ann B Lee", "Ann  Lee", " Ann Lee", "Ann Lee "], "name",
     validate.check_name),
])
def test_patient_value_rules(spark, col, passes, fails, rule, check):
    t = patients_with(spark, **{col: passes + fails})
    assert failing(check(t), rule) == sorted(fails)


def test_strict_email_needs_a_dot(spark):
    t = patients_with(spark, Email=["a@bcd", "a@b.cd"])
    assert failing(validate.check_email(t, strict_email=True), "email") == ["a@bcd"]


def test_birth_date_today_and_null_pass(spark):
    t = patients_with(spark, DateOfBirth=[AS_OF, None, AS_OF + dt.timedelta(days=1)])
    assert failing(validate.check_birth_date(t, AS_OF), "birth_date") == ["2024-05-02"]


def test_not_null_and_types(spark):
    t = patients_with(spark, Name=[None, "Ann Lee", "A" * 50 + " " + "B" * 50])
    got = validate.validate_row_rules(t, AS_OF).collect()
    assert {(r.rule, r.column_name) for r in got if r.row_key == "100"} == {("not_null", "Name")}
    assert {(r.rule, r.column_name) for r in got if r.row_key == "102"} == {("type", "Name")}
    frames = seed_frames(spark)
    forms = spark.createDataFrame([("ABCDEFGHIJ", "None"), ("ABCDEFGHIJK", "None"), ("X", ""), ("Y", None)],
                                  SCHEMAS["formulations"])
    batches = spark.createDataFrame([(1, 1901, "X"), (2, 1900, "X"), (3, 2156, "X"), (4, None, "X")],
                                    SCHEMAS["batches"])
    t = seed_tables(spark, formulations=forms, batches=batches)
    v = validate.validate_row_rules(t, AS_OF).collect()
    assert {(r.table_name, r.row_key, r.rule) for r in v if r.table_name in ("formulations", "batches")} == {
        ("formulations", "ABCDEFGHIJK", "type"), ("formulations", "X", "allergen"),
        ("formulations", "Y", "not_null"), ("batches", "2", "type"), ("batches", "3", "type")}
    assert frames  # the seed itself passes every rule (see the seed goldens)


def test_time_of_day_rule(spark):
    frames = seed_frames(spark)
    base = frames["appointments"].where("AppointmentId = 1").collect()[0].asDict()
    times = ["7:05", "07:05", "23:59:59", "24:15:00", "noon", "", "7:5", "12:60", None]
    rows = [tuple({**base, "AppointmentId": i, "Seq": i, "Time": tm}[f.name] for f in SCHEMAS["appointments"].fields)
            for i, tm in enumerate(times, start=1)]
    t = seed_tables(spark, appointments=spark.createDataFrame(rows, SCHEMAS["appointments"]))
    bad = failing(validate.check_types(t), "type")
    assert bad == sorted(["24:15:00", "noon", "", "7:5", "12:60"])
    assert [r.column_name for r in validate.check_not_null(t).collect()] == ["Time"]


def test_phone_rule(spark):
    phones = ["3195550101", "+123456789012345", "319555010", "1234567890123456", "319-555-0101", "3195550101 "]
    df = spark.createDataFrame([(1, p) for p in phones], SCHEMAS["patient_phones"])
    t = seed_tables(spark, patient_phones=df)
    assert failing(validate.check_phone(t), "phone") == sorted(phones[2:])


def test_keys_and_prefix_keys(spark):
    phones = spark.createDataFrame([(1, "3195550101"), (2, "3195550101"), (3, "3195550199"), (3, "3195550199")],
                                   SCHEMAS["patient_phones"])
    common = "x" * 255
    ehr = spark.createDataFrame([(1, common + "a"), (1, common + "b"), (2, "x" * 254 + "a"), (2, "x" * 254 + "b"),
                                 (3, "Same"), (3, "Same")], SCHEMAS["ehr"])
    t = seed_tables(spark, patient_phones=phones, ehr=ehr)
    assert validate.check_primary_key(t).count() == 0
    pref = validate.check_prefix_key(t).collect()
    assert sorted(r.row_key for r in pref) == ["1", "1"]
    phones = spark.createDataFrame([(1, "3195550101"), (1, "3195550101"), (1, "3195550102")],
                                   SCHEMAS["patient_phones"])
    assert validate.check_primary_key(seed_tables(spark, patient_phones=phones)).count() == 0
    forms = spark.createDataFrame([("IIV4", "None"), ("iiv4", "None")], SCHEMAS["formulations"])
    assert validate.check_primary_key(seed_tables(spark, formulations=forms)).count() == 2


def test_a_key_is_shared_by_different_rows_only(spark):
    # Copies of a row share no key with another row; rows that hold one value in different columns do.
    centers = spark.createDataFrame([(1, None, "Lakeside", None, None), (1, None, None, "Lakeside", None),
                                     (2, "North", None, None, None), (2, "North", None, None, None)],
                                    SCHEMAS["centers"])
    works = spark.createDataFrame([(1, 2, None), (1, 2, dt.date(2020, 1, 1)), (1, None, None), (1, None, dt.date(2020, 1, 1))],
                                  SCHEMAS["works_at"])
    found = validate.check_primary_key(seed_tables(spark, centers=centers, works_at=works)).collect()
    assert sorted((r.table_name, r.row_key) for r in found) == [("centers", "1")] * 2 + [("works_at", "1|2")] * 2


def test_the_key_check_holds_rows_once(spark):
    # One aggregation counts keys and one drops copies; current rows are dealt by key already and join nothing.
    plan = validate.check_primary_key(seed_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    unversioned = [t for t in validate.PRIMARY_KEY_TABLES if SPECS[t].version_col is None]
    assert plan.count("Join LeftSemi") == len(unversioned)
    assert plan.count("Aggregate [") == 2 * len(unversioned)


def test_foreign_keys(spark):
    frames = seed_frames(spark)
    extra = spark.createDataFrame([(99, "3195550000")], SCHEMAS["patient_phones"])
    t = seed_tables(spark, patient_phones=frames["patient_phones"].unionByName(extra))
    got = [(r.table_name, r.column_name, r.value) for r in validate.check_foreign_keys(t).collect()]
    assert got == [("patient_phones", "PatientId", "99")]


def test_vial_reuse(spark):
    frames = seed_frames(spark)
    base = frames["appointments"].where("AppointmentId = 1").collect()[0].asDict()
    mk = lambda a, seq, b, v: tuple({**base, "AppointmentId": a, "Seq": seq, "BatchId": b, "VialId": v}[f.name]
                                    for f in SCHEMAS["appointments"].fields)
    rows = [mk(1, 1, 1, 1), mk(2, 2, 1, 1), mk(3, 3, 1, None), mk(4, 4, 1, None), mk(5, 5, None, 7),
            mk(6, 6, None, 7), mk(1, 7, 1, 1)]
    t = seed_tables(spark, appointments=spark.createDataFrame(rows, SCHEMAS["appointments"]))
    # Appointment 1's current row (Seq 7) came after appointment 2 took the pair.
    assert [r.row_key for r in validate.check_vial_reuse(t).collect()] == ["1"]
