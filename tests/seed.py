"""A small clinic network as in-memory tables, made up for the tests.

Four sites, seven patients and six batches of four vials. Patient 7 has no past dose, appointments
9 and 10 lie ahead of the reference date, and site 2 is the busiest.
"""

from __future__ import annotations

import datetime as dt

from vaxflow.sources.parquet import Tables
from vaxflow.sources.schema import SCHEMAS

FORMULATIONS = ["QIV", "CELL", "NASAL"]
SEXES = {1: "Male", 2: "Female", 3: "Female", 4: "Female", 5: "Male", 6: "Other", 7: "Male"}
SCHEDULES = {1: 1, 2: 2, 3: 1, 4: 1}
WORKS_AT = [(1, 2), (1, 3), (2, 1), (2, 3), (3, 4), (4, 4)]
# Id, date, time, patient, provider, center, vial, batch, event.
APPOINTMENTS = [
    (1, "2023-10-02", "09:00:00", 2, 1, 2, 1, 1, "None"),
    (2, "2023-10-02", "09:20:00", 5, 1, 2, 2, 1, "sore arm"),
    (3, "2023-10-16", "13:40:00", 1, 3, 2, 9, 3, "None"),
    (4, "2023-11-06", "08:30:00", 4, 2, 1, 10, 3, "dizziness"),
    (5, "2023-12-04", "17:10:00", 1, 2, 1, 13, 4, "None"),
    (6, "2024-01-15", "11:50:00", 6, 4, 3, 3, 1, "None"),
    (7, "2024-02-12", "10:10:00", 4, 3, 2, 17, 5, "hives"),
    (8, "2024-03-04", "15:30:00", 3, 4, 4, 21, 6, "None"),
    (9, "2024-05-20", "09:40:00", 4, 1, 2, None, None, "None"),
    (10, "2024-06-03", "16:00:00", 7, 2, 1, None, 5, "None"),
    (11, "2023-09-11", "12:00:00", 5, 4, 1, 22, 6, "None"),
]
STAMP = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def seed_frames(spark) -> dict:
    d = dt.date.fromisoformat
    rows = {
        "formulations": [(f, "None") for f in FORMULATIONS],
        "batches": [(b, 2024 - b % 2, FORMULATIONS[(b - 1) // 2]) for b in range(1, 7)],
        "vaccines": [(v, b) for b in range(1, 7) for v in range(4 * b - 3, 4 * b + 1)],
        "patients": [(p, d("1980-01-01"), SEXES[p], "Group", f"Patient {p}", f"p{p}@example.org", "Lakeside",
                      f"{p} Mill Lane", "40210", STAMP) for p in SEXES],
        "ehr": [(p, f"Record of patient {p}") for p in SEXES],
        "patient_phones": [(p, f"555010{p:04d}") for p in SEXES],
        "centers": [(c, f"Center {c}", "Lakeside", f"{c} Harbour Road", "40210") for c in range(1, 5)],
        "center_phones": [(c, f"555020{c:04d}") for c in range(1, 5)],
        "providers": [(p, "Nurse", f"Provider {p}") for p in SCHEDULES],
        "provider_schedules": [(p, f"Shift {i}") for p, n in SCHEDULES.items() for i in range(n)],
        "works_at": [(c, p, d("2020-01-01")) for c, p in WORKS_AT],
        "appointments": [(a, pa, tm, d(dd), pr, c, v, b, ev, a, STAMP)
                         for a, dd, tm, pa, pr, c, v, b, ev in APPOINTMENTS],
    }
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}


def seed_tables(spark, **replace) -> Tables:
    frames = seed_frames(spark)
    frames.update(replace)
    return Tables(spark, None, frames)
