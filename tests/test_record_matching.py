"""Matching of patient registrations. All people here are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from vaxflow.operators.matching import COMPARED, DETAILS, agreement, candidate_pairs, details, match_patient_records
from pyspark.sql import functions as F

SCHEMA = ("PatientId long, DateOfBirth date, Sex string, Ethnicity string, Name string, Email string, City string, "
          "Street string, ZipCode string, UpdatedAt timestamp")
SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "se", "to", "vi", "zu"]


def _word(rng: random.Random) -> str:
    return "".join(rng.choice(SYLLABLES) for _ in range(3)).capitalize()


def _people(number: int, rng: random.Random) -> list[tuple]:
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return [(i, dt.date(1940, 1, 1) + dt.timedelta(days=rng.randrange(25000)), rng.choice(["Male", "Female"]), None,
             f"{_word(rng)} {_word(rng)}", f"{_word(rng)}{i}@mail.example".lower(), rng.choice(["Aford", "Bmere", "Cwick"]),
             f"{rng.randrange(1, 3000)} {_word(rng)} St", f"{rng.randrange(70000, 70050)}", start) for i in range(number)]


def _changed(row: tuple, rng: random.Random, new_id: int) -> tuple:
    """A later registration with a letter missing in the name and either a new email or a new address area."""
    values = list(row)
    place = rng.randrange(1, 5)
    values[0], values[4] = new_id, row[4][:place] + row[4][place + 1:]
    if rng.random() < 0.5:
        values[5] = f"new{new_id}@mail.example"
    else:
        values[6], values[8] = "Dtown", "71234"
    return tuple(values)


def test_changed_registrations_are_found_and_others_left_alone(spark):
    rng = random.Random(5)
    people = _people(1500, rng)
    later = [_changed(row, rng, 10_000 + row[0]) for row in people[:200]]
    found = match_patient_records(spark.createDataFrame(people + later + later[:20], SCHEMA)).collect()
    pairs = [(r.PatientId, r.OtherPatientId) for r in found]
    assert len(pairs) == len(set(pairs))
    true = {(row[0], 10_000 + row[0]) for row in people[:200]}
    assert len(true & set(pairs)) >= 190 and len(set(pairs) - true) <= 5
    assert all(0.5 <= r.MatchProbability <= 1 for r in found)


def test_copies_under_several_ids_give_each_pair_once(spark):
    people = _people(300, random.Random(6))
    copies = [(1000 + i, *people[0][1:]) for i in range(4)]
    found = match_patient_records(spark.createDataFrame(people + copies, SCHEMA)).collect()
    ids = [0, 1000, 1001, 1002, 1003]
    assert sorted((r.PatientId, r.OtherPatientId) for r in found) == [(a, b) for a in ids for b in ids if a < b]


def test_rows_without_details_and_empty_tables(spark):
    stamp = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    blank = [(i, None, None, None, None, "" if i % 2 else None, " ", None, None, stamp) for i in range(6)]
    people = _people(50, random.Random(7))
    assert match_patient_records(spark.createDataFrame(blank + people, SCHEMA)).count() == 0
    assert match_patient_records(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_key_that_many_share_is_narrowed_by_other_details(spark, scratch_dir):
    """400 people are entered with one placeholder name and birth date; two of them share more than that."""
    people = [(*row[:1], dt.date(1900, 1, 1), *row[2:4], "Unknown Unknown", *row[5:]) for row in _people(400, random.Random(8))]
    people.append((999, *people[7][1:8], "79999", people[7][9]))
    held = spark.createDataFrame(people, SCHEMA)
    profiles = held.select(F.format_string("%04d", "PatientId").alias("profile"), *[
        column.alias(name) for name, column in details(held).items()])
    pairs = {(r.a, r.b) for r in candidate_pairs(profiles, 20, f"{scratch_dir}/blocks").collect()}
    assert ("0007", "0999") in pairs
    assert len(pairs) < 400 * 399 / 2 / 10


def test_levels_of_agreement(spark):
    stamp = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    base = (1, dt.date(1980, 5, 5), "Male", None, "Bake Lomi", "a@mail.example", "Aford", "12 Rase St", "70001", stamp)
    near = (2, dt.date(1980, 9, 5), "male ", "X", "Bkae  LOMI", "b@mail.example", "AFORD", "12 Rse St", None, stamp)
    rows = spark.createDataFrame([base, near], SCHEMA)
    held = rows.select("PatientId", F.struct(*[c.alias(n) for n, c in details(rows).items()]).alias("d"))
    one, other = (held.where(F.col("PatientId") == i).select(F.col("d").alias(n)) for i, n in ((1, "x"), (2, "y")))
    levels = one.crossJoin(other).select(agreement("x", "y")).first().asDict()
    assert levels == {"name": 2, "street": 1, "born": 1, "email": 0, "place": 1, "sex": 1, "ethnicity": -1}
    assert list(levels) == list(COMPARED) and set(details(rows)) == set(DETAILS)
