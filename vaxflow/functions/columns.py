"""Column expressions shared by the jobs: vaccine type, adverse flag, seasons, ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four values the schema allows for Sex, compared ignoring case.
SEX_VALUES = ["male", "female", "other", "prefer not to say"]

# Value patterns declared by the schema, anchored at the very end (\z) so
# that a trailing newline does not pass.
ZIP_CODE_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"
# The schema's email pattern loses the backslash before its dot inside an SQL
# string literal, so the effective rule accepts any character there.
EMAIL_PATTERN = r"(?s)^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+.[a-zA-Z0-9.-]+\z"
EMAIL_PATTERN_STRICT = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+\z"
NAME_PATTERN = r"^[^ ]+ [^ ]+\z"
PHONE_PATTERN = r"^\+?[0-9]{10,15}\z"
# Time of day: one- or two-digit hour 0-23, two-digit minutes, optional seconds.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(to_date(value))


def vaccine_type(year: Column, formulation: Column) -> Column:
    """Season year as text, one space, formulation; NULL when either is NULL."""
    return F.concat(year.cast("string"), F.lit(" "), formulation)


def is_adverse(event: Column) -> Column:
    """An event is adverse unless NULL or the text 'None' in any case (spaces count)."""
    return event.isNotNull() & (F.lower(event) != F.lit("none"))


def season_of(date: Column) -> Column:
    """Flu season (1 September to 31 August) named by the year it starts."""
    return F.when(F.month(date) >= 9, F.year(date)).otherwise(F.year(date) - 1)


def completed_years(birth: Column, on: Column) -> Column:
    """Age in completed years; a 29 February birthday counts from 1 March in common years."""
    before_birthday = (F.month(on) * 100 + F.dayofmonth(on)) < (F.month(birth) * 100 + F.dayofmonth(birth))
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    return (F.when(age < 12, "0-11").when(age < 18, "12-17").when(age < 40, "18-39")
            .when(age < 65, "40-64").otherwise("65+"))


def full_match(value: Column, pattern: str) -> Column:
    """True when the whole value matches; NULL stays NULL."""
    return value.rlike(pattern)


def normalize_time(time: Column) -> Column:
    """``H:mm`` or ``HH:mm[:ss]`` as ``HH:mm:ss``; NULL when not a valid time of day."""
    ok = time.rlike(TIME_PATTERN)
    parts = F.split(time, ":")
    hh = F.lpad(parts.getItem(0), 2, "0")
    ss = F.coalesce(F.get(parts, 2), F.lit("00"))
    return F.when(ok, F.concat_ws(":", hh, parts.getItem(1), ss))
