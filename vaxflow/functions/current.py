"""Current rows of versioned tables.

``appointments`` is a feed: every correction of an appointment arrives as a new
row with a higher ``Seq``, and exact repeats share a ``Seq``. ``patients`` holds
registration versions stamped with ``UpdatedAt``. Almost every job works on the
current row per key. The reduction is one shuffle on the key followed by a
per-key ``row_number``; keys hold a handful of versions, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """Keep, per key, the row with the highest ``version``.

    Rows sharing key and version are copies, so which copy survives does not
    matter. NULL versions sort last.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_appointments(appointments: DataFrame) -> DataFrame:
    """One row per ``AppointmentId``: its row with the highest ``Seq``."""
    return latest_per_key(appointments, "AppointmentId", "Seq")


def current_patients(patients: DataFrame) -> DataFrame:
    """One row per ``PatientId``: its row with the latest ``UpdatedAt``."""
    return latest_per_key(patients, "PatientId", "UpdatedAt")


def current_appointments_where(appointments: DataFrame, cond: Column) -> DataFrame:
    """Current appointments whose current row satisfies ``cond``.

    A later version may change any column, so the condition cannot be applied
    before the reduction. But an appointment whose current row satisfies it has
    at least one row that does, so the reduction runs only over appointments
    with such a row: a selective ``cond`` (one patient, a few batches) is
    pushed to the scan and the semi join against the few matching ids avoids
    shuffling the whole feed.
    """
    ids = appointments.where(cond).select("AppointmentId").distinct()
    candidates = appointments.join(ids, "AppointmentId", "left_semi")
    return current_appointments(candidates).where(cond)


_REDUCE = {"appointments": current_appointments, "patients": current_patients}
_KEY = {"appointments": "AppointmentId", "patients": "PatientId"}


def current_rows(t, table: str) -> DataFrame:
    """Current rows of a versioned table of ``t`` (a ``Tables`` mapping).

    Tables that ``t`` declares current are returned as they are.
    """
    df = t[table]
    return df if t.is_current(table) else _REDUCE[table](df)


def current_rows_where(t, table: str, cond: Column) -> DataFrame:
    """Current rows of ``table`` satisfying ``cond``; see ``current_appointments_where``."""
    if t.is_current(table):
        return t[table].where(cond)
    df = t[table]
    key = _KEY[table]
    ids = df.where(cond).select(key).distinct()
    return _REDUCE[table](df.join(ids, key, "left_semi")).where(cond)
