"""Lookups the schema serves with indexes: patient search, demographics,
batch recalls and shared phone lines."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxflow.functions.current import current_appointments, current_rows, current_rows_where
from vaxflow.sources.parquet import Tables

SEARCH_COLUMNS = {"city": "City", "email": "Email", "zip_code": "ZipCode", "sex": "Sex", "name": "Name"}


def find_patients(t: Tables, city: str | None = None, email: str | None = None,
                  zip_code: str | None = None, sex: str | None = None,
                  name: str | None = None) -> DataFrame:
    """Current patient rows equal (ignoring case) to every given attribute.

    The comparison runs at the scan, and only patients with a matching version
    are reduced to their current row; with no attribute given, every current
    patient is returned.
    """
    given = {"city": city, "email": email, "zip_code": zip_code, "sex": sex, "name": name}
    matches = [F.lower(F.col(SEARCH_COLUMNS[arg])) == F.lower(F.lit(value)) for arg, value in given.items() if value is not None]
    return current_rows_where(t, "patients", reduce(lambda a, b: a & b, matches)) if matches else current_rows(t, "patients")


def patient_demographics(t: Tables, by: Iterable[str] = ("City", "Sex")) -> DataFrame:
    """Current patients counted per combination of the ``by`` columns (case folded).

    Columns outside ``by`` are NULL; the counts sum to the number of patients.
    """
    by = list(by)
    unknown = set(by) - {"City", "ZipCode", "Sex"}
    if not by or unknown:
        raise ValueError(f"by must be a non-empty subset of City, ZipCode, Sex; got {by}")
    df = current_rows(t, "patients")
    groups = [F.lower(F.col(c)).alias(c) if c in by else F.lit(None).cast("string").alias(c)
              for c in ("City", "ZipCode", "Sex")]
    return (df.select(*groups).groupBy("City", "ZipCode", "Sex")
            .agg(F.count(F.lit(1)).alias("Patients")))


def _batch_appointments(t: Tables, batch_ids, extra: F.Column | None = None) -> DataFrame:
    """Current appointments whose BatchId is one of ``batch_ids``.

    ``batch_ids`` is None (every batch), a collection of ids, or a DataFrame
    whose first column holds ids (for example the batches a safety signal
    flags); a DataFrame is semi-joined, so the id set never passes through
    the driver.
    """
    cond = F.col("BatchId").isNotNull() if extra is None else F.col("BatchId").isNotNull() & extra
    if batch_ids is None:
        return current_rows(t, "appointments").where(cond)
    if isinstance(batch_ids, DataFrame):
        ids = batch_ids.select(F.col(batch_ids.columns[0]).alias("BatchId")).distinct()
        feed = t["appointments"]
        if t.is_current("appointments"):
            return feed.where(cond).join(ids, "BatchId", "left_semi")
        # Every version of an appointment that ever named one of the batches,
        # so a later version that moved it elsewhere still wins.
        candidates = feed.join(ids, "BatchId", "left_semi").select("AppointmentId").distinct()
        current = current_appointments(feed.join(candidates, "AppointmentId", "left_semi"))
        return current.where(cond).join(ids, "BatchId", "left_semi")
    return current_rows_where(t, "appointments", cond & F.col("BatchId").isin(list(batch_ids)))


def batch_recall_contacts(t: Tables, batch_ids=None) -> DataFrame:
    """Every current appointment of the suspect batches with the patient's contacts.

    One row per appointment and distinct phone number of its patient; one row
    with a NULL phone when the patient has none; NULL contacts when the
    patient is missing or unknown. ``None`` recalls every batch.
    """
    appts = _batch_appointments(t, batch_ids).select("BatchId", "AppointmentId", "Date", "PatientId")
    if batch_ids is not None:  # only the recalled patients' rows are reduced and joined
        recalled = appts.select("PatientId").distinct()
        t = t.replace(patient_phones=t["patient_phones"].join(recalled, "PatientId", "left_semi"))
        chosen = t["patients"].join(recalled, "PatientId", "left_semi")
        t = t.with_current(patients=chosen) if t.is_current("patients") else t.replace(patients=chosen)
    patients = current_rows(t, "patients").select(
        "PatientId", F.col("Name").alias("PatientName"), F.col("Email").alias("PatientEmail"),
        F.col("Street").alias("PatientStreet"), F.col("City").alias("PatientCity"),
        F.col("ZipCode").alias("PatientZipCode"))
    phones = (t["patient_phones"].select("PatientId", F.col("PhoneNumber").alias("PatientPhone"))
              .distinct())
    contacts = patients.join(phones, "PatientId", "left")
    return (appts.join(contacts, "PatientId", "left")
            .select("BatchId", "AppointmentId", "Date", "PatientId", "PatientName", "PatientPhone",
                    "PatientEmail", "PatientStreet", "PatientCity", "PatientZipCode"))


def batch_distribution(t: Tables, batch_ids=None) -> DataFrame:
    """Doses, patients and date range per batch and center (past and future)."""
    appts = _batch_appointments(t, batch_ids, F.col("CenterId").isNotNull())
    return (appts.groupBy("BatchId", "CenterId")
            .agg(F.count(F.lit(1)).alias("Doses"), F.count_distinct("PatientId").alias("Patients"),
                 F.min("Date").alias("FirstDate"), F.max("Date").alias("LastDate")))


def shared_phone_numbers(t: Tables) -> DataFrame:
    """Phone numbers stored for two or more distinct patients, with those patients.

    Numbers are first reduced to distinct (number, patient) pairs; the id
    list of a number is only built for numbers already known to be shared.
    """
    pairs = t["patient_phones"].select("PhoneNumber", "PatientId").where(
        F.col("PhoneNumber").isNotNull() & F.col("PatientId").isNotNull()).distinct()
    shared = (pairs.groupBy("PhoneNumber").agg(F.count(F.lit(1)).alias("Patients"))
              .where(F.col("Patients") >= 2))
    return (pairs.join(shared, "PhoneNumber", "left_semi")
            .groupBy("PhoneNumber")
            .agg(F.count(F.lit(1)).alias("Patients"),
                 F.sort_array(F.collect_list("PatientId")).alias("PatientIds")))


# Expected-result SQL (DuckDB) for the lookups above; see vaxflow.functions.sql.render.
FIND_PATIENTS_ALL_SQL = """
WITH {ctes}
SELECT PatientId, DateOfBirth, Sex, Ethnicity, Name, Email, City, Street, ZipCode, UpdatedAt FROM cur_pat
"""

PATIENT_DEMOGRAPHICS_CITY_SEX_SQL = """
WITH {ctes}
SELECT lower(City) AS City, CAST(NULL AS VARCHAR) AS ZipCode, lower(Sex) AS Sex, count(*) AS Patients
FROM cur_pat GROUP BY lower(City), lower(Sex)
"""

BATCH_RECALL_CONTACTS_ALL_SQL = """
WITH {ctes}
SELECT a.BatchId, a.AppointmentId, a.Date, a.PatientId, p.Name AS PatientName, ph.PhoneNumber AS PatientPhone,
       p.Email AS PatientEmail, p.Street AS PatientStreet, p.City AS PatientCity, p.ZipCode AS PatientZipCode
FROM cur_appt a
LEFT JOIN (cur_pat p LEFT JOIN (SELECT DISTINCT PatientId, PhoneNumber FROM patient_phones) ph
           ON p.PatientId = ph.PatientId) ON a.PatientId = p.PatientId
WHERE a.BatchId IS NOT NULL
"""

BATCH_DISTRIBUTION_ALL_SQL = """
WITH {ctes}
SELECT BatchId, CenterId, count(*) AS Doses, count(DISTINCT PatientId) AS Patients,
       min(Date) AS FirstDate, max(Date) AS LastDate
FROM cur_appt WHERE BatchId IS NOT NULL AND CenterId IS NOT NULL GROUP BY BatchId, CenterId
"""

SHARED_PHONE_NUMBERS_SQL = """
SELECT PhoneNumber, count(*) AS Patients, list_sort(list(PatientId)) AS PatientIds
FROM (SELECT DISTINCT PhoneNumber, PatientId FROM patient_phones) GROUP BY PhoneNumber HAVING count(*) >= 2
"""
