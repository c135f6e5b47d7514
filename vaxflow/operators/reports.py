"""The five vaccination reports, in per-patient and all-patient forms.

Every report works on current appointments (highest ``Seq`` per id) and the
current patient row (latest ``UpdatedAt``). "Past" means ``Date < as_of`` and
"upcoming" ``Date > as_of``, so appointments on ``as_of`` are in neither.
Aggregations run before joins to the dimension tables, which are unique on
their keys, so only one row per group crosses each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxflow.functions.columns import date_lit, is_adverse, vaccine_type
from vaxflow.functions.current import current_rows, current_rows_where
from vaxflow.sources.parquet import Tables


def batch_vaccine_types(t: Tables) -> DataFrame:
    """BatchId, Year, Formulation and VaccineType of batches whose formulation exists.

    Formulations are matched exactly; the formulations table is a short fixed
    list, so the join is a broadcast chosen by Spark from its size.
    """
    forms = t["formulations"].select("Formulation").distinct()
    return (t["batches"].select("BatchId", "Year", "Formulation")
            .join(forms, "Formulation", "inner")
            .withColumn("VaccineType", vaccine_type(F.col("Year"), F.col("Formulation"))))


def _history(t: Tables, appts: DataFrame, as_of) -> DataFrame:
    past = appts.where(F.col("Date") < date_lit(as_of)).select(
        "PatientId", "BatchId", "Date", "AdverseEffectEvent")
    patients = current_rows(t, "patients").select("PatientId", F.col("Name").alias("PatientName"))
    return (past.join(batch_vaccine_types(t).select("BatchId", "VaccineType"), "BatchId", "inner")
            .join(patients, "PatientId", "inner")
            .select("PatientId", "PatientName", "VaccineType",
                    F.col("Date").alias("VaccinationDate"),
                    F.col("AdverseEffectEvent").alias("AdverseEffects")))


def vaccination_history(t: Tables, as_of) -> DataFrame:
    """Past doses of every patient, newest first within each patient.

    Appointments without a batch, with an unknown batch or formulation, or
    with an unknown patient are left out.
    """
    appts = current_rows(t, "appointments")
    return _history(t, appts, as_of).orderBy("PatientId", F.col("VaccinationDate").desc())


def patient_vaccination_history(t: Tables, patient_id: int, as_of) -> DataFrame:
    """One patient's past doses, newest first."""
    appts = current_rows_where(t, "appointments", F.col("PatientId") == F.lit(patient_id))
    return (_history(t, appts, as_of).where(F.col("PatientId") == F.lit(patient_id))
            .drop("PatientId").orderBy(F.col("VaccinationDate").desc()))


def avg_vaccinations_by_sex(t: Tables, as_of) -> DataFrame:
    """Mean number of past doses per vaccinated patient, by sex, highest first.

    Patients are counted first (a partial hash aggregation, so a patient with
    many doses costs nothing extra), then joined to their current row. Sex
    values that are equal ignoring case form one group, shown in lower case.
    The mean is a decimal rounded half up to four places.
    """
    appts = current_rows(t, "appointments").where(F.col("Date") < date_lit(as_of))
    per_patient = (appts.where(F.col("PatientId").isNotNull())
                   .groupBy("PatientId").agg(F.count(F.lit(1)).alias("n")))
    patients = current_rows(t, "patients").select("PatientId", F.lower("Sex").alias("Sex"))
    return (per_patient.join(patients, "PatientId", "inner")
            .groupBy("Sex")
            .agg(F.avg(F.col("n").cast("decimal(20,0)")).cast("decimal(24,4)")
                 .alias("AverageVaccinations"))
            .orderBy(F.col("AverageVaccinations").desc()))


def adverse_vaccine_types(t: Tables) -> DataFrame:
    """Distinct vaccine types of batches with at least one adverse event (any date)."""
    appts = current_rows(t, "appointments")
    adverse_batches = (appts.where(is_adverse(F.col("AdverseEffectEvent")) & F.col("BatchId").isNotNull())
                       .select("BatchId").distinct())
    return (batch_vaccine_types(t).join(adverse_batches, "BatchId", "left_semi")
            .select("VaccineType").distinct())


def past_counts_by_center(t: Tables, as_of) -> DataFrame:
    """CenterId, CenterName and PastAppointments for centers with past appointments."""
    appts = current_rows(t, "appointments").where(F.col("Date") < date_lit(as_of))
    counts = (appts.where(F.col("CenterId").isNotNull())
              .groupBy("CenterId").agg(F.count(F.lit(1)).alias("PastAppointments")))
    centers = t["centers"].select("CenterId", "CenterName")
    return counts.join(centers, "CenterId", "inner")


def top_centers(t: Tables, as_of, k: int = 10) -> DataFrame:
    """The k busiest centers by past appointments; ties go to the lower CenterId.

    ``orderBy().limit(k)`` plans as a top-k (each task keeps k rows), so no
    full sort happens; the rank is then numbered over those k rows only.
    """
    top = (past_counts_by_center(t, as_of)
           .orderBy(F.col("PastAppointments").desc(), F.col("CenterId").asc()).limit(k))
    w = Window.orderBy(F.col("PastAppointments").desc(), F.col("CenterId").asc())
    return top.select(F.row_number().over(w).alias("rank"), "CenterId", "CenterName",
                      "PastAppointments")


def busiest_center(t: Tables, as_of) -> DataFrame:
    """The center with the most past appointments (lowest CenterId on a tie)."""
    return (past_counts_by_center(t, as_of)
            .orderBy(F.col("PastAppointments").desc(), F.col("CenterId").asc()).limit(1)
            .select("CenterId", "CenterName"))


def _upcoming(t: Tables, appts: DataFrame, as_of) -> DataFrame:
    day = date_lit(as_of)
    future = appts.where(F.col("Date") > day).select(
        "PatientId", "ProviderId", "CenterId", "Time", "Date")
    patients = current_rows(t, "patients").select("PatientId", F.col("Name").alias("PatientName"))
    providers = t["providers"].select("ProviderId", F.col("Name").alias("HealthCareProvider"))
    centers = t["centers"].select("CenterId", "CenterName")
    return (future.join(centers, "CenterId", "inner")
            .join(providers, "ProviderId", "inner")
            .join(patients, "PatientId", "inner")
            .select("PatientId", "PatientName", "HealthCareProvider", "Time", "Date", "CenterName",
                    F.datediff(F.col("Date"), day).alias("DaysUntilAppointment")))


def upcoming_appointments(t: Tables, as_of) -> DataFrame:
    """Every patient's future appointments with provider, center and days remaining."""
    return _upcoming(t, current_rows(t, "appointments"), as_of)


def patient_upcoming_appointments(t: Tables, patient_id: int, as_of) -> DataFrame:
    """One patient's future appointments."""
    appts = current_rows_where(t, "appointments", F.col("PatientId") == F.lit(patient_id))
    return _upcoming(t, appts, as_of).where(F.col("PatientId") == F.lit(patient_id)).drop("PatientId")


# Expected-result SQL (DuckDB) for the reports above; see vaxflow.functions.sql.render.
VACCINATION_HISTORY_SQL = """
WITH {ctes}
SELECT a.PatientId, p.Name AS PatientName, CAST(b.Year AS VARCHAR) || ' ' || f.Formulation AS VaccineType,
       a.Date AS VaccinationDate, a.AdverseEffectEvent AS AdverseEffects
FROM cur_appt a JOIN cur_pat p ON a.PatientId = p.PatientId
JOIN batches b ON a.BatchId = b.BatchId JOIN formulations f ON b.Formulation = f.Formulation
WHERE a.Date < {as_of}
"""

PATIENT_VACCINATION_HISTORY_SQL = """
WITH {ctes}
SELECT p.Name AS PatientName, CAST(b.Year AS VARCHAR) || ' ' || f.Formulation AS VaccineType,
       a.Date AS VaccinationDate, a.AdverseEffectEvent AS AdverseEffects
FROM cur_appt a JOIN cur_pat p ON a.PatientId = p.PatientId
JOIN batches b ON a.BatchId = b.BatchId JOIN formulations f ON b.Formulation = f.Formulation
WHERE a.Date < {as_of} AND a.PatientId = {patient_id}
"""

AVG_VACCINATIONS_BY_SEX_SQL = """
WITH {ctes},
per AS (SELECT PatientId, count(*) AS n FROM cur_appt WHERE Date < {as_of} GROUP BY PatientId),
g AS (SELECT lower(p.Sex) AS Sex, CAST(sum(per.n) AS BIGINT) AS s, count(*) AS n
      FROM per JOIN cur_pat p ON per.PatientId = p.PatientId GROUP BY lower(p.Sex))
SELECT Sex, CAST(((s * 20000 + n) // (2 * n)) / 10000.0 AS DECIMAL(24,4)) AS AverageVaccinations FROM g
"""

ADVERSE_VACCINE_TYPES_SQL = """
WITH {ctes}
SELECT DISTINCT CAST(b.Year AS VARCHAR) || ' ' || f.Formulation AS VaccineType
FROM cur_appt a JOIN batches b ON a.BatchId = b.BatchId JOIN formulations f ON b.Formulation = f.Formulation
WHERE a.AdverseEffectEvent IS NOT NULL AND lower(a.AdverseEffectEvent) <> 'none'
"""

_CENTER_COUNTS_SQL = """
WITH {ctes},
c AS (SELECT a.CenterId, count(*) AS PastAppointments FROM cur_appt a
      WHERE a.Date < {as_of} AND a.CenterId IN (SELECT CenterId FROM centers) GROUP BY a.CenterId)
"""

BUSIEST_CENTER_SQL = _CENTER_COUNTS_SQL + """
SELECT c.CenterId, ce.CenterName FROM c JOIN centers ce ON c.CenterId = ce.CenterId
ORDER BY c.PastAppointments DESC, c.CenterId LIMIT 1
"""

TOP_CENTERS_SQL = _CENTER_COUNTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY c.PastAppointments DESC, c.CenterId) AS INTEGER) AS rank,
       c.CenterId, ce.CenterName, c.PastAppointments
FROM c JOIN centers ce ON c.CenterId = ce.CenterId
QUALIFY rank <= {k}
"""

UPCOMING_APPOINTMENTS_SQL = """
WITH {ctes}
SELECT a.PatientId, p.Name AS PatientName, pr.Name AS HealthCareProvider, a.Time, a.Date,
       c.CenterName, CAST(a.Date - {as_of} AS INTEGER) AS DaysUntilAppointment
FROM cur_appt a JOIN cur_pat p ON a.PatientId = p.PatientId
JOIN providers pr ON a.ProviderId = pr.ProviderId JOIN centers c ON a.CenterId = c.CenterId
WHERE a.Date > {as_of}
"""

PATIENT_UPCOMING_APPOINTMENTS_SQL = """
WITH {ctes}
SELECT p.Name AS PatientName, pr.Name AS HealthCareProvider, a.Time, a.Date,
       c.CenterName, CAST(a.Date - {as_of} AS INTEGER) AS DaysUntilAppointment
FROM cur_appt a JOIN cur_pat p ON a.PatientId = p.PatientId
JOIN providers pr ON a.ProviderId = pr.ProviderId JOIN centers c ON a.CenterId = c.CenterId
WHERE a.Date > {as_of} AND a.PatientId = {patient_id}
"""
