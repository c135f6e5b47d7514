"""Safety, coverage, usage and stock reports over current appointments.

All reports aggregate the fact table first and join small results to the
dimensions afterwards; distinct counts and per-key windows are partitioned by
their group keys, never over the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxflow.functions.columns import (age_band, completed_years, date_lit, is_adverse, season_of,
                                       to_date)
from vaxflow.functions.current import current_appointments, current_rows, current_rows_where
from vaxflow.operators.reports import batch_vaccine_types
from vaxflow.operators.views import batch_vial_usage
from vaxflow.sources.parquet import Tables


def _past(t: Tables, as_of) -> DataFrame:
    return current_rows(t, "appointments").where(F.col("Date") < date_lit(as_of))


def _rate(doses: str, adverse: str) -> F.Column:
    return (F.col(adverse) / F.col(doses)).cast("double")


def adverse_rate_by_vaccine_type(t: Tables, as_of) -> DataFrame:
    """Past doses, adverse doses and their ratio per vaccine type."""
    per_batch = (_past(t, as_of).where(F.col("BatchId").isNotNull())
                 .groupBy("BatchId")
                 .agg(F.count(F.lit(1)).alias("Doses"),
                      F.count_if(is_adverse(F.col("AdverseEffectEvent"))).alias("AdverseDoses")))
    return (per_batch.join(batch_vaccine_types(t).select("BatchId", "VaccineType"), "BatchId", "inner")
            .groupBy("VaccineType")
            .agg(F.sum("Doses").alias("Doses"), F.sum("AdverseDoses").alias("AdverseDoses"))
            .withColumn("AdverseRate", _rate("Doses", "AdverseDoses")))


def _dose_ages(t: Tables, as_of) -> DataFrame:
    """Past current appointments with the current patient's birth date and sex."""
    patients = current_rows(t, "patients").select(
        "PatientId", "DateOfBirth", F.lower("Sex").alias("Sex"))
    return (_past(t, as_of).select("PatientId", "Date", "AdverseEffectEvent")
            .join(patients, "PatientId", "inner")
            .where(F.col("DateOfBirth").isNotNull() & (F.col("DateOfBirth") <= F.col("Date"))))


def adverse_rate_by_age_sex(t: Tables, as_of) -> DataFrame:
    """Adverse event rate per age band at the dose and sex (case folded)."""
    doses = _dose_ages(t, as_of).where(F.col("AdverseEffectEvent").isNotNull())
    return (doses.withColumn("AgeBand", age_band(completed_years(F.col("DateOfBirth"), F.col("Date"))))
            .groupBy("AgeBand", "Sex")
            .agg(F.count(F.lit(1)).alias("Doses"),
                 F.count_if(is_adverse(F.col("AdverseEffectEvent"))).alias("AdverseDoses"))
            .withColumn("AdverseRate", _rate("Doses", "AdverseDoses")))


def _city_key(c: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def coverage_by_city_season(t: Tables, as_of) -> DataFrame:
    """Share of a city's current patients vaccinated in each flu season.

    Vaccinated patients are reduced to distinct (patient, season) pairs before
    meeting the patient table, and city sizes are a separate small aggregate.
    """
    patients = current_rows(t, "patients").select("PatientId", _city_key(F.col("City")).alias("City"))
    sizes = patients.groupBy("City").agg(F.count(F.lit(1)).alias("Patients"))
    vaccinated = (_past(t, as_of).where(F.col("PatientId").isNotNull())
                  .select("PatientId", season_of(F.col("Date")).alias("Season")).distinct())
    per_city = (vaccinated.join(patients, "PatientId", "inner")
                .groupBy("City", "Season").agg(F.count(F.lit(1)).alias("Vaccinated")))
    return (per_city.join(sizes, per_city["City"].eqNullSafe(sizes["City"]), "inner")
            .select(per_city["City"], "Season", "Patients", "Vaccinated",
                    (F.col("Vaccinated") / F.col("Patients")).cast("double").alias("Coverage")))


def center_monthly_usage(t: Tables, as_of) -> DataFrame:
    """Past appointments, distinct patients and providers per center and month."""
    centers = t["centers"].select("CenterId")
    return (_past(t, as_of).join(centers, "CenterId", "left_semi")
            .groupBy("CenterId", F.trunc("Date", "month").alias("Month"))
            .agg(F.count(F.lit(1)).alias("Appointments"), F.count_distinct("PatientId").alias("Patients"),
                 F.count_distinct("ProviderId").alias("Providers")))


def provider_monthly_workload(t: Tables, as_of) -> DataFrame:
    """Past appointments and distinct centers per provider and month."""
    providers = t["providers"].select("ProviderId")
    return (_past(t, as_of).join(providers, "ProviderId", "left_semi")
            .groupBy("ProviderId", F.trunc("Date", "month").alias("Month"))
            .agg(F.count(F.lit(1)).alias("Appointments"), F.count_distinct("CenterId").alias("Centers")))


def center_staff_roster(t: Tables, as_of) -> DataFrame:
    """Providers working at each center on ``as_of`` with title and start date."""
    day = date_lit(as_of)
    works = t["works_at"].where(F.col("StartDate").isNull() | (F.col("StartDate") <= day))
    pairs = works.groupBy("CenterId", "ProviderId").agg(F.min("StartDate").alias("StartDate"))
    centers = t["centers"].select("CenterId", "CenterName")
    providers = t["providers"].select("ProviderId", F.col("Name").alias("ProviderName"), "JobTitle")
    return (pairs.join(centers, "CenterId", "inner").join(providers, "ProviderId", "inner")
            .select("CenterId", "ProviderId", "CenterName", "ProviderName", "JobTitle", "StartDate"))


def _doses(t: Tables, as_of) -> DataFrame:
    return _past(t, as_of).where(F.col("PatientId").isNotNull() & F.col("BatchId").isNotNull())


def repeat_doses_within_season(t: Tables, as_of) -> DataFrame:
    """Patients with two or more doses in one season and their shortest gap.

    Doses are first counted per patient and day (a partial aggregation), so a
    patient with a huge number of doses still leaves at most 366 rows per
    season for the ordered gap computation; two doses on one day are a gap of 0.
    """
    doses = _doses(t, as_of).select("PatientId", "Date").withColumn("Season", season_of(F.col("Date")))
    days = doses.groupBy("PatientId", "Season", "Date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("PatientId", "Season").orderBy("Date")
    gaps = days.withColumn("_gap", F.when(F.col("_n") > 1, F.lit(0))
                           .otherwise(F.datediff(F.col("Date"), F.lag("Date").over(w))))
    return (gaps.groupBy("PatientId", "Season")
            .agg(F.sum("_n").alias("Doses"), F.min("Date").alias("FirstDate"),
                 F.max("Date").alias("LastDate"), F.min("_gap").cast("int").alias("MinGapDays"))
            .where(F.col("Doses") >= 2))


def dose_schedule_gaps(t: Tables, as_of) -> DataFrame:
    """Past bookings without a recorded batch, by the dose that made up for them.

    A missed booking is made up for by its patient's next dose, on the same day or later; those that
    still wait have a NULL ``DoseDate`` and the patient's next appointment. Appointments are counted per
    patient and day first, so a patient with very many takes one row for each day.
    """
    today = date_lit(as_of)
    past, dosed = F.col("Date") < today, F.col("BatchId").isNotNull()
    days = (current_rows(t, "appointments").where(F.col("PatientId").isNotNull() & F.col("Date").isNotNull())
            .groupBy("PatientId", "Date").agg(F.count_if(past & ~dosed).alias("_missed"), F.max(past & dosed).alias("_dosed")))
    ahead = Window.partitionBy("PatientId").orderBy("Date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    followed = days.withColumns({"DoseDate": F.min(F.when(F.col("_dosed"), F.col("Date"))).over(ahead),
                                 "_next": F.min(F.when(F.col("Date") > today, F.col("Date"))).over(ahead)})
    return (followed.where("_missed > 0").groupBy("PatientId", "DoseDate")
            .agg(F.sum("_missed").alias("MissedBookings"), F.min("Date").alias("FirstMissedDate"), F.min("_next").alias("_next"))
            .select("PatientId", "DoseDate", "MissedBookings", "FirstMissedDate",
                    F.datediff(F.coalesce("DoseDate", today), "FirstMissedDate").alias("GapDays"),
                    F.when(F.col("DoseDate").isNull(), F.col("_next")).alias("NextAppointmentDate")))


def season_reminder_list(t: Tables, as_of) -> DataFrame:
    """Patients dosed last season with no dose this season and no booking ahead.

    One row per such current patient and distinct phone (NULL when none).
    """
    day = to_date(as_of)
    this = day.year if day.month >= 9 else day.year - 1
    # Nothing older than last season matters, so older appointments aren't reduced to their current rows.
    t = t.with_current(appointments=current_rows_where(t, "appointments", F.col("Date") >= F.lit(dt.date(this - 1, 9, 1))))
    doses = _doses(t, as_of).withColumn("Season", season_of(F.col("Date")))
    per_patient = (doses.where(F.col("Season").isin(this - 1, this))
                   .groupBy("PatientId")
                   .agg(F.max(F.when(F.col("Season") == this - 1, F.col("Date"))).alias("LastDoseDate"),
                        F.count_if(F.col("Season") == this).alias("_this")))
    booked = (current_rows(t, "appointments")
              .where((F.col("Date") > date_lit(day)) & F.col("PatientId").isNotNull())
              .select("PatientId"))
    due = (per_patient.where(F.col("LastDoseDate").isNotNull() & (F.col("_this") == 0))
           .join(booked, "PatientId", "left_anti"))
    patients = current_rows(t, "patients").select(
        "PatientId", F.col("Name").alias("PatientName"), F.col("Email").alias("PatientEmail"))
    phones = t["patient_phones"].select("PatientId", F.col("PhoneNumber").alias("PatientPhone")).distinct()
    return (due.join(patients, "PatientId", "inner").join(phones, "PatientId", "left")
            .select("PatientId", "PatientName", "PatientEmail", "PatientPhone", "LastDoseDate"))


def patient_vaccination_summary(t: Tables, as_of) -> DataFrame:
    """Per patient: past doses, last dose, adverse events and next booking."""
    day = date_lit(as_of)
    appts = current_rows(t, "appointments").where(F.col("PatientId").isNotNull())
    past = F.col("Date") < day
    per = (appts.groupBy("PatientId")
           .agg(F.count_if(past).alias("PastDoses"),
                F.max(F.when(past, F.col("Date"))).alias("LastDoseDate"),
                F.count_if(past & is_adverse(F.col("AdverseEffectEvent"))).alias("AdverseEvents"),
                F.min(F.when(F.col("Date") > day, F.col("Date"))).alias("NextAppointmentDate")))
    ids = t["patients"].select("PatientId").where(F.col("PatientId").isNotNull()).distinct()
    return (ids.join(per, "PatientId", "left")
            .select("PatientId", F.coalesce("PastDoses", F.lit(0)).alias("PastDoses"), "LastDoseDate",
                    F.coalesce("AdverseEvents", F.lit(0)).alias("AdverseEvents"), "NextAppointmentDate"))


def formulation_allergen_exposure(t: Tables, as_of) -> DataFrame:
    """Patients dosed with a formulation that has a known allergen."""
    forms = (t["formulations"]
             .where((F.lower("KnownAllergen") != "none") & (F.col("KnownAllergen") != ""))
             .select("Formulation", "KnownAllergen"))
    batches = t["batches"].select("BatchId", "Formulation").join(forms, "Formulation", "inner")
    per = (_past(t, as_of).where(F.col("PatientId").isNotNull() & F.col("BatchId").isNotNull())
           .groupBy("PatientId", "BatchId")
           .agg(F.count(F.lit(1)).alias("Doses"), F.max("Date").alias("LastDoseDate")))
    return (per.join(batches, "BatchId", "inner")
            .groupBy("PatientId", "Formulation", "KnownAllergen")
            .agg(F.sum("Doses").alias("Doses"), F.max("LastDoseDate").alias("LastDoseDate"))
            .select("PatientId", "Formulation", "KnownAllergen", "Doses", "LastDoseDate"))


def stock_by_vaccine_type(t: Tables) -> DataFrame:
    """Batches, stocked, used and remaining vials per vaccine type."""
    return (batch_vial_usage(t).groupBy("VaccineType")
            .agg(F.count(F.lit(1)).alias("Batches"), F.sum("StockVials").alias("StockVials"),
                 F.sum("UsedVials").alias("UsedVials"))
            .withColumn("RemainingVials", F.col("StockVials") - F.col("UsedVials")))


def batch_adverse_signal(t: Tables, as_of, z_threshold: float = 3.0, min_events: int = 3) -> DataFrame:
    """Batches whose adverse event rate is significantly above their formulation's rate.

    Per batch: past doses and adverse doses. The formulation's rate over all
    its batches gives the expected count; the z-score of the batch's count
    under a binomial model makes it a signal when it reaches ``z_threshold`` with
    at least ``min_events`` events. Suspect batches feed recall lists.
    """
    per_batch = (_past(t, as_of).where(F.col("BatchId").isNotNull())
                 .groupBy("BatchId")
                 .agg(F.count(F.lit(1)).alias("Doses"),
                      F.count_if(is_adverse(F.col("AdverseEffectEvent"))).alias("AdverseDoses")))
    batches = batch_vaccine_types(t).select("BatchId", "Year", "Formulation")
    per_batch = per_batch.join(batches, "BatchId", "inner")
    per_form = (per_batch.groupBy("Formulation")
                .agg((F.sum("AdverseDoses") / F.sum("Doses")).alias("FormulationRate")))
    p = F.col("FormulationRate")
    expected = F.col("Doses") * p
    z = F.when((p > 0) & (p < 1), (F.col("AdverseDoses") - expected) / F.sqrt(expected * (1 - p)))
    return (per_batch.join(per_form, "Formulation")
            .select("BatchId", "Formulation", "Year", "Doses", "AdverseDoses",
                    (F.col("AdverseDoses") / F.col("Doses")).alias("AdverseRate"), "FormulationRate",
                    z.alias("ZScore"))
            .where((F.col("ZScore") >= z_threshold) & (F.col("AdverseDoses") >= min_events)))


def provider_site_mismatches(t: Tables, as_of=None) -> DataFrame:
    """Appointments whose provider does not work at the appointment's center on its date.

    Staff assignments count from their StartDate (any date when NULL). Current
    appointments with a provider, a center and a date are checked, optionally
    only those after ``as_of`` (the bookings still to be fixed). The check is
    an anti join on (center, provider) with the start date as a condition.
    """
    appts = current_rows(t, "appointments").where(
        F.col("ProviderId").isNotNull() & F.col("CenterId").isNotNull() & F.col("Date").isNotNull())
    if as_of is not None:
        appts = appts.where(F.col("Date") > date_lit(as_of))
    works = t["works_at"].select(F.col("CenterId").alias("_c"), F.col("ProviderId").alias("_p"),
                                 F.col("StartDate").alias("_start"))
    on = ((appts["CenterId"] == works["_c"]) & (appts["ProviderId"] == works["_p"])
          & (works["_start"].isNull() | (works["_start"] <= appts["Date"])))
    return (appts.join(works, on, "left_anti")
            .select("AppointmentId", "Date", "CenterId", "ProviderId", "PatientId"))


def appointments_as_known_at(t: Tables, known_at) -> DataFrame:
    """Each appointment as the feed knew it at ``known_at`` (highest Seq recorded by then)."""
    seen = t["appointments"].where(F.col("RecordedAt") <= F.lit(known_at).cast("timestamp"))
    return current_appointments(seen)


# Expected-result SQL (DuckDB) for the reports above; see vaxflow.functions.sql.render.
ADVERSE_RATE_BY_VACCINE_TYPE_SQL = """
WITH {ctes}
SELECT CAST(b.Year AS VARCHAR) || ' ' || f.Formulation AS VaccineType, count(*) AS Doses,
       count(*) FILTER (WHERE a.AdverseEffectEvent IS NOT NULL AND lower(a.AdverseEffectEvent) <> 'none')
         AS AdverseDoses,
       (count(*) FILTER (WHERE a.AdverseEffectEvent IS NOT NULL AND lower(a.AdverseEffectEvent) <> 'none'))
         / count(*) AS AdverseRate
FROM cur_appt a JOIN batches b ON a.BatchId = b.BatchId JOIN formulations f ON b.Formulation = f.Formulation
WHERE a.Date < {as_of}
GROUP BY 1
"""

ADVERSE_RATE_BY_AGE_SEX_SQL = """
WITH {ctes},
d AS (SELECT a.AdverseEffectEvent, lower(p.Sex) AS Sex,
        year(a.Date) - year(p.DateOfBirth)
          - CASE WHEN month(a.Date) * 100 + day(a.Date) < month(p.DateOfBirth) * 100 + day(p.DateOfBirth)
                 THEN 1 ELSE 0 END AS age
      FROM cur_appt a JOIN cur_pat p ON a.PatientId = p.PatientId
      WHERE a.Date < {as_of} AND a.AdverseEffectEvent IS NOT NULL
        AND p.DateOfBirth IS NOT NULL AND p.DateOfBirth <= a.Date)
SELECT CASE WHEN age < 12 THEN '0-11' WHEN age < 18 THEN '12-17' WHEN age < 40 THEN '18-39'
            WHEN age < 65 THEN '40-64' ELSE '65+' END AS AgeBand,
       Sex, count(*) AS Doses, count(*) FILTER (WHERE lower(AdverseEffectEvent) <> 'none') AS AdverseDoses,
       (count(*) FILTER (WHERE lower(AdverseEffectEvent) <> 'none')) / count(*) AS AdverseRate
FROM d GROUP BY 1, 2
"""

COVERAGE_BY_CITY_SEASON_SQL = """
WITH {ctes},
p AS (SELECT PatientId, lower(regexp_replace(City, '^\\s+|\\s+$', '', 'g')) AS City FROM cur_pat),
sizes AS (SELECT City, count(*) AS Patients FROM p GROUP BY City),
v AS (SELECT DISTINCT PatientId,
        CASE WHEN month(Date) >= 9 THEN year(Date) ELSE year(Date) - 1 END AS Season
      FROM cur_appt WHERE Date < {as_of} AND PatientId IS NOT NULL),
pc AS (SELECT p.City, v.Season, count(*) AS Vaccinated FROM v JOIN p ON v.PatientId = p.PatientId
       GROUP BY p.City, v.Season)
SELECT pc.City, CAST(pc.Season AS INTEGER) AS Season, sizes.Patients, pc.Vaccinated,
       pc.Vaccinated / sizes.Patients AS Coverage
FROM pc JOIN sizes ON pc.City IS NOT DISTINCT FROM sizes.City
"""

CENTER_MONTHLY_USAGE_SQL = """
WITH {ctes}
SELECT CenterId, CAST(date_trunc('month', Date) AS DATE) AS Month, count(*) AS Appointments,
       count(DISTINCT PatientId) AS Patients, count(DISTINCT ProviderId) AS Providers
FROM cur_appt WHERE Date < {as_of} AND CenterId IN (SELECT CenterId FROM centers)
GROUP BY 1, 2
"""

PROVIDER_MONTHLY_WORKLOAD_SQL = """
WITH {ctes}
SELECT ProviderId, CAST(date_trunc('month', Date) AS DATE) AS Month, count(*) AS Appointments,
       count(DISTINCT CenterId) AS Centers
FROM cur_appt WHERE Date < {as_of} AND ProviderId IN (SELECT ProviderId FROM providers)
GROUP BY 1, 2
"""

CENTER_STAFF_ROSTER_SQL = """
SELECT w.CenterId, w.ProviderId, c.CenterName, p.Name AS ProviderName, p.JobTitle, min(w.StartDate) AS StartDate
FROM works_at w JOIN centers c ON w.CenterId = c.CenterId JOIN providers p ON w.ProviderId = p.ProviderId
WHERE w.StartDate IS NULL OR w.StartDate <= {as_of}
GROUP BY w.CenterId, w.ProviderId, c.CenterName, p.Name, p.JobTitle
"""

REPEAT_DOSES_WITHIN_SEASON_SQL = """
WITH {ctes},
d AS (SELECT PatientId, Date, CASE WHEN month(Date) >= 9 THEN year(Date) ELSE year(Date) - 1 END AS Season
      FROM cur_appt WHERE Date < {as_of} AND PatientId IS NOT NULL AND BatchId IS NOT NULL),
g AS (SELECT *, Date - lag(Date) OVER (PARTITION BY PatientId, Season ORDER BY Date) AS gap FROM d)
SELECT PatientId, CAST(Season AS INTEGER) AS Season, count(*) AS Doses, min(Date) AS FirstDate,
       max(Date) AS LastDate, CAST(min(gap) AS INTEGER) AS MinGapDays
FROM g GROUP BY PatientId, Season HAVING count(*) >= 2
"""

SEASON_REMINDER_LIST_SQL = """
WITH {ctes},
d AS (SELECT PatientId, Date, CASE WHEN month(Date) >= 9 THEN year(Date) ELSE year(Date) - 1 END AS Season
      FROM cur_appt WHERE Date < {as_of} AND BatchId IS NOT NULL AND PatientId IS NOT NULL),
s AS (SELECT CASE WHEN month({as_of}) >= 9 THEN year({as_of}) ELSE year({as_of}) - 1 END AS S),
q AS (SELECT PatientId, max(Date) AS LastDoseDate FROM d, s WHERE Season = S - 1 GROUP BY PatientId),
due AS (SELECT q.* FROM q WHERE PatientId NOT IN (SELECT d.PatientId FROM d, s WHERE d.Season = s.S)
        AND PatientId NOT IN (SELECT PatientId FROM cur_appt WHERE Date > {as_of} AND PatientId IS NOT NULL))
SELECT due.PatientId, p.Name AS PatientName, p.Email AS PatientEmail, ph.PhoneNumber AS PatientPhone,
       due.LastDoseDate
FROM due JOIN cur_pat p ON due.PatientId = p.PatientId
LEFT JOIN (SELECT DISTINCT PatientId, PhoneNumber FROM patient_phones) ph ON ph.PatientId = due.PatientId
"""

PATIENT_VACCINATION_SUMMARY_SQL = """
WITH {ctes},
ids AS (SELECT DISTINCT PatientId FROM patients WHERE PatientId IS NOT NULL),
per AS (SELECT PatientId, count(*) FILTER (WHERE Date < {as_of}) AS PastDoses,
          max(Date) FILTER (WHERE Date < {as_of}) AS LastDoseDate,
          count(*) FILTER (WHERE Date < {as_of} AND AdverseEffectEvent IS NOT NULL
                           AND lower(AdverseEffectEvent) <> 'none') AS AdverseEvents,
          min(Date) FILTER (WHERE Date > {as_of}) AS NextAppointmentDate
        FROM cur_appt GROUP BY PatientId)
SELECT ids.PatientId, coalesce(per.PastDoses, 0) AS PastDoses, per.LastDoseDate,
       coalesce(per.AdverseEvents, 0) AS AdverseEvents, per.NextAppointmentDate
FROM ids LEFT JOIN per ON ids.PatientId = per.PatientId
"""

FORMULATION_ALLERGEN_EXPOSURE_SQL = """
WITH {ctes}
SELECT a.PatientId, f.Formulation, f.KnownAllergen, count(*) AS Doses, max(a.Date) AS LastDoseDate
FROM cur_appt a JOIN batches b ON a.BatchId = b.BatchId JOIN formulations f ON b.Formulation = f.Formulation
WHERE a.Date < {as_of} AND a.PatientId IS NOT NULL AND lower(f.KnownAllergen) <> 'none' AND f.KnownAllergen <> ''
GROUP BY 1, 2, 3
"""

STOCK_BY_VACCINE_TYPE_SQL = """
WITH {ctes},
stock AS (SELECT BatchId, count(DISTINCT VialId) AS n FROM vaccines GROUP BY BatchId),
used AS (SELECT BatchId, count(DISTINCT VialId) AS n FROM cur_appt WHERE VialId IS NOT NULL GROUP BY BatchId),
per AS (SELECT CAST(b.Year AS VARCHAR) || ' ' || f.Formulation AS VaccineType,
          coalesce(stock.n, 0) AS s, coalesce(used.n, 0) AS u
        FROM batches b JOIN formulations f ON b.Formulation = f.Formulation
        LEFT JOIN stock ON stock.BatchId = b.BatchId LEFT JOIN used ON used.BatchId = b.BatchId)
SELECT VaccineType, count(*) AS Batches, CAST(sum(s) AS BIGINT) AS StockVials, CAST(sum(u) AS BIGINT) AS UsedVials,
       CAST(sum(s) - sum(u) AS BIGINT) AS RemainingVials
FROM per GROUP BY VaccineType
"""

APPOINTMENTS_AS_KNOWN_AT_SQL = """
SELECT * FROM appointments WHERE RecordedAt <= {known_at}
QUALIFY row_number() OVER (PARTITION BY AppointmentId ORDER BY Seq DESC) = 1
"""

BATCH_ADVERSE_SIGNAL_SQL = """
WITH {ctes},
pb AS (SELECT a.BatchId, b.Formulation, b.Year, count(*) AS Doses,
         count(*) FILTER (WHERE a.AdverseEffectEvent IS NOT NULL AND lower(a.AdverseEffectEvent) <> 'none')
           AS AdverseDoses
       FROM cur_appt a JOIN batches b ON a.BatchId = b.BatchId JOIN formulations f ON b.Formulation = f.Formulation
       WHERE a.Date < {as_of} GROUP BY a.BatchId, b.Formulation, b.Year),
pf AS (SELECT Formulation, sum(AdverseDoses) / sum(Doses) AS p FROM pb GROUP BY Formulation),
z AS (SELECT pb.*, pf.p AS FormulationRate,
        CASE WHEN pf.p > 0 AND pf.p < 1
             THEN (AdverseDoses - Doses * pf.p) / sqrt(Doses * pf.p * (1 - pf.p)) END AS ZScore
      FROM pb JOIN pf USING (Formulation))
SELECT BatchId, Formulation, Year, Doses, AdverseDoses, AdverseDoses / Doses AS AdverseRate, FormulationRate,
       ZScore
FROM z WHERE ZScore >= 3 AND AdverseDoses >= 3
"""

PROVIDER_SITE_MISMATCHES_SQL = """
WITH {ctes}
SELECT a.AppointmentId, a.Date, a.CenterId, a.ProviderId, a.PatientId
FROM cur_appt a
WHERE a.ProviderId IS NOT NULL AND a.CenterId IS NOT NULL AND a.Date IS NOT NULL AND a.Date > {as_of}
  AND NOT EXISTS (SELECT 1 FROM works_at w WHERE w.CenterId = a.CenterId AND w.ProviderId = a.ProviderId
                  AND (w.StartDate IS NULL OR w.StartDate <= a.Date))
"""

DOSE_SCHEDULE_GAPS_SQL = """
WITH {ctes},
a AS (SELECT * FROM cur_appt WHERE PatientId IS NOT NULL AND Date IS NOT NULL),
missed AS (SELECT PatientId, Date, (SELECT min(d.Date) FROM a d WHERE d.PatientId = m.PatientId AND d.BatchId IS NOT NULL
                                    AND d.Date >= m.Date AND d.Date < {as_of}) AS DoseDate
           FROM a m WHERE Date < {as_of} AND BatchId IS NULL)
SELECT PatientId, DoseDate, count(*) AS MissedBookings, min(Date) AS FirstMissedDate,
       date_diff('day', min(Date), coalesce(DoseDate, {as_of})) AS GapDays,
       CASE WHEN DoseDate IS NULL THEN (SELECT min(n.Date) FROM a n WHERE n.PatientId = missed.PatientId AND n.Date > {as_of}) END
FROM missed GROUP BY PatientId, DoseDate
"""
