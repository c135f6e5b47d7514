"""Wide tables of doses for reports, models and research, and allergy screening before a dose."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxflow.functions.columns import (ZIP_CODE_PATTERN, age_band, completed_years, date_lit, is_adverse, season_of,
                                       vaccine_type)
from vaxflow.functions.current import current_rows
from vaxflow.sources.parquet import Tables

ALLERGENS = ("egg", "gelatin", "latex", "neomycin", "squalene", "polysorbate")
DAY_MICROS = 86_400_000_000


def _past(t: Tables, as_of) -> DataFrame:
    return current_rows(t, "appointments").where(F.col("Date") < date_lit(as_of))


def _with_parent(doses: DataFrame, parent: DataFrame, key: str, also: Column | None = None) -> DataFrame:
    """``doses`` left-joined with ``parent``, whose first column is the key.

    Doses without a reference match nothing and spread over all tasks by their own id.
    """
    name = parent.columns[0]
    match = (F.coalesce(F.col(key), F.xxhash64("AppointmentId")) == F.col(name)) & F.col(key).isNotNull()
    return doses.join(parent, match if also is None else match & also, "left").drop(name)


def _vaccine_types(t: Tables) -> DataFrame:
    return t["batches"].select(F.col("BatchId").alias("_batch"),
                               vaccine_type(F.col("Year"), F.col("Formulation")).alias("VaccineType"))


def _age(birth: Column, on: Column) -> Column:
    return F.when(birth <= on, completed_years(birth, on))


def build_dose_facts(t: Tables, as_of) -> DataFrame:
    """One row per past dose with the patient's details as registered on that day.

    Each registration holds from its ``UpdatedAt`` to the next one; the first also holds for
    earlier days. A dose thus meets one registration.
    """
    versions = Window.partitionBy("PatientId").orderBy("UpdatedAt")
    registered = (t["patients"].select("PatientId", "UpdatedAt", "DateOfBirth", "Sex", "City", "ZipCode")
                  .dropDuplicates(["PatientId", "UpdatedAt"])
                  .select(F.col("PatientId").alias("_patient"), "DateOfBirth", "Sex", "City", "ZipCode",
                          F.when(F.row_number().over(versions) > 1, F.unix_micros("UpdatedAt")).alias("_from"),
                          F.lead(F.unix_micros("UpdatedAt")).over(versions).alias("_to")))
    day_end = (F.unix_date("Date").cast("long") + 1) * DAY_MICROS
    valid = (F.coalesce(F.col("_from") < day_end, F.lit(True)) & F.coalesce(F.col("_to") >= day_end, F.lit(True)))
    doses = _with_parent(_past(t, as_of), registered, "PatientId", valid)
    doses = _with_parent(doses, t["centers"].select(F.col("CenterId").alias("_center"), "CenterName"), "CenterId")
    return _with_parent(doses, _vaccine_types(t), "BatchId").select(
        "AppointmentId", "Date", season_of(F.col("Date")).alias("Season"), "PatientId",
        _age(F.col("DateOfBirth"), F.col("Date")).alias("AgeYears"), "Sex", "City", "ZipCode", "ProviderId", "CenterId",
        "CenterName", "BatchId", "VaccineType",
        F.coalesce(is_adverse(F.col("AdverseEffectEvent")), F.lit(False)).alias("AdverseEvent"))


def research_extract(t: Tables, as_of, k: int) -> DataFrame:
    """Past doses without identities, in which ``k`` patients or more share age band, sex and region.

    Groups with fewer patients lose their region; doses in groups that are still too small are
    left out. A patient has one region, so the patients of merged groups are the sum of their parts.
    """
    zip_code = F.when(F.col("ZipCode").rlike(ZIP_CODE_PATTERN), F.substring("ZipCode", 1, 3))
    patients = current_rows(t, "patients").select("PatientId", "DateOfBirth", F.lower("Sex").alias("Sex"), zip_code.alias("Region"))
    age = _age(F.col("DateOfBirth"), F.col("Date"))
    doses = (_with_parent(_past(t, as_of).join(patients, "PatientId"), _vaccine_types(t), "BatchId")
             .select("PatientId", F.when(age.isNotNull(), age_band(age)).alias("AgeBand"), "Sex", "Region",
                     season_of(F.col("Date")).alias("Season"), "VaccineType",
                     F.coalesce(is_adverse(F.col("AdverseEffectEvent")), F.lit(False)).alias("AdverseEvent")))
    sizes = (doses.select("AgeBand", "Sex", "Region", "PatientId").distinct()
             .groupBy("AgeBand", "Sex", "Region").agg(F.count("*").alias("n"))
             .withColumn("Shown", F.when(F.col("n") >= k, F.col("Region"))))
    merged = Window.partitionBy("AgeBand", "Sex", "Shown")
    kept = (sizes.withColumn("all", F.sum("n").over(merged)).where(F.col("all") >= k)
            .select(F.col("AgeBand").alias("_age"), F.col("Sex").alias("_sex"), F.col("Region").alias("_region"), "Shown"))
    same = (F.col("AgeBand").eqNullSafe(F.col("_age")) & F.col("Sex").eqNullSafe(F.col("_sex"))
            & F.col("Region").eqNullSafe(F.col("_region")))
    return doses.join(kept, same).select("AgeBand", "Sex", F.col("Shown").alias("Region"), "Season", "VaccineType", "AdverseEvent")


def _mentioned(text: str, allergens: Iterable[str]) -> Column:
    """One row per allergen that the text names as a word of its own, in any case."""
    found = [F.when(F.col(text).rlike(rf"(?i)(^|[^\p{{L}}\p{{Nd}}]){re.escape(a)}($|[^\p{{L}}\p{{Nd}}])"), F.lit(a.lower()))
             for a in sorted(set(allergens))]
    return F.explode(F.array_compact(F.array(*found))).alias("Allergen")


def allergy_screening(t: Tables, as_of, allergens: Iterable[str] = ALLERGENS) -> DataFrame:
    """Formulations that a patient with an upcoming appointment should not get.

    The health records are reduced to patients and allergens where they are read, so that no text
    is shuffled.
    """
    allergens = list(allergens)
    patients = t["ehr"].select("PatientId", _mentioned("HealthRecord", allergens)).distinct()
    formulations = t["formulations"].select("Formulation", _mentioned("KnownAllergen", allergens)).distinct()
    planned = t["batches"].select(F.col("BatchId").alias("_batch"), F.lower("Formulation").alias("_planned"))
    upcoming = (current_rows(t, "appointments").where((F.col("Date") > date_lit(as_of)) & F.col("PatientId").isNotNull())
                .select("AppointmentId", "PatientId", "Date", "BatchId"))
    return (_with_parent(upcoming.join(patients, "PatientId"), planned, "BatchId").join(formulations, "Allergen")
            .select("AppointmentId", "PatientId", "Date", "Formulation", "Allergen",
                    F.coalesce(F.lower("Formulation") == F.col("_planned"), F.lit(False)).alias("Planned")))


# ------------------------------------------------------------ expected results

BUILD_DOSE_FACTS_SQL = """
WITH {ctes},
a AS (SELECT * FROM cur_appt WHERE Date < {as_of}),
p AS (SELECT a.AppointmentId, p.* FROM a JOIN patients p USING (PatientId)
  QUALIFY row_number() OVER (PARTITION BY a.AppointmentId ORDER BY CAST(UpdatedAt AS DATE) <= a.Date DESC,
    CASE WHEN CAST(UpdatedAt AS DATE) <= a.Date THEN UpdatedAt END DESC, UpdatedAt) = 1)
SELECT a.AppointmentId, a.Date, year(a.Date) - (month(a.Date) < 9)::INT, a.PatientId,
  CASE WHEN DateOfBirth <= a.Date THEN year(a.Date) - year(DateOfBirth)
    - (month(a.Date) * 100 + day(a.Date) < month(DateOfBirth) * 100 + day(DateOfBirth))::INT END,
  p.Sex, p.City, p.ZipCode, a.ProviderId, a.CenterId, c.CenterName, a.BatchId, b.Year || ' ' || b.Formulation,
  coalesce(lower(AdverseEffectEvent) <> 'none', false)
FROM a LEFT JOIN p USING (AppointmentId) LEFT JOIN centers c ON c.CenterId = a.CenterId
LEFT JOIN batches b ON b.BatchId = a.BatchId
"""

RESEARCH_EXTRACT_SQL = """
WITH {ctes},
d AS (SELECT PatientId, CASE WHEN DateOfBirth <= Date THEN year(Date) - year(DateOfBirth)
    - (month(Date) * 100 + day(Date) < month(DateOfBirth) * 100 + day(DateOfBirth))::INT END AS age,
  lower(Sex) AS Sex, CASE WHEN regexp_full_match(ZipCode, '[0-9]{{5}}(-[0-9]{{4}})?') THEN ZipCode[:3] END AS Region,
  year(Date) - (month(Date) < 9)::INT AS Season, b.Year || ' ' || b.Formulation AS VaccineType,
  coalesce(lower(AdverseEffectEvent) <> 'none', false) AS AdverseEvent
  FROM cur_appt a JOIN cur_pat p USING (PatientId) LEFT JOIN batches b ON b.BatchId = a.BatchId WHERE Date < {as_of}),
banded AS (SELECT *, CASE WHEN age < 12 THEN '0-11' WHEN age < 18 THEN '12-17' WHEN age < 40 THEN '18-39'
  WHEN age < 65 THEN '40-64' WHEN age >= 65 THEN '65+' END AS AgeBand FROM d),
hidden AS (SELECT * REPLACE (CASE WHEN count(DISTINCT PatientId) OVER (PARTITION BY AgeBand, Sex, Region) >= {k}
  THEN Region END AS Region) FROM banded)
SELECT AgeBand, Sex, Region, Season, VaccineType, AdverseEvent FROM hidden
QUALIFY count(DISTINCT PatientId) OVER (PARTITION BY AgeBand, Sex, Region) >= {k}
"""

ALLERGY_SCREENING_SQL = """
WITH {ctes},
words AS (SELECT unnest([{allergens}]) AS Allergen),
pattern AS (SELECT Allergen, '(?i)(^|[^\\p{{L}}\\p{{Nd}}])' || Allergen || '($|[^\\p{{L}}\\p{{Nd}}])' AS p FROM words),
sick AS (SELECT DISTINCT PatientId, Allergen FROM ehr, pattern WHERE regexp_matches(HealthRecord, p)),
made AS (SELECT DISTINCT Formulation, Allergen FROM formulations, pattern WHERE regexp_matches(KnownAllergen, p))
SELECT AppointmentId, a.PatientId, Date, m.Formulation, Allergen, coalesce(lower(b.Formulation) = lower(m.Formulation), false)
FROM cur_appt a JOIN sick USING (PatientId) JOIN made m USING (Allergen) LEFT JOIN batches b ON b.BatchId = a.BatchId
WHERE Date > {as_of}
"""
