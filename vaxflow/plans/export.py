"""Run the five reports and write their rows as JSON lines, with a manifest.

Each report row becomes one JSON object keyed by the report's column names in
column order. Every non-NULL value is written as the string of its plain text
form (dates ``yyyy-MM-dd``, times ``HH:mm:ss``, averages with four decimals)
and a NULL value is a JSON null whose key is kept. Encoding is one
``to_json`` projection per report, so rows never leave the executors.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxflow.functions.columns import normalize_time
from vaxflow.operators import reports
from vaxflow.plans.snapshot import _write_text
from vaxflow.sources.parquet import Tables

# Report name, description and builder, in the order the reports are shown.
REPORTS = [
    ("history", "Vaccination history of one patient, newest dose first",
     lambda t, p: reports.patient_vaccination_history(t, p["history_patient"], p["as_of"])),
    ("average_by_sex", "Average number of past vaccinations per vaccinated patient, by sex",
     lambda t, p: reports.avg_vaccinations_by_sex(t, p["as_of"])),
    ("adverse_types", "Vaccine types with at least one reported adverse event",
     lambda t, p: reports.adverse_vaccine_types(t)),
    ("busiest_center", "The center with the most past vaccination appointments",
     lambda t, p: reports.busiest_center(t, p["as_of"])),
    ("upcoming", "Upcoming appointments of one patient with days remaining",
     lambda t, p: reports.patient_upcoming_appointments(t, p["upcoming_patient"], p["as_of"])),
]


def _as_text(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if name == "Time":
        return F.coalesce(normalize_time(c), c)
    return c.cast("string")


def encode_lines(df: DataFrame, report: str) -> DataFrame:
    """``report, line`` with one JSON object per row of ``df``."""
    cols = df.columns
    obj = F.struct(*[_as_text(df, c).alias(c) for c in cols])
    return df.select(F.lit(report).alias("report"),
                     F.to_json(obj, {"ignoreNullFields": "false"}).alias("line"))


def report_lines(t: Tables, as_of, history_patient: int, upcoming_patient: int) -> tuple[DataFrame, list]:
    """All report lines and the manifest entries (name, description, columns)."""
    params = {"as_of": as_of, "history_patient": history_patient, "upcoming_patient": upcoming_patient}
    frames, manifest = [], []
    for name, description, build in REPORTS:
        df = build(t, params)
        manifest.append({"report": name, "description": description, "columns": df.columns})
        frames.append(encode_lines(df, name))
    return reduce(lambda a, b: a.unionByName(b), frames), manifest


def write_reports(spark: SparkSession, lines: DataFrame, manifest: list, out: str) -> DataFrame:
    """Write each report's lines to ``out/<report>/`` and the manifest; return what was written."""
    out = out.rstrip("/")
    lines.write.partitionBy("report").mode("errorifexists").text(out + "/lines")
    _write_text(spark, f"{out}/manifest.json", "\n".join(json.dumps(m) for m in manifest) + "\n")
    written = spark.read.text(out + "/lines")
    if "report" not in written.columns:  # no report has rows, so there is no folder of one
        return spark.createDataFrame([], "report string, line string")
    return written.select("report", F.col("value").alias("line"))


def export_reports_json(t: Tables, out: str, as_of, history_patient: int = 1,
                        upcoming_patient: int = 2) -> DataFrame:
    lines, manifest = report_lines(t, as_of, history_patient, upcoming_patient)
    return write_reports(t.spark, lines, manifest, out)


# Expected-result SQL (DuckDB) for export_reports_json, built from the reports'
# own SQL: every value as text, times as HH:mm:ss, NULLs kept.
_TIME_TEXT = ("CASE WHEN regexp_matches(Time, '^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\\z') "
              "THEN lpad(split_part(Time, ':', 1), 2, '0') || ':' || split_part(Time, ':', 2) || ':' || "
              "coalesce(nullif(split_part(Time, ':', 3), ''), '00') ELSE Time END")

EXPORT_REPORTS_JSON_SQL = """
SELECT 'history' AS report, to_json(struct_pack(PatientName := PatientName, VaccineType := VaccineType,
       VaccinationDate := strftime(VaccinationDate, '%Y-%m-%d'), AdverseEffects := AdverseEffects)) AS line
FROM ({history})
UNION ALL SELECT 'average_by_sex', to_json(struct_pack(Sex := Sex,
       AverageVaccinations := CAST(AverageVaccinations AS VARCHAR))) FROM ({average})
UNION ALL SELECT 'adverse_types', to_json(struct_pack(VaccineType := VaccineType)) FROM ({adverse})
UNION ALL SELECT 'busiest_center', to_json(struct_pack(CenterId := CAST(CenterId AS VARCHAR),
       CenterName := CenterName)) FROM ({busiest})
UNION ALL SELECT 'upcoming', to_json(struct_pack(PatientName := PatientName,
       HealthCareProvider := HealthCareProvider, Time := """ + _TIME_TEXT + """,
       Date := strftime(Date, '%Y-%m-%d'), CenterName := CenterName,
       DaysUntilAppointment := CAST(DaysUntilAppointment AS VARCHAR))) FROM ({upcoming})
"""
