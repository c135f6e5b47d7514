"""The three views of the schema as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxflow.functions.current import current_rows
from vaxflow.operators.reports import batch_vaccine_types
from vaxflow.sources.parquet import Tables


def patient_contact_info(t: Tables) -> DataFrame:
    """One row per current patient and distinct phone number; NULL phone when none."""
    patients = current_rows(t, "patients")
    phones = t["patient_phones"].select("PatientId", "PhoneNumber").distinct()
    return (patients.join(phones, "PatientId", "left")
            .select("PatientId", F.col("Name").alias("PatientName"),
                    F.col("PhoneNumber").alias("PatientPhone"), F.col("Email").alias("PatientEmail"),
                    F.col("Street").alias("PatientStreet"), F.col("City").alias("PatientCity"),
                    F.col("ZipCode").alias("PatientZipCode")))


def batch_appointments(t: Tables) -> DataFrame:
    """Every current appointment under its batch (whose formulation exists), by batch."""
    appts = current_rows(t, "appointments").select("AppointmentId", "BatchId")
    return (appts.join(batch_vaccine_types(t).select("BatchId", "Year", "Formulation"), "BatchId", "inner")
            .select("BatchId", "Year", "Formulation", "AppointmentId")
            .orderBy("BatchId"))


def batch_vial_usage(t: Tables) -> DataFrame:
    """Per batch with a known formulation: Year, Formulation, StockVials and UsedVials.

    Stock counts distinct vials in ``vaccines`` under the batch; used counts
    distinct non-NULL vials named by current appointments under the batch,
    whatever their date. Missing terms are 0.
    """
    stock = (t["vaccines"].select("BatchId", "VialId").distinct()
             .groupBy("BatchId").agg(F.count(F.lit(1)).alias("StockVials")))
    used = (current_rows(t, "appointments")
            .where(F.col("VialId").isNotNull() & F.col("BatchId").isNotNull())
            .select("BatchId", "VialId").distinct()
            .groupBy("BatchId").agg(F.count(F.lit(1)).alias("UsedVials")))
    return (batch_vaccine_types(t)
            .join(stock, "BatchId", "left").join(used, "BatchId", "left")
            .select("BatchId", "Year", "Formulation", "VaccineType",
                    F.coalesce("StockVials", F.lit(0)).alias("StockVials"),
                    F.coalesce("UsedVials", F.lit(0)).alias("UsedVials")))


def remaining_vials(t: Tables) -> DataFrame:
    """Per batch: distinct stocked vials minus distinct vials its appointments name.

    A difference of counts, not an anti join: a vial named under the wrong
    batch still counts as used there, so the result can be negative.
    """
    return (batch_vial_usage(t)
            .select("BatchId", (F.col("StockVials") - F.col("UsedVials")).alias("RemainingVials"))
            .orderBy("BatchId"))


# Expected-result SQL (DuckDB) for the views above; see vaxflow.functions.sql.render.
PATIENT_CONTACT_INFO_SQL = """
WITH {ctes}
SELECT p.PatientId, p.Name AS PatientName, ph.PhoneNumber AS PatientPhone, p.Email AS PatientEmail,
       p.Street AS PatientStreet, p.City AS PatientCity, p.ZipCode AS PatientZipCode
FROM cur_pat p LEFT JOIN (SELECT DISTINCT PatientId, PhoneNumber FROM patient_phones) ph
  ON p.PatientId = ph.PatientId
"""

BATCH_APPOINTMENTS_SQL = """
WITH {ctes}
SELECT b.BatchId, b.Year, f.Formulation, a.AppointmentId
FROM cur_appt a JOIN batches b ON a.BatchId = b.BatchId JOIN formulations f ON b.Formulation = f.Formulation
"""

REMAINING_VIALS_SQL = """
WITH {ctes},
stock AS (SELECT BatchId, count(DISTINCT VialId) AS n FROM vaccines GROUP BY BatchId),
used AS (SELECT BatchId, count(DISTINCT VialId) AS n FROM cur_appt WHERE VialId IS NOT NULL GROUP BY BatchId)
SELECT b.BatchId, CAST(coalesce(stock.n, 0) - coalesce(used.n, 0) AS BIGINT) AS RemainingVials
FROM batches b JOIN formulations f ON b.Formulation = f.Formulation
LEFT JOIN stock ON stock.BatchId = b.BatchId LEFT JOIN used ON used.BatchId = b.BatchId
"""
