"""Approximate aggregates for dashboards over the whole history.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch
behind ``percentile_approx``; both are mergeable partial aggregates, so each
task sketches its rows and only sketches cross the shuffle. Effect counts are
exact: a partial hash aggregation already reduces them to one row per
distinct effect per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxflow.functions.columns import date_lit
from vaxflow.functions.current import current_rows
from vaxflow.sources.parquet import Tables

# Relative standard deviation of the distinct-count sketch: 4% is four
# standard deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_patients_by_center(t: Tables, as_of, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct patients per known center over past appointments."""
    past = current_rows(t, "appointments").where(
        (F.col("Date") < date_lit(as_of)) & F.col("PatientId").isNotNull())
    return (past.join(t["centers"].select("CenterId"), "CenterId", "left_semi")
            .groupBy("CenterId")
            .agg(F.approx_count_distinct("PatientId", rsd).cast("double").alias("ApproxPatients")))


def approx_age_quantiles_by_sex(t: Tables, as_of, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of age at vaccination, by sex."""
    patients = current_rows(t, "patients").select("PatientId", "DateOfBirth", F.lower("Sex").alias("Sex"))
    doses = (current_rows(t, "appointments").where(F.col("Date") < date_lit(as_of))
             .select("PatientId", "Date").join(patients, "PatientId", "inner")
             .where(F.col("DateOfBirth").isNotNull() & (F.col("DateOfBirth") <= F.col("Date")))
             .withColumn("AgeYears", F.datediff("Date", "DateOfBirth") / F.lit(365.25)))
    q = F.percentile_approx("AgeYears", [0.5, 0.9], accuracy)
    return (doses.groupBy("Sex").agg(F.count(F.lit(1)).alias("Doses"), q.alias("_q"))
            .select("Sex", "Doses", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90")))


def effect_text(event: F.Column) -> F.Column:
    """Event text trimmed, inner white space runs made one space, lower case."""
    return F.lower(F.regexp_replace(F.regexp_replace(event, r"^\s+|\s+$", ""), r"\s+", " "))


def approx_top_adverse_effects(t: Tables, k: int = 10) -> DataFrame:
    """The k most frequent adverse effects with their counts."""
    effects = (current_rows(t, "appointments")
               .select(effect_text(F.col("AdverseEffectEvent")).alias("Effect"))
               .where(F.col("Effect").isNotNull() & (F.col("Effect") != "") & (F.col("Effect") != "none")))
    return (effects.groupBy("Effect").agg(F.count(F.lit(1)).alias("ApproxCount"))
            .orderBy(F.col("ApproxCount").desc(), F.col("Effect")).limit(k))
