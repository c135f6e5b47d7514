"""Approximate aggregates against exact counts, and quality bars of the models."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from vaxflow.functions.current import current_appointments, current_patients
from vaxflow.operators import approx, forecast, risk, text
from vaxflow.sources.parquet import load_tables

AS_OF = dt.date(2025, 12, 1)


def test_distinct_patients_within_tolerance(spark, medium):
    t = load_tables(spark, medium)
    got = {r.CenterId: r.ApproxPatients for r in approx.approx_distinct_patients_by_center(t, AS_OF).collect()}
    exact = {r.CenterId: r.n for r in current_appointments(t["appointments"])
             .where((F.col("Date") < F.lit(AS_OF)) & F.col("PatientId").isNotNull())
             .join(t["centers"].select("CenterId"), "CenterId", "left_semi")
             .groupBy("CenterId").agg(F.count_distinct("PatientId").alias("n")).collect()}
    assert set(got) == set(exact)
    rel = [abs(got[c] - exact[c]) / exact[c] for c in exact]
    assert max(rel) <= 0.10 and sum(r <= 0.04 for r in rel) >= 0.95 * len(rel)


def test_age_quantiles_within_rank_tolerance(spark, medium):
    t = load_tables(spark, medium)
    got = {r.Sex: r for r in approx.approx_age_quantiles_by_sex(t, AS_OF).collect()}
    patients = current_patients(t["patients"]).select("PatientId", "DateOfBirth", F.lower("Sex").alias("Sex"))
    ages = (current_appointments(t["appointments"]).where(F.col("Date") < F.lit(AS_OF))
            .join(patients, "PatientId").where(F.col("DateOfBirth") <= F.col("Date"))
            .select("Sex", (F.datediff("Date", "DateOfBirth") / 365.25).alias("a")).collect())
    groups: dict = {}
    for r in ages:
        groups.setdefault(r.Sex, []).append(r.a)
    assert set(groups) == set(got)
    for sex, values in groups.items():
        values.sort()
        n = len(values)
        assert got[sex].Doses == n
        for q, v in ((0.5, got[sex].P50), (0.9, got[sex].P90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_effects_are_exact_counts(spark, medium):
    t = load_tables(spark, medium)
    rows = approx.approx_top_adverse_effects(t, 5).collect()
    eff = (current_appointments(t["appointments"]).select(approx.effect_text(F.col("AdverseEffectEvent")).alias("e"))
           .where("e IS NOT NULL AND e <> '' AND e <> 'none'").groupBy("e").count().collect())
    exact = {r.e: r["count"] for r in eff}
    assert len(rows) == 5 and all(exact[r.Effect] == r.ApproxCount for r in rows)
    assert min(r.ApproxCount for r in rows) >= sorted(exact.values(), reverse=True)[4]


def test_risk_model_quality(spark, large, scratch_dir):
    scored = risk.train_and_score(load_tables(spark, large), AS_OF, scratch_dir + "/model").cache()
    n = scored.count()
    mean_score, mean_label = scored.agg(F.avg("RiskScore"), F.avg("Label")).collect()[0]
    assert n >= 20000
    assert risk.roc_auc(scored) >= 0.58
    assert abs(mean_score - mean_label) <= 0.15 * mean_label
    assert scored.where((F.col("RiskScore") < 0) | (F.col("RiskScore") > 1)).count() == 0


def test_forecast_backtest(spark, large):
    t = load_tables(spark, large)
    fc = forecast.appointment_demand_forecast(t, dt.date(2024, 10, 1), 28)
    actual = (current_appointments(t["appointments"]).where(F.col("Date").between("2024-10-02", "2024-10-29"))
              .join(t["centers"].select("CenterId"), "CenterId", "left_semi").groupBy("CenterId", "Date").count())
    err, total = (fc.join(actual, ["CenterId", "Date"], "full_outer").fillna(0, ["Forecast", "count"])
                  .agg(F.sum(F.abs(F.col("Forecast") - F.col("count"))), F.sum("count")).collect()[0])
    assert err / total < 0.5


def test_text_categories(spark, medium):
    rows = text.adverse_text_categories(load_tables(spark, medium)).collect()
    cats = {r.Effect: r.Category for r in rows}
    assert cats.get("tiredness") == "fatigue" and cats.get("sore arm") == "local_reaction"
    assert cats.get("low-grade fever") == "fever" and cats.get("hautausschlag, leicht") == "rash"
    assert "none" not in cats
