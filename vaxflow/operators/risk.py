"""Adverse event risk model: logistic regression on formulation, season, age, sex and center.

Examples are current appointments before ``as_of`` with a recorded event
field, a known batch and a known patient. The label is 1 when the event text,
trimmed and lower-cased, is neither 'none' nor empty. Only the batch's
formulation and season year, the age at the dose (years and band), the sex
and the center are features; the event text never is. The model trains on
doses before ``train_before`` with Spark ML (distributed gradient descent over
sparse one-hot vectors) and scores every later example; the fitted pipeline
and its feature list are saved together.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxflow.functions.columns import age_band, completed_years, date_lit
from vaxflow.functions.current import current_rows
from vaxflow.plans.snapshot import _write_text
from vaxflow.session import checkpoint_dir
from vaxflow.sources.parquet import Tables

TRAIN_BEFORE = dt.date(2025, 9, 1)
CATEGORICAL = ["Formulation", "SeasonYear", "AgeBand", "Sex", "Center"]
NUMERIC = ["AgeYears"]
FEATURES = CATEGORICAL + NUMERIC


def _category(c: F.Column) -> F.Column:
    """Category text for one-hot encoding: NULL and empty become '?'."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("?"))


def examples(t: Tables, as_of) -> DataFrame:
    """AppointmentId, Date, Label and the feature columns."""
    appts = (current_rows(t, "appointments")
             .where((F.col("Date") < date_lit(as_of)) & F.col("AdverseEffectEvent").isNotNull())
             .select("AppointmentId", "PatientId", "BatchId", "CenterId", "Date", "AdverseEffectEvent"))
    batches = t["batches"].select("BatchId", "Formulation", "Year")
    patients = current_rows(t, "patients").select("PatientId", "DateOfBirth", "Sex")
    ev = F.lower(F.regexp_replace(F.col("AdverseEffectEvent"), r"^\s+|\s+$", ""))
    age = completed_years(F.col("DateOfBirth"), F.col("Date"))
    return (appts.join(batches, "BatchId", "inner").join(patients, "PatientId", "inner")
            .select("AppointmentId", "Date",
                    F.when(ev.isin("none", ""), 0).otherwise(1).cast("int").alias("Label"),
                    _category(F.upper("Formulation")).alias("Formulation"),
                    _category(F.col("Year").cast("string")).alias("SeasonYear"),
                    F.when(F.col("DateOfBirth").isNull() | (F.col("DateOfBirth") > F.col("Date")), F.lit("?"))
                    .otherwise(age_band(age)).alias("AgeBand"),
                    _category(F.lower("Sex")).alias("Sex"),
                    _category(F.col("CenterId").cast("string")).alias("Center"),
                    F.coalesce(F.when(F.col("DateOfBirth") <= F.col("Date"), age), F.lit(-1)).cast("double")
                    .alias("AgeYears")))


def pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="Label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def train_and_score(t: Tables, as_of, model_dir: str | None = None,
                    train_before=TRAIN_BEFORE) -> DataFrame:
    """AppointmentId, RiskScore (probability of an adverse event) and Label of the scored doses."""
    ex = examples(t, as_of)
    cutoff = date_lit(train_before)
    # Fitting makes several passes (indexing, then one per solver iteration);
    # the training set is checkpointed once instead of re-deriving it each time.
    checkpoint_dir(t.spark)
    train = ex.where(F.col("Date") < cutoff).checkpoint()
    model = pipeline().fit(train)
    if model_dir:
        save_model(t, model, model_dir)
    scored = model.transform(ex.where(F.col("Date") >= cutoff))
    return scored.select("AppointmentId", vector_to_array("probability")[1].alias("RiskScore"), "Label")


def save_model(t: Tables, model: PipelineModel, model_dir: str) -> None:
    model_dir = model_dir.rstrip("/")
    model.write().save(model_dir + "/pipeline")
    _write_text(t.spark, model_dir + "/features.json",
                json.dumps({"categorical": CATEGORICAL, "numeric": NUMERIC, "label": "Label"}) + "\n")


def roc_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of RiskScore against Label (Spark ML's evaluator)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol="RiskScore", labelCol="Label", metricName="areaUnderROC")
    return float(ev.evaluate(scored.withColumn("Label", F.col("Label").cast("double"))))
