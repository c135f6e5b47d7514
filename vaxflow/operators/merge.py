"""Merging versioned feeds into tables, applying only versions that pass the rules.

Applying versions one at a time in order, each inserting or replacing the
stored row of its key, leaves per key its last *applied* version. When whether
a version applies depends only on the version itself, that is simply the
latest valid version per key: one filter and one per-key reduction.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxflow.functions.columns import TIME_PATTERN, normalize_time
from vaxflow.functions.current import latest_per_key
from vaxflow.functions.prefix import range_bounds, running_sum_before
from vaxflow.operators.validate import dangling_references, row_rules
from vaxflow.plans.output import fresh_output_dir, store, write_and_read
from vaxflow.session import checkpoint_dir
from vaxflow.sources.parquet import Tables

PATIENT_MERGE_RULES = ("not_null", "type", "zip_code", "email", "sex", "name", "birth_date")


@dataclass
class Merge:
    merged: DataFrame
    quarantine: DataFrame


def upsert_patients(t: Tables, as_of) -> Merge:
    """Latest valid registration per patient; rejected versions whole, with the ``rules`` they break.

    Rules: a two-part name, a known sex, the schema's effective email
    pattern, a five-digit zip code, no birth date after ``as_of`` and no text
    over 100 characters (NULL optional columns pass).
    """
    rows = t["patients"].distinct()
    rules = row_rules("patients", as_of, False, PATIENT_MERGE_RULES)
    ok = ~reduce(lambda a, b: a | b, [r.fails for r in rules])
    merged = latest_per_key(rows.where(ok), "PatientId", "UpdatedAt")
    broken = F.array_distinct(F.array_compact(F.array(*[F.when(r.fails, F.lit(r.rule)) for r in rules])))
    quarantine = rows.where(~ok).withColumn("rules", broken)
    return Merge(merged, quarantine)


APPOINTMENT_COLUMNS = ["AppointmentId", "PatientId", "Time", "Date", "ProviderId", "CenterId", "VialId",
                       "BatchId", "AdverseEffectEvent", "Seq"]
FK_COLUMNS = ["PatientId", "ProviderId", "CenterId", "VialId", "BatchId"]


def static_rule(t: Tables, rows: DataFrame) -> DataFrame:
    """``rows`` with ``_rule``: the first rule a row breaks on its own, NULL if none.

    Date present, a valid time of day, an event of at most 255 characters,
    and every non-NULL reference naming an existing row.
    """
    time_ok = F.coalesce(F.col("Time").rlike(TIME_PATTERN), F.lit(False))
    flagged = dangling_references(t, "appointments", rows, scratch=fresh_output_dir(t.spark, "missing-references"))
    dangling = F.lit(False)
    for c in FK_COLUMNS:
        dangling = dangling | F.col(f"_dangling_{c}")
    rule = (F.when(F.col("Date").isNull(), F.lit("not_null"))
            .when(~time_ok | F.coalesce(F.char_length("AdverseEffectEvent") > 255, F.lit(False)), F.lit("type"))
            .when(dangling, F.lit("foreign_key")))
    return flagged.withColumn("_rule", rule).drop(*[f"_dangling_{c}" for c in FK_COLUMNS])


def pair_blocked(rows: DataFrame, bounds: list) -> DataFrame:
    """One Jacobi step: which contested-pair rows find their pair held by another appointment.

    ``rows`` holds every statically valid row of the involved appointments
    with ``_ok`` (applied under the current guess) and ``_contested``. An
    applied row holds its pair from its Seq until the appointment's next
    applied row. Per pair, +1/-1 events at those Seqs are summed in Seq order
    (a running sum split into Seq ranges, so a pair named by a huge number of
    rows is spread over many tasks), giving the number of holders just before
    each row; the row's own appointment is subtracted when it is the holder.
    """
    pair = ["BatchId", "VialId"]
    by_appt = Window.partitionBy("AppointmentId").orderBy("Seq")
    applied = rows.where("_ok").withColumn("_next", F.lead("Seq").over(by_appt))
    holds = applied.where("_contested")
    starts = holds.select(*pair, "Seq", F.lit(1).alias("_kind"), F.lit(1).alias("_d"))
    ends = holds.where(F.col("_next").isNotNull()).select(
        *pair, F.col("_next").alias("Seq"), F.lit(1).alias("_kind"), F.lit(-1).alias("_d"))
    before = Window.partitionBy("AppointmentId").orderBy("Seq").rowsBetween(Window.unboundedPreceding, -1)
    queries = (rows.withColumn("_last", F.last(F.when(F.col("_ok"), F.struct(*pair)), ignorenulls=True).over(before))
               .where("_contested")
               .select(*pair, "Seq", F.lit(0).alias("_kind"), F.lit(0).alias("_d"),
                       ((F.col("_last.BatchId") == F.col("BatchId")) & (F.col("_last.VialId") == F.col("VialId")))
                       .alias("_self")))
    events = starts.withColumn("_self", F.lit(None).cast("boolean")).unionByName(
        ends.withColumn("_self", F.lit(None).cast("boolean"))).unionByName(queries)
    counted = running_sum_before(events, pair, ["Seq", "_kind"], "_d", "_holders", bounds=bounds)
    return (counted.where(F.col("_kind") == 0)
            .select("Seq", (F.col("_holders") - F.when(F.coalesce(F.col("_self"), F.lit(False)), 1).otherwise(0) > 0)
                    .alias("_blocked")))


def upsert_appointments(t: Tables) -> Merge:
    """Apply the distinct feed rows in Seq order, keeping only versions that pass.

    Whether a row passes on its own is a projection. Whether its (batch, vial)
    pair is free depends on which earlier rows were applied, which in turn
    depends on their pairs; that dependency only points to lower Seqs, so the
    sequential result is the unique fixed point of re-deciding every row from
    the decisions of the others, reached after as many rounds as the longest
    chain of conflicts. Only appointments touching a pair named by two or more
    appointments take part in the rounds; each round is checkpointed. What a row
    breaks on its own is decided once and written. The quarantine holds the
    refused rows whole, with their ``rule``.
    """
    spark = t.spark
    rows = write_and_read(static_rule(t, t["appointments"].distinct()), fresh_output_dir(spark, "appointment-rules"))
    valid = rows.where(F.col("_rule").isNull()).drop("_rule")
    pair_ok = F.col("BatchId").isNotNull() & F.col("VialId").isNotNull()
    contested = (valid.where(pair_ok).select("BatchId", "VialId", "AppointmentId").distinct()
                 .groupBy("BatchId", "VialId").agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1).select("BatchId", "VialId", F.lit(True).alias("_contested")))
    involved_ids = (valid.where(pair_ok).join(contested, ["BatchId", "VialId"], "left_semi")
                    .select("AppointmentId").distinct())
    checkpoint_dir(spark)
    involved = (valid.join(involved_ids, "AppointmentId", "left_semi").join(contested, ["BatchId", "VialId"], "left")
                .withColumn("_contested", F.coalesce(F.col("_contested"), F.lit(False)))
                .select("AppointmentId", "Seq", "BatchId", "VialId", "_contested")
                .withColumn("_ok", F.lit(True)).checkpoint())
    bounds = range_bounds(involved, "Seq")
    settled = False
    while not settled:
        blocked = pair_blocked(involved, bounds)
        nxt = (involved.join(blocked, "Seq", "left")
               .withColumn("_new", ~F.coalesce(F.col("_blocked"), F.lit(False)))
               .drop("_blocked"))
        nxt = nxt.checkpoint()
        settled = nxt.where(F.col("_new") != F.col("_ok")).isEmpty()
        involved = nxt.drop("_ok").withColumnRenamed("_new", "_ok")
    # Stored, as Spark then knows that refused rows are few and needn't exchange the whole feed to mark them.
    refused = store(involved.where(~F.col("_ok")).select("Seq", F.lit("vial_reuse").alias("_vial")),
                    fresh_output_dir(spark, "refused-appointments"))
    decided = (rows.join(refused, "Seq", "left")
               .withColumn("_rule", F.coalesce(F.col("_rule"), F.col("_vial"))).drop("_vial"))
    applied = decided.where(F.col("_rule").isNull())
    merged = (latest_per_key(applied, "AppointmentId", "Seq")
              .withColumn("Time", normalize_time(F.col("Time")))
              .select(*APPOINTMENT_COLUMNS))
    quarantine = decided.where(F.col("_rule").isNotNull()).withColumnRenamed("_rule", "rule")
    return Merge(merged, quarantine)


UPSERT_PATIENTS_SQL = """
WITH ok AS (
  SELECT DISTINCT * FROM patients
  WHERE PatientId IS NOT NULL AND Name IS NOT NULL AND regexp_matches(Name, '^[^ ]+ [^ ]+\\z')
    AND (Sex IS NULL OR lower(Sex) IN ('male', 'female', 'other', 'prefer not to say'))
    AND (Email IS NULL OR regexp_matches(Email, '(?s)^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+.[a-zA-Z0-9.-]+\\z'))
    AND (ZipCode IS NULL OR regexp_matches(ZipCode, '^[0-9]{{5}}(-[0-9]{{4}})?\\z'))
    AND (DateOfBirth IS NULL OR DateOfBirth <= {as_of})
    AND coalesce(length(Sex), 0) <= 100 AND coalesce(length(Ethnicity), 0) <= 100
    AND coalesce(length(Name), 0) <= 100 AND coalesce(length(Email), 0) <= 100
    AND coalesce(length(City), 0) <= 100 AND coalesce(length(Street), 0) <= 100
    AND coalesce(length(ZipCode), 0) <= 100)
SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY PatientId ORDER BY UpdatedAt DESC) = 1
"""
