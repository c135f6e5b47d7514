"""Change requests for stored appointments, applied one at a time in their order of arrival.

A request names an appointment and sets some of its columns. It is refused whole if a value breaks a
rule of its column or names a missing parent, or if the appointment's batch and vial would then be a
pair that another appointment holds at that moment. Refused requests change nothing, so what a later
request finds depends on all decisions before it.

Rules about single values are decided in one pass. The vial rule is a fixed point: every request is
decided again from the decisions of the others, until none changes. As decisions depend on earlier
requests only, the result is the one of applying them in turn. Only appointments that share a vial id
with others take part in these turns, as narrow rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxflow.functions.columns import TIME_PATTERN
from vaxflow.functions.prefix import range_bounds
from vaxflow.operators.merge import pair_blocked
from vaxflow.operators.validate import dangling_references
from vaxflow.plans.output import fresh_output_dir, write_and_read
from vaxflow.sources.parquet import Tables
from vaxflow.sources.schema import FOREIGN_KEYS, SCHEMAS

REFERENCES = [key.column for key in FOREIGN_KEYS if key.table == "appointments"]
SETTABLE = [c for c in SCHEMAS["appointments"].fieldNames() if c not in ("AppointmentId", "Seq", "RecordedAt")]
EVENT_LENGTH = 255


@dataclass
class Decisions:
    results: DataFrame  # one row per request: whether it was applied, and the stored row after it
    table: DataFrame    # the appointments after all requests
    refused: DataFrame  # refused requests whole, with the rule they break


def _sets(column: str) -> Column:
    return F.array_contains("sets", column)


def _own_rule(t: Tables, requests: DataFrame) -> DataFrame:
    """``requests`` with the first rule that one of the set values breaks, as ``rule``."""
    flagged = dangling_references(t, "appointments", requests)
    dangling = F.array_contains(F.array(*[F.col(f"_dangling_{c}") for c in REFERENCES]), True)
    valid_time = F.coalesce(F.col("Time").rlike(TIME_PATTERN), F.lit(False))
    rule = (F.when((_sets("Date") & F.col("Date").isNull()) | (_sets("Time") & F.col("Time").isNull()), "not_null")
            .when((_sets("Time") & ~valid_time) | (F.length("AdverseEffectEvent") > EVENT_LENGTH), "type")
            .when(dangling, "foreign_key"))
    return flagged.withColumn("rule", rule).select(*requests.columns, "rule")


def _latest(column: str, applied: Column, rows) -> Column:
    """The value of ``column`` that the last applied row setting it gave, over the window ``rows``."""
    return F.last(F.when(applied & _sets(column), F.struct(column)), ignorenulls=True).over(rows)[column]


def apply_requests(t: Tables, requests: DataFrame) -> Decisions:
    """Apply ``requests`` (``Seq, AppointmentId, sets`` and the values) to the current appointments of ``t``.

    ``sets`` lists the columns that a request sets, also to NULL; values of others are ignored. ``Seq``
    orders the requests, is never negative, and differs for each. Requests for appointments that are not
    stored are refused with rule 'missing_key'. Stored rows are taken as they are.
    """
    root = fresh_output_dir(t.spark, "change-requests")
    stored = t["appointments"]
    if isinstance(t.stored("appointments"), DataFrame):  # worked out once, not for each of the steps that read it
        stored = write_and_read(stored, f"{root}/stored")
    clean = requests.select("Seq", "AppointmentId", "sets", *[F.when(_sets(c), F.col(c)).alias(c) for c in SETTABLE])
    known = stored.select("AppointmentId").withColumn("_known", F.lit(True))
    judged = write_and_read(_own_rule(t, clean).join(known, "AppointmentId", "left").withColumn(
        "rule", F.when(F.col("_known").isNull(), "missing_key").otherwise(F.col("rule"))).drop("_known"), f"{root}/judged")
    # Stored rows come before all requests: their places are below zero.
    base = stored.select((-1 - F.col("Seq")).alias("Seq"), "AppointmentId", F.array(*map(F.lit, SETTABLE)).alias("sets"),
                         *SETTABLE, F.lit(None).cast("string").alias("rule"), "RecordedAt", F.lit(True).alias("_stored"))
    rows = base.unionByName(judged.withColumns({"RecordedAt": F.lit(None), "_stored": F.lit(False)}))
    refused = _vial_conflicts(rows.where("rule is null").select("Seq", "AppointmentId", "sets", "BatchId", "VialId"), root)
    applied = F.col("rule").isNull()
    whole = Window.partitionBy("AppointmentId")
    until = whole.orderBy("Seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = (rows.join(refused, "Seq", "left").withColumn("rule", F.coalesce("rule", "vial_rule"))
             .select("Seq", "AppointmentId", applied.alias("Applied"), *[_latest(c, applied, until).alias(c) for c in SETTABLE],
                     "RecordedAt", "_stored"))
    # A request keeps the appointment as it is right after it, a stored row as all requests leave it.
    last = F.max_by(F.struct(*SETTABLE), "Seq").over(whole)
    decided = write_and_read(after.withColumn("_last", last).withColumns(
        {c: F.when(F.col("_stored"), F.col("_last")[c]).otherwise(F.col(c)) for c in SETTABLE}).drop("_last"), f"{root}/decided")
    table = (decided.where("_stored and AppointmentId is not null").withColumn("Seq", -1 - F.col("Seq"))
             .select(stored.columns))
    rejects = (judged.join(refused, "Seq", "left").withColumn("rule", F.coalesce("rule", "vial_rule"))
               .where("rule is not null").select("Seq", "AppointmentId", "sets", *SETTABLE, "rule"))
    results = decided.where("Seq >= 0").select("Seq", "AppointmentId", "Applied", *SETTABLE)
    return Decisions(results, table, rejects)


def _vial_conflicts(rows: DataFrame, root: str) -> DataFrame:
    """``Seq, vial_rule`` of the requests whose pair another appointment holds at their turn."""
    # Shared vials and their appointments are few as a rule. They are stored, so Spark sends them to the rows, which stay in place.
    holders = rows.where("VialId is not null").groupBy("VialId").agg(
        F.min("AppointmentId").alias("_lowest"), F.max("AppointmentId").alias("_highest"))
    shared = write_and_read(holders.where("_lowest != _highest").select("VialId"), f"{root}/shared")
    involved = write_and_read(rows.join(shared, "VialId", "left_semi").select("AppointmentId").distinct(), f"{root}/involved")
    rows = write_and_read(rows.join(involved, "AppointmentId", "left_semi").withColumn("_ok", F.lit(True)), f"{root}/turn-0")
    bounds, turn, settled = range_bounds(rows, "Seq"), 0, False
    until = Window.partitionBy("AppointmentId").orderBy("Seq").rowsBetween(Window.unboundedPreceding, -1)
    while not settled:
        # The pair that each row leads to: what it sets, and otherwise what the applied rows before it left.
        pairs = rows.select("AppointmentId", "Seq", "_ok", *[
            F.when(_sets(c), F.col(c)).otherwise(_latest(c, F.col("_ok"), until)).alias(c) for c in ("BatchId", "VialId")])
        pairs = pairs.withColumn("_contested", F.col("BatchId").isNotNull() & F.col("VialId").isNotNull())
        turn += 1
        decided = write_and_read(rows.join(pair_blocked(pairs, bounds), "Seq", "left").withColumn(
            "_now", (F.col("Seq") < 0) | ~F.coalesce("_blocked", F.lit(False))).drop("_blocked"), f"{root}/turn-{turn}")
        settled = decided.where("_now != _ok").isEmpty()
        rows = decided.drop("_ok").withColumnRenamed("_now", "_ok")
    return write_and_read(rows.where(~F.col("_ok")).select("Seq", F.lit("vial_reuse").alias("vial_rule")), f"{root}/refused")
