"""Structured Streaming jobs over the appointment feed and patient versions.

Each job reads its table as a file stream with the declared schema, keeps its
progress in a checkpoint folder, and writes to a target that survives stops,
restarts and replayed micro-batches without loss or double counting:

* ``ingest_appointments`` appends each distinct ``Seq`` once (streaming
  de-duplication state plus the exactly-once file sink);
* ``appointment_current`` / ``patient_latest`` append each micro-batch's rows
  to a version log that is compacted into a new base every few batches, and
  read the highest version per key;
* ``adverse_events_daily`` turns every change of an appointment's current row
  into per-day deltas (written once per micro-batch, the previous rows looked
  up by the batch's ids in a version log) and sums them;
* ``arrivals_hourly`` counts distinct arrivals per hour window (update mode)
  and logs each micro-batch's changed hours;
* ``vial_reuse_alerts`` keeps every (batch, vial) claim seen so far in a
  version log and recomputes the alerts of the pairs each micro-batch names.

``run`` drives a query until the input available now is processed; called
again with the same checkpoint it resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from vaxflow.functions.columns import is_adverse
from vaxflow.functions.current import latest_per_key
from vaxflow.plans.snapshot import exists, is_file, write_once
from vaxflow.sources.parquet import table_path
from vaxflow.sources.schema import SCHEMAS
from vaxflow.streaming.tables import VersionLog


def feed_path(spark: SparkSession, base: str, table: str) -> str:
    """The stream source: a landing folder, or exactly one file as a one-file glob."""
    path = table_path(spark, base, table)
    return path[:-1] + "[t]" if is_file(spark, path) else path


def read_feed(spark: SparkSession, base: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_path(spark, base, table))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    De-duplication state grows with the number of distinct Seq values seen;
    the default provider holds it all in executor memory.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB)


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------- ingest

def ingest_appointments(spark: SparkSession, base: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every distinct ``Seq`` of the feed to ``target`` exactly once."""
    use_disk_backed_state(spark)
    feed = read_feed(spark, base, "appointments", max_files_per_trigger).dropDuplicates(["Seq"])
    run(feed.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.schema(SCHEMAS["appointments"]).parquet(target)


# ------------------------------------------------------------ latest per key

def _log_writer(table: VersionLog):
    def append(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)
    return append


def appointment_current(spark: SparkSession, base: str, target: str, checkpoint: str,
                        compact_every: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per AppointmentId the row with the highest Seq seen so far.

    Micro-batches append their rows; compaction every ``compact_every``
    batches folds them into a new base version (see ``VersionLog``).
    """
    table = VersionLog(spark, target, SCHEMAS["appointments"], ["AppointmentId"], "Seq", compact_every)
    feed = read_feed(spark, base, "appointments", max_files_per_trigger)
    run(feed.writeStream.foreachBatch(_log_writer(table)), checkpoint)
    return table.table()


def patient_latest(spark: SparkSession, base: str, target: str, checkpoint: str,
                   compact_every: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per PatientId the registration with the latest UpdatedAt seen so far."""
    table = VersionLog(spark, target, SCHEMAS["patients"], ["PatientId"], "UpdatedAt", compact_every)
    feed = read_feed(spark, base, "patients", max_files_per_trigger)
    run(feed.writeStream.foreachBatch(_log_writer(table)), checkpoint)
    return table.table()


# ------------------------------------------------------- daily adverse events

DELTA_SCHEMA = T.StructType([T.StructField("Date", T.DateType()), T.StructField("Doses", T.LongType()),
                             T.StructField("AdverseEvents", T.LongType())])


def _counted(prefix: str) -> F.Column:
    return F.col(f"{prefix}BatchId").isNotNull() & F.col(f"{prefix}Date").isNotNull()


def adverse_events_daily(spark: SparkSession, base: str, target: str, checkpoint: str,
                         compact_every: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Doses and adverse events per day over current appointment rows, kept up to date.

    Per micro-batch: the rows that become current are compared with the
    previous current rows of the same appointments (looked up in a version
    log by the batch's ids only); the old row is subtracted from its day and
    the new one added. The deltas are written under ``deltas/batch_id=<id>``
    before the batch is appended to the log, and a replayed batch whose deltas
    exist only repeats the (idempotent) append, so nothing counts twice.
    """
    root = target.rstrip("/")
    cols = ["AppointmentId", "Seq", "Date", "BatchId", "AdverseEffectEvent"]
    # The state keeps only what the counts need from each current row.
    state_schema = T.StructType([f for f in SCHEMAS["appointments"].fields if f.name in cols])
    state = VersionLog(spark, root + "/current", state_schema, ["AppointmentId"], "Seq", compact_every)

    def step(batch: DataFrame, batch_id: int) -> None:
        fresh = latest_per_key(batch.select(*state_schema.fieldNames()), "AppointmentId", "Seq")
        delta_dir = f"{root}/deltas/batch_id={batch_id}"
        if not exists(spark, delta_dir):
            new = fresh.select(*[F.col(c).alias("n_" + c) for c in cols])
            old = (state.current_of(fresh.select("AppointmentId").distinct(), batch_id)
                   .select(*[F.col(c).alias("o_" + c) for c in cols]))
            changed = (new.join(old, new["n_AppointmentId"] == old["o_AppointmentId"], "left")
                       .where(F.col("o_Seq").isNull() | (F.col("n_Seq") > F.col("o_Seq"))))
            minus = changed.where(F.col("o_Seq").isNotNull() & _counted("o_")).select(
                F.col("o_Date").alias("Date"), F.lit(-1).alias("d"),
                F.when(is_adverse(F.col("o_AdverseEffectEvent")), -1).otherwise(0).alias("a"))
            plus = changed.where(_counted("n_")).select(
                F.col("n_Date").alias("Date"), F.lit(1).alias("d"),
                F.when(is_adverse(F.col("n_AdverseEffectEvent")), 1).otherwise(0).alias("a"))
            write_once(minus.unionByName(plus).groupBy("Date")
                       .agg(F.sum("d").cast("long").alias("Doses"), F.sum("a").cast("long").alias("AdverseEvents")),
                       delta_dir)
        state.append(fresh, batch_id)

    run(read_feed(spark, base, "appointments", max_files_per_trigger).writeStream.foreachBatch(step), checkpoint)
    return daily_counts(spark, root)


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sum of all written deltas per day; days without a counted appointment drop out."""
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(root.rstrip("/") + "/deltas")
    return (deltas.groupBy("Date").agg(F.sum("Doses").alias("Doses"),
                                       F.sum("AdverseEvents").alias("AdverseEvents"))
            .where(F.col("Doses") > 0))


# ----------------------------------------------------------- hourly arrivals

HOURLY_SCHEMA = T.StructType([T.StructField("WindowStart", T.TimestampType()),
                              T.StructField("Arrived", T.LongType()), T.StructField("Late", T.LongType()),
                              T.StructField("_batch", T.LongType())])


def arrivals_hourly(spark: SparkSession, base: str, target: str, checkpoint: str,
                    compact_every: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct arrivals per UTC hour of RecordedAt, and how many are late reports.

    A row is late when it arrives more than 30 days after midnight UTC of its
    Date. The aggregation runs in update mode, so each micro-batch emits the
    full counts of the hours it changed; they are appended to a version log in
    which the latest batch's counts of an hour win.
    """
    use_disk_backed_state(spark)
    table = VersionLog(spark, target, HOURLY_SCHEMA, ["WindowStart"], "_batch", compact_every)
    # Midnight UTC of Date, whatever the session's time zone.
    midnight_utc = F.timestamp_seconds(F.unix_date(F.col("Date")).cast("long") * 86400)
    late = F.col("RecordedAt") > midnight_utc + F.expr("INTERVAL 30 DAYS")
    counts = (read_feed(spark, base, "appointments", max_files_per_trigger).dropDuplicates(["Seq"])
              .groupBy(F.window("RecordedAt", "1 hour").start.alias("WindowStart"))
              .agg(F.count(F.lit(1)).alias("Arrived"), F.count_if(F.coalesce(late, F.lit(False))).alias("Late")))

    def step(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    run(counts.writeStream.outputMode("update").foreachBatch(step), checkpoint)
    return table.table().drop("_batch")


# ------------------------------------------------------------ vial reuse

CLAIM_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("Seq", "AppointmentId", "BatchId", "VialId")])
ALERT_SCHEMA = T.StructType([T.StructField(c, T.LongType())
                             for c in ("Seq", "AppointmentId", "BatchId", "VialId", "FirstAppointmentId")])


def pair_alerts(claims: DataFrame) -> DataFrame:
    """Rows naming a pair that a lower-Seq row of another appointment named first.

    Per pair the two appointments with the earliest claims are found with
    aggregations (no pairwise comparison): a row alerts when the earliest
    claim of any *other* appointment precedes it.
    """
    pair = ["BatchId", "VialId"]
    per_appt = claims.groupBy(*pair, "AppointmentId").agg(F.min("Seq").alias("_s"))
    first = per_appt.groupBy(*pair).agg(F.min_by("AppointmentId", "_s").alias("FirstAppointmentId"),
                                        F.min("_s").alias("_s1"))
    second = (per_appt.join(first, pair).where(F.col("AppointmentId") != F.col("FirstAppointmentId"))
              .groupBy(*pair).agg(F.min("_s").alias("_s2")))
    stats = first.join(second, pair, "left")
    flagged = claims.join(stats, pair)
    other_first = F.when(F.col("AppointmentId") == F.col("FirstAppointmentId"), F.col("_s2")).otherwise(F.col("_s1"))
    return (flagged.where(F.coalesce(other_first < F.col("Seq"), F.lit(False)))
            .select("Seq", "AppointmentId", "BatchId", "VialId", "FirstAppointmentId"))


def vial_reuse_alerts(spark: SparkSession, base: str, target: str, checkpoint: str,
                      compact_every: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for rows naming a (batch, vial) pair already named for another appointment.

    Every claim (a row with both ids) is kept in a version log keyed by Seq.
    Each micro-batch looks up the stored claims of the pairs it names,
    recomputes those pairs' alerts with its own claims, and appends them to an
    alert log in which the latest batch's version of a row wins; so a late
    row with a lower Seq also corrects alerts raised earlier. Replaying a
    micro-batch rewrites the same folders.
    """
    root = target.rstrip("/")
    claims = VersionLog(spark, root + "/claims", CLAIM_SCHEMA, ["Seq"], "Seq", compact_every)
    versioned = T.StructType(list(ALERT_SCHEMA.fields) + [T.StructField("_batch", T.LongType())])
    alerts = VersionLog(spark, root + "/alerts", versioned, ["Seq"], "_batch", compact_every)
    pair = ["BatchId", "VialId"]

    def step(batch: DataFrame, batch_id: int) -> None:
        new = (batch.where(F.col("BatchId").isNotNull() & F.col("VialId").isNotNull())
               .select(*CLAIM_SCHEMA.fieldNames()).dropDuplicates(["Seq"]))
        known = claims.lookup(new, pair).unionByName(new).dropDuplicates(["Seq"])
        alerts.append(pair_alerts(known).withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)
        claims.append(new, batch_id)

    run(read_feed(spark, base, "appointments", max_files_per_trigger).writeStream.foreachBatch(step), checkpoint)
    return alerts.table().drop("_batch")


# Expected-result SQL (DuckDB): final results after the whole feed is read.
INGEST_APPOINTMENTS_SQL = "SELECT DISTINCT * FROM appointments"

APPOINTMENT_CURRENT_SQL = """
SELECT * FROM appointments QUALIFY row_number() OVER (PARTITION BY AppointmentId ORDER BY Seq DESC) = 1
"""

PATIENT_LATEST_SQL = """
SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY PatientId ORDER BY UpdatedAt DESC) = 1
"""

ADVERSE_EVENTS_DAILY_SQL = """
WITH {ctes}
SELECT Date, count(*) AS Doses,
       count(*) FILTER (WHERE AdverseEffectEvent IS NOT NULL AND lower(AdverseEffectEvent) <> 'none') AS AdverseEvents
FROM cur_appt WHERE BatchId IS NOT NULL AND Date IS NOT NULL GROUP BY Date
"""

ARRIVALS_HOURLY_SQL = """
SELECT date_trunc('hour', RecordedAt) AS WindowStart, count(*) AS Arrived,
       count(*) FILTER (WHERE RecordedAt > CAST(Date AS TIMESTAMPTZ) + INTERVAL 30 DAY) AS Late
FROM (SELECT DISTINCT * FROM appointments) GROUP BY 1
"""

VIAL_REUSE_ALERTS_SQL = """
WITH c AS (SELECT DISTINCT Seq, AppointmentId, BatchId, VialId FROM appointments
           WHERE BatchId IS NOT NULL AND VialId IS NOT NULL),
f AS (SELECT BatchId, VialId, arg_min(AppointmentId, Seq) AS FirstAppointmentId FROM c GROUP BY BatchId, VialId)
SELECT c.Seq, c.AppointmentId, c.BatchId, c.VialId, f.FirstAppointmentId
FROM c JOIN f USING (BatchId, VialId)
WHERE EXISTS (SELECT 1 FROM c c2 WHERE c2.BatchId = c.BatchId AND c2.VialId = c.VialId
              AND c2.Seq < c.Seq AND c2.AppointmentId <> c.AppointmentId)
"""
