"""Rebuild the clean twelve-table dataset from the raw tables.

Tables are decided parents first. For each table:

1. the rows are reduced to current rows (patients, appointments) or distinct
   rows (the rest);
2. a row is rejected by the first row rule it breaks, else when a reference
   names no *accepted* parent row;
3. among the remaining rows, rows sharing a primary key (case-folded text,
   or the 255-character prefix key of free texts) keep exactly one row: the
   smallest by all columns, so a rerun keeps the same one;
4. appointments that reuse a (batch, vial) pair an earlier accepted
   appointment holds are rejected.

Every decided table is written under the snapshot's staging folder and read
back before its children are decided (tables of one dependency level are
decided as concurrent Spark jobs), which cuts the lineage between tables:
a lost executor recomputes one table from files, not the whole chain. The
snapshot is published only when all tables and the quarantine are written.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.functions.current import current_rows
from vaxflow.operators import views
from vaxflow.operators.validate import dangling_references, row_rules, vial_reuse_rows
from vaxflow.plans.output import store
from vaxflow.plans.snapshot import new_snapshot_name, remove_own_folder
from vaxflow.sources.parquet import Tables
from vaxflow.sources.schema import FOREIGN_KEYS, SCHEMAS, SPECS, TABLE_ORDER

QUARANTINE_SCHEMA = "table_name string, rule string, row string"


@dataclass
class Rebuild:
    """Where a rebuild wrote its tables, and the accepted tables read back."""

    snapshot: str
    staging: str
    accepted: dict[str, DataFrame]
    counts: DataFrame


def source_rows(t: Tables, table: str) -> DataFrame:
    """Current rows of versioned tables (already one per key), distinct rows of the others."""
    if table == "patients":
        return current_rows(t, "patients")
    if table == "appointments":
        return current_rows(t, "appointments")
    return t[table].distinct()


def _key_exprs(table: str) -> list[Column]:
    spec = SPECS[table]
    if spec.prefix_key:
        return [F.col(spec.key[0]), F.lower(F.substring(F.col(spec.prefix_key), 1, 255))]
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS[table].fields}
    return [F.lower(F.col(c)) if types[c] == "string" else F.col(c) for c in spec.key]


def decide_table(t: Tables, table: str, accepted_parents: dict[str, DataFrame], as_of,
                 strict_email: bool, scratch: str) -> DataFrame:
    """Rows of ``table`` with ``_rule``: NULL when accepted, else the rule that rejects it.

    What a row breaks on its own or by a reference is decided once and stored under ``scratch``, a
    new folder. Keys and vials are then compared over the stored rows, and the few rows they concern
    are stored too, so Spark marks them without exchanging whole rows again.
    """
    rows = source_rows(t, table)
    cols = rows.columns
    rules = row_rules(table, as_of, strict_email)
    first_broken = F.coalesce(*[F.when(r.fails, F.lit(r.rule)) for r in rules]) if rules else F.lit(None)
    df = rows.withColumn("_rule", first_broken.cast("string"))
    fk_cols = [fk.column for fk in FOREIGN_KEYS if fk.table == table]
    if fk_cols:
        df = dangling_references(t, table, df, accepted_parents, f"{scratch}/missing")
        dangling = reduce(lambda a, b: a | b, [F.col(f"_dangling_{c}") for c in fk_cols])
        df = (df.withColumn("_rule", F.when(F.col("_rule").isNull() & dangling, F.lit("foreign_key"))
                            .otherwise(F.col("_rule")))
              .drop(*[f"_dangling_{c}" for c in fk_cols]))
    df = store(df, f"{scratch}/rows")
    if SPECS[table].version_col is None:
        # One row per key among the rows still accepted: the smallest row, as
        # a struct of all columns, wins. The winner is a partial aggregation,
        # so even a key held by a huge number of rows is reduced map-side;
        # only keys held more than once are joined back. Versioned tables are
        # already reduced to one row per key and skip this step.
        key_rule = "prefix_key" if SPECS[table].prefix_key else "primary_key"
        keys = [e.alias(f"_k{i}") for i, e in enumerate(_key_exprs(table))]
        knames = [f"_k{i}" for i in range(len(keys))]
        row = F.struct(*[F.col(c) for c in cols])
        df = df.select("*", *keys)
        winners = store(df.where(F.col("_rule").isNull()).groupBy(*knames)
                        .agg(F.count(F.lit(1)).alias("_n"), F.min(row).alias("_win"))
                        .where(F.col("_n") > 1).drop("_n"), f"{scratch}/winners")
        df = (df.join(winners, knames, "left")
              .withColumn("_rule", F.when(F.col("_rule").isNull() & F.col("_win").isNotNull()
                                          & ~row.eqNullSafe(F.col("_win")), F.lit(key_rule))
                          .otherwise(F.col("_rule")))
              .drop("_win", *knames))
    if table == "appointments":
        reused = store(vial_reuse_rows(df.where(F.col("_rule").isNull())).select("Seq"),
                       f"{scratch}/reused").withColumn("_reused", F.lit(True))
        df = (df.join(reused, "Seq", "left")
              .withColumn("_rule", F.when(F.col("_rule").isNull() & F.col("_reused").isNotNull(),
                                          F.lit("vial_reuse")).otherwise(F.col("_rule")))
              .drop("_reused"))
    return df.select(*cols, "_rule")


def rebuild(t: Tables, root: str, as_of, strict_email: bool = False, name: str | None = None) -> Rebuild:
    """Decide every table, write accepted tables and the quarantine under ``root``.

    The snapshot stays in its staging folder; ``publish`` makes it current.
    """
    spark = t.spark
    name = name or new_snapshot_name()
    root = root.rstrip("/")
    staging = f"{root}/_staging-{name}"
    accepted: dict[str, DataFrame] = {}

    def decide_and_write(table: str) -> None:
        # The accepted table and the quarantine are split from stored rows, so no
        # decision is made twice and no cached plan pins the shuffle's partition count.
        decided_dir = f"{staging}/_decided/{table}"
        decided = decide_table(t, table, accepted, as_of, strict_email, decided_dir)
        accepted_rows = decided.where(F.col("_rule").isNull()).drop("_rule")
        if table == "appointments":
            # Batch recalls read the snapshot by BatchId: sorted files let
            # Parquet row-group statistics skip most of it.
            accepted_rows = accepted_rows.sortWithinPartitions("BatchId", "AppointmentId")
        accepted_rows.write.parquet(f"{staging}/{table}")
        cols = SCHEMAS[table].fieldNames()
        (decided.where(F.col("_rule").isNotNull())
         .select(F.lit(table).alias("table_name"), F.col("_rule").alias("rule"),
                 F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row"))
         .write.parquet(f"{staging}/quarantine/table_name={table}"))
        remove_own_folder(spark, decided_dir)

    # Tables whose parents are all decided are independent of each other:
    # their Spark jobs are submitted together and share the cluster.
    for level in dependency_levels():
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            list(pool.map(decide_and_write, level))
        for table in level:
            accepted[table] = spark.read.schema(SCHEMAS[table]).parquet(f"{staging}/{table}")
    remove_own_folder(spark, f"{staging}/_decided")
    write_high_water(t, staging)
    counts = table_counts(spark, staging)
    return Rebuild(f"{root}/{name}", staging, accepted, counts)


AUTO_ID_COLUMNS = {"batches": "BatchId", "vaccines": "VialId", "patients": "PatientId", "centers": "CenterId",
                   "providers": "ProviderId", "appointments": "AppointmentId"}


def write_high_water(t: Tables, snapshot: str) -> None:
    """Store the highest id of every generated key seen in the input, rejected rows included.

    New rows are numbered after it, so an id that was deleted or rejected is
    never handed out again. One aggregate row per table reaches the driver.
    """
    from vaxflow.plans.snapshot import _write_text

    marks = {tb: t[tb].agg(F.max(col)).first()[0] for tb, col in AUTO_ID_COLUMNS.items()}
    _write_text(t.spark, f"{snapshot}/_high_water.json", json.dumps(marks) + "\n")


def read_high_water(spark: SparkSession, snapshot: str) -> dict:
    from vaxflow.plans.snapshot import read_text

    return json.loads(read_text(spark, f"{snapshot.rstrip('/')}/_high_water.json"))


def dependency_levels() -> list[list[str]]:
    """Tables grouped so that every table's parents sit in earlier groups."""
    parents = {tb: {fk.parent for fk in FOREIGN_KEYS if fk.table == tb and fk.parent != tb} for tb in TABLE_ORDER}
    levels, done = [], set()
    while len(done) < len(TABLE_ORDER):
        level = [tb for tb in TABLE_ORDER if tb not in done and parents[tb] <= done]
        levels.append(level)
        done |= set(level)
    return levels


def read_quarantine(spark: SparkSession, snapshot: str) -> DataFrame:
    return spark.read.schema("rule string, row string, table_name string").parquet(f"{snapshot}/quarantine")


def table_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Accepted and rejected rows per table, read from a written snapshot."""
    acc = reduce(lambda a, b: a.unionByName(b), [
        spark.read.schema(SCHEMAS[tb]).parquet(f"{snapshot}/{tb}")
        .agg(F.count(F.lit(1)).alias("accepted")).select(F.lit(tb).alias("table_name"), "accepted")
        for tb in TABLE_ORDER])
    rej = read_quarantine(spark, snapshot).groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected"))
    return (acc.join(rej, "table_name", "left")
            .select("table_name", "accepted", F.coalesce("rejected", F.lit(0)).alias("rejected")))


def publish(spark: SparkSession, rb: Rebuild) -> Rebuild:
    """Rename the staging folder to the snapshot's name and point ``_CURRENT`` at it."""
    from vaxflow.plans.snapshot import _fs, _write_text

    fs, src = _fs(spark, rb.staging)
    _, dst = _fs(spark, rb.snapshot)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {rb.snapshot}")
    root, name = rb.snapshot.rsplit("/", 1)
    _write_text(spark, f"{root}/_CURRENT", name)
    accepted = {tb: spark.read.schema(SCHEMAS[tb]).parquet(f"{rb.snapshot}/{tb}") for tb in TABLE_ORDER}
    return Rebuild(rb.snapshot, rb.snapshot, accepted, table_counts(spark, rb.snapshot))


def register_views(spark: SparkSession, accepted: dict[str, DataFrame]) -> Tables:
    """Register the three views of the schema over ``accepted`` as temporary views.

    Only the views get session names; the tables stay plain DataFrames, so a
    session's own views named like the tables are left alone.
    """
    st = Tables(spark, None, accepted, current=frozenset({"appointments", "patients"}))
    views.patient_contact_info(st).createOrReplaceTempView("patient_contact_info")
    views.batch_appointments(st).createOrReplaceTempView("batch_appointments")
    views.remaining_vials(st).createOrReplaceTempView("remaining_vials")
    return st


def refresh_dataset(t: Tables, root: str, as_of, strict_email: bool = False) -> DataFrame:
    """Rebuild, publish and register; returns table_name, accepted, rejected."""
    rb = publish(t.spark, rebuild(t, root, as_of, strict_email))
    register_views(t.spark, rb.accepted)
    return rb.counts


# Expected-result SQL (DuckDB) for refresh_dataset: which of two rows sharing a
# key is kept is open, but how many rows each table accepts is not.
REFRESH_COUNTS_SQL = """
WITH {ctes},
f0 AS (SELECT DISTINCT * FROM formulations),
f_ok AS (SELECT * FROM f0 WHERE Formulation IS NOT NULL AND KnownAllergen IS NOT NULL
         AND length(Formulation) <= 10 AND length(KnownAllergen) <= 255 AND KnownAllergen <> ''),
c0 AS (SELECT DISTINCT * FROM centers),
c_ok AS (SELECT * FROM c0 WHERE CenterId IS NOT NULL
         AND coalesce(length(CenterName), 0) <= 100 AND coalesce(length(City), 0) <= 100
         AND coalesce(length(Street), 0) <= 100 AND coalesce(length(ZipCode), 0) <= 100
         AND (ZipCode IS NULL OR regexp_matches(ZipCode, '^[0-9]{{5}}(-[0-9]{{4}})?\\z'))),
cp0 AS (SELECT DISTINCT * FROM center_phones),
cp_ok AS (SELECT * FROM cp0 WHERE CenterId IS NOT NULL AND PhoneNumber IS NOT NULL
          AND length(PhoneNumber) <= 100 AND regexp_matches(PhoneNumber, '^[+]?[0-9]{{10,15}}\\z')
          AND CenterId IN (SELECT CenterId FROM c_ok)),
p0 AS (SELECT DISTINCT * FROM providers),
p_ok AS (SELECT * FROM p0 WHERE ProviderId IS NOT NULL AND Name IS NOT NULL
         AND coalesce(length(JobTitle), 0) <= 100 AND length(Name) <= 100
         AND regexp_matches(Name, '^[^ ]+ [^ ]+\\z')),
s0 AS (SELECT DISTINCT * FROM provider_schedules),
s_ok AS (SELECT * FROM s0 WHERE ProviderId IS NOT NULL AND Schedule IS NOT NULL AND strlen(Schedule) <= 65535
         AND ProviderId IN (SELECT ProviderId FROM p_ok)),
w0 AS (SELECT DISTINCT * FROM works_at),
w_ok AS (SELECT * FROM w0 WHERE CenterId IS NOT NULL AND ProviderId IS NOT NULL
         AND CenterId IN (SELECT CenterId FROM c_ok) AND ProviderId IN (SELECT ProviderId FROM p_ok)),
b0 AS (SELECT DISTINCT * FROM batches),
b_ok AS (SELECT * FROM b0 WHERE BatchId IS NOT NULL AND coalesce(length(Formulation), 0) <= 10
         AND (Year IS NULL OR Year BETWEEN 1901 AND 2155)
         AND (Formulation IS NULL OR lower(Formulation) IN (SELECT lower(Formulation) FROM f_ok))),
v0 AS (SELECT DISTINCT * FROM vaccines),
v_ok AS (SELECT * FROM v0 WHERE VialId IS NOT NULL AND BatchId IS NOT NULL
         AND BatchId IN (SELECT BatchId FROM b_ok)),
pa0 AS (SELECT * FROM cur_pat),
pa_ok AS (SELECT * FROM pa0 WHERE PatientId IS NOT NULL AND Name IS NOT NULL
          AND coalesce(length(Sex), 0) <= 100 AND coalesce(length(Ethnicity), 0) <= 100
          AND length(Name) <= 100 AND coalesce(length(Email), 0) <= 100 AND coalesce(length(City), 0) <= 100
          AND coalesce(length(Street), 0) <= 100 AND coalesce(length(ZipCode), 0) <= 100
          AND (ZipCode IS NULL OR regexp_matches(ZipCode, '^[0-9]{{5}}(-[0-9]{{4}})?\\z'))
          AND (Email IS NULL OR regexp_matches(Email, '(?s)^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+.[a-zA-Z0-9.-]+\\z'))
          AND (Sex IS NULL OR lower(Sex) IN ('male', 'female', 'other', 'prefer not to say'))
          AND regexp_matches(Name, '^[^ ]+ [^ ]+\\z')
          AND (DateOfBirth IS NULL OR DateOfBirth <= {as_of})),
ph0 AS (SELECT DISTINCT * FROM patient_phones),
ph_ok AS (SELECT * FROM ph0 WHERE PatientId IS NOT NULL AND PhoneNumber IS NOT NULL
          AND length(PhoneNumber) <= 100 AND regexp_matches(PhoneNumber, '^[+]?[0-9]{{10,15}}\\z')
          AND PatientId IN (SELECT PatientId FROM pa_ok)),
e0 AS (SELECT DISTINCT * FROM ehr),
e_ok AS (SELECT * FROM e0 WHERE PatientId IS NOT NULL AND HealthRecord IS NOT NULL
         AND strlen(HealthRecord) <= 65535 AND PatientId IN (SELECT PatientId FROM pa_ok)),
a0 AS (SELECT * FROM cur_appt),
a_ok AS (SELECT * FROM a0 WHERE AppointmentId IS NOT NULL AND Time IS NOT NULL AND Date IS NOT NULL
         AND coalesce(length(AdverseEffectEvent), 0) <= 255
         AND regexp_matches(Time, '^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\\z')
         AND (PatientId IS NULL OR PatientId IN (SELECT PatientId FROM pa_ok))
         AND (ProviderId IS NULL OR ProviderId IN (SELECT ProviderId FROM p_ok))
         AND (CenterId IS NULL OR CenterId IN (SELECT CenterId FROM c_ok))
         AND (VialId IS NULL OR VialId IN (SELECT VialId FROM v_ok))
         AND (BatchId IS NULL OR BatchId IN (SELECT BatchId FROM b_ok))),
a_acc AS (SELECT * FROM a_ok WHERE BatchId IS NULL OR VialId IS NULL
          OR Seq = (SELECT min(Seq) FROM a_ok x WHERE x.BatchId = a_ok.BatchId AND x.VialId = a_ok.VialId)),
counts(table_name, total, accepted) AS (
  SELECT 'formulations', (SELECT count(*) FROM f0), (SELECT count(DISTINCT lower(Formulation)) FROM f_ok)
  UNION ALL SELECT 'centers', (SELECT count(*) FROM c0), (SELECT count(DISTINCT CenterId) FROM c_ok)
  UNION ALL SELECT 'center_phones', (SELECT count(*) FROM cp0),
    (SELECT count(*) FROM (SELECT DISTINCT CenterId, lower(PhoneNumber) FROM cp_ok))
  UNION ALL SELECT 'providers', (SELECT count(*) FROM p0), (SELECT count(DISTINCT ProviderId) FROM p_ok)
  UNION ALL SELECT 'provider_schedules', (SELECT count(*) FROM s0),
    (SELECT count(*) FROM (SELECT DISTINCT ProviderId, lower(substring(Schedule, 1, 255)) FROM s_ok))
  UNION ALL SELECT 'works_at', (SELECT count(*) FROM w0),
    (SELECT count(*) FROM (SELECT DISTINCT CenterId, ProviderId FROM w_ok))
  UNION ALL SELECT 'batches', (SELECT count(*) FROM b0), (SELECT count(DISTINCT BatchId) FROM b_ok)
  UNION ALL SELECT 'vaccines', (SELECT count(*) FROM v0),
    (SELECT count(*) FROM (SELECT DISTINCT VialId, BatchId FROM v_ok))
  UNION ALL SELECT 'patients', (SELECT count(*) FROM pa0), (SELECT count(*) FROM pa_ok)
  UNION ALL SELECT 'patient_phones', (SELECT count(*) FROM ph0),
    (SELECT count(*) FROM (SELECT DISTINCT PatientId, lower(PhoneNumber) FROM ph_ok))
  UNION ALL SELECT 'ehr', (SELECT count(*) FROM e0),
    (SELECT count(*) FROM (SELECT DISTINCT PatientId, lower(substring(HealthRecord, 1, 255)) FROM e_ok))
  UNION ALL SELECT 'appointments', (SELECT count(*) FROM a0), (SELECT count(*) FROM a_acc))
SELECT table_name, accepted, total - accepted AS rejected FROM counts
"""
