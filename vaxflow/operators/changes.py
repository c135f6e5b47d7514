"""Changes that follow the schema's referential actions, as new table versions.

Parquet files are immutable, so a change never edits rows in place: each
operator returns a ``ChangeSet`` holding the long-format list of changed rows
(``table_name, row_key, action, column_name`` or old/new values) and the new
versions of every affected table, which a job publishes as a snapshot.

Every key set to delete or rekey is computed from the old tables before any
table is rewritten, because a batch reaches appointments both directly and
through its vials, and those need not be the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxflow.functions.columns import date_lit, to_date
from vaxflow.functions.current import current_rows
from vaxflow.plans.output import fresh_output_dir, write_and_read
from vaxflow.sources.parquet import Tables
from vaxflow.sources.schema import SCHEMAS

CHANGE_SCHEMA = "table_name string, row_key string, action string, column_name string"
LONG_REKEY_SCHEMA = ("table_name string, row_key string, column_name string, old_value long, "
                     "new_value long")
TEXT_REKEY_SCHEMA = ("table_name string, row_key string, column_name string, old_value string, "
                     "new_value string")


@dataclass
class ChangeSet:
    changes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    refused: str | None = None  # why a change was refused; then nothing is written


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_text(*cols: str) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _works_at_key() -> Column:
    return F.concat_ws("|", F.col("CenterId").cast("string"), F.col("ProviderId").cast("string"),
                       F.coalesce(F.date_format("StartDate", "yyyy-MM-dd"), F.lit("")))


def _ids_frame(t: Tables, ids, col: str) -> DataFrame:
    """Ids as a one-column DataFrame; a DataFrame passes through."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).alias(col)).where(F.col(col).isNotNull()).distinct()
    values = sorted({int(i) for i in ids})
    return t.spark.createDataFrame([(v,) for v in values], f"{col} long")


def _flag(df: DataFrame, ids: DataFrame, col: str, flag: str) -> DataFrame:
    """``df`` with boolean ``flag``: whether ``col`` is one of ``ids``.

    Rows without a value join on a hash of their own, which spreads them over all tasks.
    """
    own = F.coalesce(df[col], F.xxhash64(*df.columns))
    marked = ids.select(F.col(ids.columns[0]).alias("_id")).distinct().withColumn(flag, F.lit(True))
    return (df.join(marked, own == marked["_id"], "left").drop("_id")
            .withColumn(flag, F.col(flag).isNotNull() & F.col(col).isNotNull()))


def _deleted(df: DataFrame, table: str, key: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), key.alias("row_key"),
                     F.lit("deleted").alias("action"), F.lit(None).cast("string").alias("column_name"))


def _cleared(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.lit("appointments").alias("table_name"), _key_text("AppointmentId").alias("row_key"),
                     F.lit("cleared").alias("action"), F.lit(column).alias("column_name"))


def _cascade_simple(t: Tables, ids, key: str, parent: str, parent_rows: DataFrame,
                    children: dict[str, Column], appointment_column: str) -> ChangeSet:
    """Delete parent rows by ``key`` with their child rows; clear the key on appointments."""
    idf = _ids_frame(t, ids, key)
    frames, tables = [], {}
    p = _flag(parent_rows, idf, key, "_hit")
    frames.append(_deleted(p.where("_hit"), parent, _key_text(key)))
    tables[parent] = p.where(~F.col("_hit")).drop("_hit")
    for child, row_key in children.items():
        c = _flag(t[child].distinct(), idf, key, "_hit")
        frames.append(_deleted(c.where("_hit"), child, row_key))
        tables[child] = c.where(~F.col("_hit")).drop("_hit")
    a = _flag(current_rows(t, "appointments"), idf, appointment_column, "_hit")
    frames.append(_cleared(a.where("_hit"), appointment_column))
    tables["appointments"] = (a.withColumn(appointment_column,
                                           F.when(F.col("_hit"), F.lit(None).cast("long"))
                                           .otherwise(F.col(appointment_column)))
                              .drop("_hit").select(*SCHEMAS["appointments"].fieldNames()))
    return ChangeSet(_union(frames), tables)


def delete_patients_cascade(t: Tables, patient_ids) -> ChangeSet:
    """Delete patients, their health records and phones; clear PatientId on appointments."""
    return _cascade_simple(t, patient_ids, "PatientId", "patients", current_rows(t, "patients"),
                           {"ehr": _key_text("PatientId", "HealthRecord"),
                            "patient_phones": _key_text("PatientId", "PhoneNumber")}, "PatientId")


def inactive_patients(t: Tables, cutoff) -> DataFrame:
    """Ids of patients last updated before ``cutoff`` (midnight UTC), without appointments since."""
    midnight = dt.datetime.combine(to_date(cutoff), dt.time(), dt.timezone.utc)
    active = current_rows(t, "appointments").where(F.col("Date") >= date_lit(cutoff)).select("PatientId")
    return (current_rows(t, "patients").where(F.col("UpdatedAt") < F.lit(midnight)).select("PatientId")
            .join(active, "PatientId", "left_anti"))


def delete_providers_cascade(t: Tables, provider_ids) -> ChangeSet:
    """Delete providers, their schedules and site assignments; clear ProviderId on appointments."""
    return _cascade_simple(t, provider_ids, "ProviderId", "providers", t["providers"].distinct(),
                           {"provider_schedules": _key_text("ProviderId", "Schedule"),
                            "works_at": _works_at_key()}, "ProviderId")


def delete_centers_cascade(t: Tables, center_ids) -> ChangeSet:
    """Close centers with their phones and staff assignments; clear CenterId on appointments."""
    return _cascade_simple(t, center_ids, "CenterId", "centers", t["centers"].distinct(),
                           {"center_phones": _key_text("CenterId", "PhoneNumber"),
                            "works_at": _works_at_key()}, "CenterId")


def _batch_cascade(t: Tables, batch_ids: DataFrame, frames: list[DataFrame],
                   tables: dict[str, DataFrame]) -> ChangeSet:
    """Delete batches and their vials; clear both on appointments.

    The change list and the new tables both need the marked vials and appointments, and both are
    costly to work out, so they are stored once.
    """
    scratch = fresh_output_dir(t.spark, "batch-cascade")
    b = _flag(t["batches"].distinct(), batch_ids, "BatchId", "_hit")
    frames.append(_deleted(b.where("_hit"), "batches", _key_text("BatchId")))
    tables["batches"] = b.where(~F.col("_hit")).drop("_hit")
    v = write_and_read(_flag(t["vaccines"].distinct(), batch_ids, "BatchId", "_hit"), f"{scratch}/vaccines")
    frames.append(_deleted(v.where("_hit"), "vaccines", _key_text("VialId", "BatchId")))
    tables["vaccines"] = v.where(~F.col("_hit")).drop("_hit")
    # Vials that only deleted vial rows had; computed from the old vaccines table.
    gone = write_and_read(v.where("_hit").select("VialId").distinct()
                          .join(v.where(~F.col("_hit")).select("VialId"), "VialId", "left_anti"), f"{scratch}/gone")
    a = _flag(current_rows(t, "appointments"), batch_ids, "BatchId", "_bhit")
    a = write_and_read(_flag(a, gone, "VialId", "_vhit"), f"{scratch}/appointments")
    frames.append(_cleared(a.where("_bhit"), "BatchId"))
    frames.append(_cleared(a.where("_vhit"), "VialId"))
    tables["appointments"] = (
        a.withColumn("BatchId", F.when(F.col("_bhit"), F.lit(None).cast("long")).otherwise(F.col("BatchId")))
        .withColumn("VialId", F.when(F.col("_vhit"), F.lit(None).cast("long")).otherwise(F.col("VialId")))
        .select(*SCHEMAS["appointments"].fieldNames()))
    return ChangeSet(_union(frames), tables)


def delete_batches_cascade(t: Tables, batch_ids) -> ChangeSet:
    """Destroy batches and their vials; appointments lose the batch and any vanished vial."""
    return _batch_cascade(t, _ids_frame(t, batch_ids, "BatchId"), [], {})


def delete_vials_cascade(t: Tables, vials) -> ChangeSet:
    """Destroy vials given as (VialId, BatchId) pairs; clear VialId on appointments.

    An appointment loses its vial only when no remaining vial row carries that
    VialId (vial ids repeat across batches, and the reference is by VialId).
    ``vials`` is a collection of pairs or a DataFrame of VialId, BatchId.
    """
    if isinstance(vials, DataFrame):
        keys = vials.select(F.col(vials.columns[0]).alias("_v"), F.col(vials.columns[1]).alias("_b")).distinct()
    else:
        keys = t.spark.createDataFrame(sorted({(int(v), int(b)) for v, b in vials}), "_v long, _b long")
    marked = keys.withColumn("_hit", F.lit(True))
    v = t["vaccines"].distinct()
    v = (v.join(marked, (v["VialId"] == marked["_v"]) & (v["BatchId"] == marked["_b"]), "left")
         .drop("_v", "_b").withColumn("_hit", F.coalesce(F.col("_hit"), F.lit(False))))
    frames = [_deleted(v.where("_hit"), "vaccines", _key_text("VialId", "BatchId"))]
    tables = {"vaccines": v.where(~F.col("_hit")).drop("_hit")}
    gone = (v.where("_hit").select("VialId").distinct()
            .join(v.where(~F.col("_hit")).select("VialId"), "VialId", "left_anti"))
    a = _flag(current_rows(t, "appointments"), gone, "VialId", "_vhit")
    frames.append(_cleared(a.where("_vhit"), "VialId"))
    tables["appointments"] = (
        a.withColumn("VialId", F.when(F.col("_vhit"), F.lit(None).cast("long")).otherwise(F.col("VialId")))
        .select(*SCHEMAS["appointments"].fieldNames()))
    return ChangeSet(_union(frames), tables)


def is_expired(year: Column, as_of) -> Column:
    """Whether a season year ended over a year before ``as_of``; years before 1901 are entry errors."""
    from vaxflow.functions.columns import to_date

    return F.coalesce(year.between(1901, to_date(as_of).year - 2), F.lit(False))


def expired_vials(t: Tables, as_of) -> DataFrame:
    """VialId, BatchId of vials whose batch's season year ended more than a year before ``as_of``."""
    old = t["batches"].where(is_expired(F.col("Year"), as_of)).select("BatchId")
    return t["vaccines"].select("VialId", "BatchId").join(old, "BatchId", "left_semi").select("VialId", "BatchId")


def delete_formulations_cascade(t: Tables, codes: Iterable[str]) -> ChangeSet:
    """Withdraw formulations (codes matched ignoring case) with their batches and vials."""
    lowered = sorted({c.lower() for c in codes})
    f = t["formulations"].distinct().withColumn("_hit", F.lower("Formulation").isin(lowered))
    frames = [_deleted(f.where("_hit"), "formulations", F.col("Formulation"))]
    tables = {"formulations": f.where(~F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")}
    batch_ids = t["batches"].where(F.lower("Formulation").isin(lowered)).select("BatchId")
    return _batch_cascade(t, batch_ids, frames, tables)


# ------------------------------------------------------------------- rekeys

def _mapping_frame(t: Tables, mapping, kind: str) -> DataFrame:
    if isinstance(mapping, DataFrame):
        return mapping.toDF("_old", "_new")
    return t.spark.createDataFrame(list(mapping.items()), f"_old {kind}, _new {kind}")


def _refused(t: Tables, schema: str, why: str) -> ChangeSet:
    return ChangeSet(t.spark.createDataFrame([], schema), {}, why)


def _rekey_ids(t: Tables, mapping, key: str, parent: str, parent_rows: DataFrame,
               children: dict[str, tuple[DataFrame, Column]]) -> ChangeSet:
    m = _mapping_frame(t, mapping, "long")
    repeated_new = m.groupBy("_new").count().where(F.col("count") > 1)
    remaining = (parent_rows.select(F.col(key).alias("_new")).distinct()
                 .join(m.select(F.col("_old").alias("_new")), "_new", "left_anti"))
    clash = m.select("_new").join(remaining, "_new", "left_semi")
    if repeated_new.limit(1).count() or clash.limit(1).count():
        return _refused(t, LONG_REKEY_SCHEMA, "a new id would repeat a key")
    return ChangeSet(*_follow({parent: (parent_rows, _key_text(key)), **children}, m, key))


def _follow(rows_by_table: dict[str, tuple[DataFrame, Column]], m: DataFrame, key: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The changed values of ``key`` and the new tables, given each table's rows and what to call them."""
    frames, tables = [], {}
    for table, (rows, row_key) in rows_by_table.items():
        joined = rows.join(m, rows[key] == m["_old"], "left")
        frames.append(joined.where(F.col("_old").isNotNull()).select(
            F.lit(table).alias("table_name"), row_key.alias("row_key"), F.lit(key).alias("column_name"),
            F.col("_old").alias("old_value"), F.col("_new").alias("new_value")))
        tables[table] = (joined.withColumn(key, F.coalesce(F.col("_new"), F.col(key)))
                         .select(*rows.columns))
    return _union(frames), tables


def rekey_batches(t: Tables, mapping: Mapping[int, int] | DataFrame) -> ChangeSet:
    """Change batch ids and carry them into vials and appointments."""
    return _rekey_ids(t, mapping, "BatchId", "batches", t["batches"].distinct(), {
        "vaccines": (t["vaccines"].distinct(), _key_text("VialId", "BatchId")),
        "appointments": (current_rows(t, "appointments"), _key_text("AppointmentId"))})


def rekey_patients(t: Tables, mapping: Mapping[int, int] | DataFrame) -> ChangeSet:
    """Change patient ids and carry them into records, phones and appointments."""
    return _rekey_ids(t, mapping, "PatientId", "patients", current_rows(t, "patients"), {
        "ehr": (t["ehr"].distinct(), _key_text("PatientId", "HealthRecord")),
        "patient_phones": (t["patient_phones"].distinct(), _key_text("PatientId", "PhoneNumber")),
        "appointments": (current_rows(t, "appointments"), _key_text("AppointmentId"))})


def rekey_centers(t: Tables, mapping: Mapping[int, int] | DataFrame) -> ChangeSet:
    """Change center ids and carry them into phones, staff assignments and appointments."""
    return _rekey_ids(t, mapping, "CenterId", "centers", t["centers"].distinct(), {
        "center_phones": (t["center_phones"].distinct(), _key_text("CenterId", "PhoneNumber")),
        "works_at": (t["works_at"].distinct(), _works_at_key()),
        "appointments": (current_rows(t, "appointments"), _key_text("AppointmentId"))})


def rekey_providers(t: Tables, mapping: Mapping[int, int] | DataFrame) -> ChangeSet:
    """Change provider ids and carry them into schedules, staff assignments and appointments."""
    return _rekey_ids(t, mapping, "ProviderId", "providers", t["providers"].distinct(), {
        "provider_schedules": (t["provider_schedules"].distinct(), _key_text("ProviderId", "Schedule")),
        "works_at": (t["works_at"].distinct(), _works_at_key()),
        "appointments": (current_rows(t, "appointments"), _key_text("AppointmentId"))})


def rekey_formulations(t: Tables, mapping: Mapping[str, str], max_length: int = 10) -> ChangeSet:
    """Rename formulation codes (matched ignoring case) in formulations and batches.

    Refused, writing nothing, when a new code is too long, or when two codes that
    differed before would be the same afterwards, both ignoring case. Rows that
    shared a code before keep sharing it, and are renamed together.
    """
    lowered: dict[str, str] = {}
    for old, new in mapping.items():
        if lowered.get(old.lower(), new) != new:
            return _refused(t, TEXT_REKEY_SCHEMA, "one code mapped to two new codes")
        lowered[old.lower()] = new
    if any(len(new) > max_length for new in lowered.values()):
        return _refused(t, TEXT_REKEY_SCHEMA, f"a new code is longer than {max_length} characters")
    m = t.spark.createDataFrame(list(lowered.items()), "_old string, _new string")
    renamed = t["formulations"].join(F.broadcast(m), F.lower("Formulation") == F.col("_old"), "left").select(
        F.lower("Formulation").alias("_before"), F.lower(F.coalesce("_new", "Formulation")).alias("_after"))
    if not renamed.groupBy("_after").agg(F.count_distinct("_before").alias("_n")).where("_n > 1").isEmpty():
        return _refused(t, TEXT_REKEY_SCHEMA, "two formulations would share a code")
    frames, tables = [], {}
    for table, row_key in (("formulations", F.col("Formulation")), ("batches", _key_text("BatchId"))):
        rows = t[table].distinct()
        joined = rows.join(F.broadcast(m), F.lower(rows["Formulation"]) == m["_old"], "left")
        changed = joined.where(F.col("_new").isNotNull() & (F.col("_new") != F.col("Formulation")))
        frames.append(changed.select(
            F.lit(table).alias("table_name"), row_key.alias("row_key"), F.lit("Formulation").alias("column_name"),
            F.col("Formulation").alias("old_value"), F.col("_new").alias("new_value")))
        tables[table] = (joined.withColumn("Formulation", F.coalesce(F.col("_new"), F.col("Formulation")))
                         .select(*rows.columns))
    return ChangeSet(_union(frames), tables)


def rekey_vials(t: Tables, mapping: Mapping[int, int] | DataFrame) -> ChangeSet:
    """Change vial ids wherever they stand: in stock, on appointments and in the log of moves.

    All changes happen at once, so vials may swap ids. Refused, writing nothing, when two vials of one
    batch would then have the same id.
    """
    m = _mapping_frame(t, mapping, "long").where("_old != _new")
    rows_by_table = {"vaccines": (t["vaccines"].distinct(), _key_text("VialId", "BatchId")),
                     "appointments": (current_rows(t, "appointments"), _key_text("AppointmentId")),
                     "vial_transfers": (t["vial_transfers"].distinct(), _key_text("TransferId"))}
    changes, tables = _follow(rows_by_table, m, "VialId")
    repeated = tables["vaccines"].join(m.select(F.col("_new").alias("VialId")), "VialId", "left_semi").groupBy("VialId", "BatchId").count()
    if not repeated.where("count > 1").isEmpty():
        return _refused(t, LONG_REKEY_SCHEMA, "two vials of a batch would share an id")
    return ChangeSet(changes, tables)


# ---------------------------------------------------------- inserts helpers

def apply_defaults(rows: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns an incoming batch omits, in the table's column order.

    Omitted columns with a declared default (the adverse event and the known
    allergen, both the text 'None') take it; other omitted columns are NULL.
    Columns that are present keep their values, NULL included. Columns named
    in ``keep`` (such as an arrival order) are carried along at the end.
    """
    from vaxflow.sources.schema import SPECS

    defaults = SPECS[table].defaults
    out = []
    for fld in SCHEMAS[table].fields:
        if fld.name in rows.columns:
            out.append(F.col(fld.name).cast(fld.dataType).alias(fld.name))
        elif fld.name in defaults:
            out.append(F.lit(defaults[fld.name]).cast(fld.dataType).alias(fld.name))
        else:
            out.append(F.lit(None).cast(fld.dataType).alias(fld.name))
    return rows.select(*out, *keep)


# Expected-result SQL (DuckDB) for the changes above; see vaxflow.functions.sql.render.
DELETE_PATIENTS_CASCADE_SQL = """
WITH {ctes}
SELECT 'patients' AS table_name, CAST(PatientId AS VARCHAR) AS row_key, 'deleted' AS action,
       CAST(NULL AS VARCHAR) AS column_name FROM cur_pat WHERE PatientId IN ({ids})
UNION ALL SELECT 'ehr', CAST(PatientId AS VARCHAR) || '|' || HealthRecord, 'deleted', NULL
  FROM (SELECT DISTINCT * FROM ehr) WHERE PatientId IN ({ids})
UNION ALL SELECT 'patient_phones', CAST(PatientId AS VARCHAR) || '|' || PhoneNumber, 'deleted', NULL
  FROM (SELECT DISTINCT * FROM patient_phones) WHERE PatientId IN ({ids})
UNION ALL SELECT 'appointments', CAST(AppointmentId AS VARCHAR), 'cleared', 'PatientId'
  FROM cur_appt WHERE PatientId IN ({ids})
"""

DELETE_PROVIDERS_CASCADE_SQL = """
WITH {ctes}
SELECT 'providers' AS table_name, CAST(ProviderId AS VARCHAR) AS row_key, 'deleted' AS action,
       CAST(NULL AS VARCHAR) AS column_name FROM (SELECT DISTINCT * FROM providers) WHERE ProviderId IN ({ids})
UNION ALL SELECT 'provider_schedules', CAST(ProviderId AS VARCHAR) || '|' || Schedule, 'deleted', NULL
  FROM (SELECT DISTINCT * FROM provider_schedules) WHERE ProviderId IN ({ids})
UNION ALL SELECT 'works_at', CAST(CenterId AS VARCHAR) || '|' || CAST(ProviderId AS VARCHAR) || '|'
    || coalesce(strftime(StartDate, '%Y-%m-%d'), ''), 'deleted', NULL
  FROM (SELECT DISTINCT * FROM works_at) WHERE ProviderId IN ({ids})
UNION ALL SELECT 'appointments', CAST(AppointmentId AS VARCHAR), 'cleared', 'ProviderId'
  FROM cur_appt WHERE ProviderId IN ({ids})
"""

DELETE_CENTERS_CASCADE_SQL = """
WITH {ctes}
SELECT 'centers' AS table_name, CAST(CenterId AS VARCHAR) AS row_key, 'deleted' AS action,
       CAST(NULL AS VARCHAR) AS column_name FROM (SELECT DISTINCT * FROM centers) WHERE CenterId IN ({ids})
UNION ALL SELECT 'center_phones', CAST(CenterId AS VARCHAR) || '|' || PhoneNumber, 'deleted', NULL
  FROM (SELECT DISTINCT * FROM center_phones) WHERE CenterId IN ({ids})
UNION ALL SELECT 'works_at', CAST(CenterId AS VARCHAR) || '|' || CAST(ProviderId AS VARCHAR) || '|'
    || coalesce(strftime(StartDate, '%Y-%m-%d'), ''), 'deleted', NULL
  FROM (SELECT DISTINCT * FROM works_at) WHERE CenterId IN ({ids})
UNION ALL SELECT 'appointments', CAST(AppointmentId AS VARCHAR), 'cleared', 'CenterId'
  FROM cur_appt WHERE CenterId IN ({ids})
"""

_BATCH_CASCADE_SQL = """
v AS (SELECT DISTINCT * FROM vaccines),
gone AS (SELECT DISTINCT VialId FROM v WHERE BatchId IN (SELECT BatchId FROM del)
         EXCEPT SELECT VialId FROM v WHERE BatchId NOT IN (SELECT BatchId FROM del))
SELECT 'batches' AS table_name, CAST(BatchId AS VARCHAR) AS row_key, 'deleted' AS action,
       CAST(NULL AS VARCHAR) AS column_name FROM (SELECT DISTINCT * FROM batches) WHERE BatchId IN (SELECT BatchId FROM del)
UNION ALL SELECT 'vaccines', CAST(VialId AS VARCHAR) || '|' || CAST(BatchId AS VARCHAR), 'deleted', NULL
  FROM v WHERE BatchId IN (SELECT BatchId FROM del)
UNION ALL SELECT 'appointments', CAST(AppointmentId AS VARCHAR), 'cleared', 'BatchId'
  FROM cur_appt WHERE BatchId IN (SELECT BatchId FROM del)
UNION ALL SELECT 'appointments', CAST(AppointmentId AS VARCHAR), 'cleared', 'VialId'
  FROM cur_appt WHERE VialId IN (SELECT VialId FROM gone)
"""

DELETE_BATCHES_CASCADE_SQL = ("WITH {ctes}, del AS (SELECT DISTINCT BatchId FROM batches WHERE BatchId IN ({ids})),"
                              + _BATCH_CASCADE_SQL)

DELETE_FORMULATIONS_CASCADE_SQL = (
    "WITH {ctes}, del AS (SELECT DISTINCT BatchId FROM batches WHERE lower(Formulation) IN ({codes})),"
    + _BATCH_CASCADE_SQL
    + " UNION ALL SELECT 'formulations', Formulation, 'deleted', NULL FROM (SELECT DISTINCT * FROM formulations) "
      "WHERE lower(Formulation) IN ({codes})")

REKEY_BATCHES_SQL = """
WITH {ctes}, m(o, n) AS (VALUES {pairs})
SELECT 'batches' AS table_name, CAST(BatchId AS VARCHAR) AS row_key, 'BatchId' AS column_name,
       BatchId AS old_value, m.n AS new_value FROM (SELECT DISTINCT * FROM batches) b JOIN m ON b.BatchId = m.o
UNION ALL SELECT 'vaccines', CAST(VialId AS VARCHAR) || '|' || CAST(BatchId AS VARCHAR), 'BatchId', BatchId, m.n
  FROM (SELECT DISTINCT * FROM vaccines) v JOIN m ON v.BatchId = m.o
UNION ALL SELECT 'appointments', CAST(AppointmentId AS VARCHAR), 'BatchId', BatchId, m.n
  FROM cur_appt a JOIN m ON a.BatchId = m.o
"""

REKEY_PATIENTS_SQL = """
WITH {ctes}, m(o, n) AS (VALUES {pairs})
SELECT 'patients' AS table_name, CAST(PatientId AS VARCHAR) AS row_key, 'PatientId' AS column_name,
       PatientId AS old_value, m.n AS new_value FROM cur_pat p JOIN m ON p.PatientId = m.o
UNION ALL SELECT 'ehr', CAST(PatientId AS VARCHAR) || '|' || HealthRecord, 'PatientId', PatientId, m.n
  FROM (SELECT DISTINCT * FROM ehr) e JOIN m ON e.PatientId = m.o
UNION ALL SELECT 'patient_phones', CAST(PatientId AS VARCHAR) || '|' || PhoneNumber, 'PatientId', PatientId, m.n
  FROM (SELECT DISTINCT * FROM patient_phones) ph JOIN m ON ph.PatientId = m.o
UNION ALL SELECT 'appointments', CAST(AppointmentId AS VARCHAR), 'PatientId', PatientId, m.n
  FROM cur_appt a JOIN m ON a.PatientId = m.o
"""

REKEY_FORMULATIONS_SQL = """
WITH m(o, n) AS (VALUES {pairs}),
after AS (SELECT coalesce(m.n, f.Formulation) AS code, lower(f.Formulation) AS before
          FROM formulations f LEFT JOIN m ON lower(f.Formulation) = lower(m.o)),
refused AS (SELECT 1 FROM after GROUP BY lower(code) HAVING count(DISTINCT before) > 1)
SELECT * FROM (
SELECT 'formulations' AS table_name, Formulation AS row_key, 'Formulation' AS column_name,
       Formulation AS old_value, m.n AS new_value
FROM (SELECT DISTINCT * FROM formulations) f JOIN m ON lower(f.Formulation) = lower(m.o) WHERE f.Formulation <> m.n
UNION ALL SELECT 'batches', CAST(BatchId AS VARCHAR), 'Formulation', Formulation, m.n
FROM (SELECT DISTINCT * FROM batches) b JOIN m ON lower(b.Formulation) = lower(m.o) WHERE b.Formulation <> m.n
) WHERE NOT EXISTS (SELECT 1 FROM refused)
"""

REKEY_VIALS_SQL = """
WITH {ctes}, m(o, n) AS (SELECT * FROM (VALUES {pairs}) AS v(o, n) WHERE o <> n), v AS (SELECT DISTINCT * FROM vaccines),
refused AS (SELECT 1 FROM v LEFT JOIN m ON v.VialId = m.o GROUP BY coalesce(m.n, v.VialId), v.BatchId
            HAVING count(*) > 1)
SELECT * FROM (
SELECT 'vaccines' AS table_name, CAST(VialId AS VARCHAR) || '|' || CAST(BatchId AS VARCHAR) AS row_key,
       'VialId' AS column_name, VialId AS old_value, m.n AS new_value FROM v JOIN m ON v.VialId = m.o
UNION ALL SELECT 'appointments', CAST(AppointmentId AS VARCHAR), 'VialId', VialId, m.n FROM cur_appt a JOIN m ON a.VialId = m.o
UNION ALL SELECT 'vial_transfers', CAST(TransferId AS VARCHAR), 'VialId', VialId, m.n
  FROM (SELECT DISTINCT * FROM vial_transfers) x JOIN m ON x.VialId = m.o
) WHERE NOT EXISTS (SELECT 1 FROM refused)
"""

DELETE_VIALS_CASCADE_SQL = """
WITH {ctes}, del(v, b) AS (SELECT DISTINCT * FROM ({vials})),
vv AS (SELECT DISTINCT * FROM vaccines),
gone AS (SELECT DISTINCT VialId FROM vv JOIN del ON vv.VialId = del.v AND vv.BatchId = del.b
         EXCEPT SELECT VialId FROM vv WHERE (VialId, BatchId) NOT IN (SELECT (v, b) FROM del))
SELECT 'vaccines' AS table_name, CAST(VialId AS VARCHAR) || '|' || CAST(BatchId AS VARCHAR) AS row_key,
       'deleted' AS action, CAST(NULL AS VARCHAR) AS column_name
FROM vv JOIN del ON vv.VialId = del.v AND vv.BatchId = del.b
UNION ALL SELECT 'appointments', CAST(AppointmentId AS VARCHAR), 'cleared', 'VialId'
FROM cur_appt WHERE VialId IN (SELECT VialId FROM gone)
"""

EXPIRED_VIALS_SQL = "SELECT VialId, BatchId FROM vaccines WHERE BatchId IN (SELECT BatchId FROM batches WHERE Year BETWEEN 1901 AND {cutoff} - 1)"

REKEY_CENTERS_SQL = """
WITH {ctes}, m(o, n) AS (VALUES {pairs})
SELECT 'centers' AS table_name, CAST(CenterId AS VARCHAR) AS row_key, 'CenterId' AS column_name,
       CenterId AS old_value, m.n AS new_value FROM (SELECT DISTINCT * FROM centers) c JOIN m ON c.CenterId = m.o
UNION ALL SELECT 'center_phones', CAST(CenterId AS VARCHAR) || '|' || PhoneNumber, 'CenterId', CenterId, m.n
  FROM (SELECT DISTINCT * FROM center_phones) p JOIN m ON p.CenterId = m.o
UNION ALL SELECT 'works_at', CAST(CenterId AS VARCHAR) || '|' || CAST(ProviderId AS VARCHAR) || '|'
    || coalesce(strftime(StartDate, '%Y-%m-%d'), ''), 'CenterId', CenterId, m.n
  FROM (SELECT DISTINCT * FROM works_at) w JOIN m ON w.CenterId = m.o
UNION ALL SELECT 'appointments', CAST(AppointmentId AS VARCHAR), 'CenterId', CenterId, m.n
  FROM cur_appt a JOIN m ON a.CenterId = m.o
"""

REKEY_PROVIDERS_SQL = """
WITH {ctes}, m(o, n) AS (VALUES {pairs})
SELECT 'providers' AS table_name, CAST(ProviderId AS VARCHAR) AS row_key, 'ProviderId' AS column_name,
       ProviderId AS old_value, m.n AS new_value FROM (SELECT DISTINCT * FROM providers) p JOIN m ON p.ProviderId = m.o
UNION ALL SELECT 'provider_schedules', CAST(ProviderId AS VARCHAR) || '|' || Schedule, 'ProviderId', ProviderId, m.n
  FROM (SELECT DISTINCT * FROM provider_schedules) s JOIN m ON s.ProviderId = m.o
UNION ALL SELECT 'works_at', CAST(CenterId AS VARCHAR) || '|' || CAST(ProviderId AS VARCHAR) || '|'
    || coalesce(strftime(StartDate, '%Y-%m-%d'), ''), 'ProviderId', ProviderId, m.n
  FROM (SELECT DISTINCT * FROM works_at) w JOIN m ON w.ProviderId = m.o
UNION ALL SELECT 'appointments', CAST(AppointmentId AS VARCHAR), 'ProviderId', ProviderId, m.n
  FROM cur_appt a JOIN m ON a.ProviderId = m.o
"""
