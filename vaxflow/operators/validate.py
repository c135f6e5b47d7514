"""Integrity checks: the schema's NOT NULL, type, CHECK, trigger and key rules.

Every check returns one row per violation with the columns
``table_name, row_key, rule, column_name, value`` (all strings).

Row rules look at one row at a time. All row rules of a table are evaluated in
one projection: rows failing none are filtered out first, the few failing rows
are de-duplicated (identical rows report once), and an array of violations is
exploded. Set rules (keys, references, vial reuse) are joins and per-key
windows over distinct or current rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxflow.functions.columns import (EMAIL_PATTERN, EMAIL_PATTERN_STRICT, NAME_PATTERN,
                                       PHONE_PATTERN, SEX_VALUES, TIME_PATTERN, ZIP_CODE_PATTERN,
                                       date_lit)
from vaxflow.functions.current import current_rows
from vaxflow.plans.output import store
from vaxflow.session import checkpoint_dir
from vaxflow.sources.parquet import Tables
from vaxflow.sources.schema import FOREIGN_KEYS, SCHEMAS, SPECS, first_column

VIOLATION_COLUMNS = ["table_name", "row_key", "rule", "column_name", "value"]
VIOLATION_SCHEMA = "table_name string, row_key string, rule string, column_name string, value string"

ROW_RULES = ("not_null", "type", "allergen", "zip_code", "email", "sex", "name", "phone",
             "birth_date")


@dataclass(frozen=True)
class RowRule:
    rule: str
    column: str
    fails: Column  # true exactly when the row violates the rule; never NULL
    value: Column  # the reported value as text


def _fail(cond: Column) -> Column:
    """A rule whose condition is NULL does not fail."""
    return F.coalesce(cond, F.lit(False))


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def _pattern_rule(rule: str, column: str, pattern: str) -> RowRule:
    c = F.col(column)
    return RowRule(rule, column, _fail(c.isNotNull() & ~c.rlike(pattern)), c)


# Longest text each column of the schema allows, in characters.
_TEXT_LIMITS: dict[str, dict[str, int]] = {
    "formulations": {"Formulation": 10, "KnownAllergen": 255},
    "batches": {"Formulation": 10},
    "patients": {c: 100 for c in ("Sex", "Ethnicity", "Name", "Email", "City", "Street", "ZipCode")},
    "centers": {c: 100 for c in ("CenterName", "City", "Street", "ZipCode")},
    "center_phones": {"PhoneNumber": 100},
    "patient_phones": {"PhoneNumber": 100},
    "providers": {"JobTitle": 100, "Name": 100},
    "appointments": {"AdverseEffectEvent": 255},
}
# Free texts limited in UTF-8 bytes.
_BYTE_LIMITS: dict[str, dict[str, int]] = {
    "ehr": {"HealthRecord": 65535},
    "provider_schedules": {"Schedule": 65535},
}


def row_rules(table: str, as_of=None, strict_email: bool = False,
              rules: tuple[str, ...] = ROW_RULES) -> list[RowRule]:
    """The per-row rules of ``table`` restricted to the names in ``rules``."""
    out: list[RowRule] = []
    if "not_null" in rules:
        for c in SPECS[table].required:
            out.append(RowRule("not_null", c, F.col(c).isNull(), F.lit(None).cast("string")))
    if "type" in rules:
        for c, n in _TEXT_LIMITS.get(table, {}).items():
            out.append(RowRule("type", c, _fail(F.char_length(c) > n), F.col(c)))
        for c, n in _BYTE_LIMITS.get(table, {}).items():
            out.append(RowRule("type", c, _fail(F.octet_length(c) > n), F.col(c)))
        if table == "batches":
            out.append(RowRule("type", "Year", _fail(~F.col("Year").between(1901, 2155)), _text("Year")))
        if table == "appointments":
            out.append(_pattern_rule("type", "Time", TIME_PATTERN))
    if "allergen" in rules and table == "formulations":
        out.append(RowRule("allergen", "KnownAllergen", _fail(F.col("KnownAllergen") == ""),
                           F.col("KnownAllergen")))
    if "zip_code" in rules and table in ("patients", "centers"):
        out.append(_pattern_rule("zip_code", "ZipCode", ZIP_CODE_PATTERN))
    if "email" in rules and table == "patients":
        out.append(_pattern_rule("email", "Email", EMAIL_PATTERN_STRICT if strict_email else EMAIL_PATTERN))
    if "sex" in rules and table == "patients":
        out.append(RowRule("sex", "Sex", _fail(~F.lower("Sex").isin(*SEX_VALUES)), F.col("Sex")))
    if "name" in rules and table in ("patients", "providers"):
        out.append(_pattern_rule("name", "Name", NAME_PATTERN))
    if "phone" in rules and table in ("patient_phones", "center_phones"):
        out.append(_pattern_rule("phone", "PhoneNumber", PHONE_PATTERN))
    if "birth_date" in rules and table == "patients":
        if as_of is None:
            raise ValueError("the birth date rule needs as_of")
        out.append(RowRule("birth_date", "DateOfBirth", _fail(F.col("DateOfBirth") > date_lit(as_of)),
                           F.date_format("DateOfBirth", "yyyy-MM-dd")))
    return out


def passes_row_rules(table: str, as_of, strict_email: bool = False) -> Column:
    """True when a row of ``table`` breaks none of its row rules."""
    rules = row_rules(table, as_of, strict_email)
    if not rules:
        return F.lit(True)
    return ~reduce(lambda a, b: a | b, [r.fails for r in rules])


def explode_violations(df: DataFrame, table: str, rules: list[RowRule],
                       row_key: Column | None = None) -> DataFrame:
    """Violations of ``rules`` over the distinct rows of ``df``.

    Failing rows are selected before ``distinct()``, so only they are shuffled.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    key = row_key if row_key is not None else _text(first_column(table))
    any_fail = reduce(lambda a, b: a | b, [r.fails for r in rules])
    failing = df.where(any_fail).distinct()
    items = F.array(*[
        F.when(r.fails, F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column_name"),
                                 r.value.cast("string").alias("value")))
        for r in rules])
    return (failing.select(key.alias("row_key"), F.explode(F.filter(items, lambda x: x.isNotNull())).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_key", "v.rule", "v.column_name", "v.value"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _run_row_rules(t: Tables, tables: list[str], rules: tuple[str, ...], as_of=None,
                strict_email: bool = False) -> DataFrame:
    frames = []
    for table in tables:
        rs = row_rules(table, as_of, strict_email, rules)
        if rs:
            frames.append(explode_violations(t[table], table, rs))
    return _union(frames)


ALL_TABLES = list(SCHEMAS)


def check_not_null(t: Tables) -> DataFrame:
    """NULLs in the 23 required columns, over every distinct stored row."""
    return _run_row_rules(t, ALL_TABLES, ("not_null",))


def check_types(t: Tables) -> DataFrame:
    """Over-long texts, years outside 1901-2155 and invalid times of day."""
    return _run_row_rules(t, ["formulations", "batches", "patients", "centers", "center_phones",
                           "patient_phones", "providers", "appointments", "ehr",
                           "provider_schedules"], ("type",))


def check_allergen(t: Tables) -> DataFrame:
    return _run_row_rules(t, ["formulations"], ("allergen",))


def check_zip_code(t: Tables) -> DataFrame:
    return _run_row_rules(t, ["patients", "centers"], ("zip_code",))


def check_email(t: Tables, strict_email: bool = False) -> DataFrame:
    return _run_row_rules(t, ["patients"], ("email",), strict_email=strict_email)


def check_sex(t: Tables) -> DataFrame:
    return _run_row_rules(t, ["patients"], ("sex",))


def check_name(t: Tables) -> DataFrame:
    return _run_row_rules(t, ["patients", "providers"], ("name",))


def check_phone(t: Tables) -> DataFrame:
    return _run_row_rules(t, ["patient_phones", "center_phones"], ("phone",))


def check_birth_date(t: Tables, as_of) -> DataFrame:
    return _run_row_rules(t, ["patients"], ("birth_date",), as_of=as_of)


def validate_row_rules(t: Tables, as_of, strict_email: bool = False) -> DataFrame:
    """Every row rule over every table: one scan and one projection per table."""
    return _run_row_rules(t, ALL_TABLES, ROW_RULES, as_of=as_of, strict_email=strict_email)


# ---------------------------------------------------------------- set rules

def _norm(df: DataFrame, c: str) -> Column:
    """Key part as compared: text ignoring case, other types as they are."""
    return F.lower(F.col(c)) if dict(df.dtypes)[c] == "string" else F.col(c)


def duplicate_key_rows(rows: DataFrame, key_exprs: list[Column]) -> DataFrame:
    """Rows whose normalised key is shared with another row of ``rows``.

    Keys are counted with a partial hash aggregation, and only keys held more
    than once are joined back, so a hot key costs no single-task sort.
    """
    names = [f"_k{i}" for i in range(len(key_exprs))]
    keyed = rows.select("*", *[e.alias(n) for e, n in zip(key_exprs, names)])
    dup = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return keyed.join(dup, names, "left_semi").drop(*names)


PRIMARY_KEY_TABLES = ["formulations", "batches", "vaccines", "patients", "patient_phones", "centers",
                      "center_phones", "providers", "works_at", "appointments"]


def shared_key_rows(rows: DataFrame, key_exprs: list[Column]) -> DataFrame:
    """Distinct rows of ``rows`` whose normalised key a different row has too.

    A key is shared when the digests of its rows differ, so one aggregation with two
    numbers per key tells copies from different rows, and a task holds each key once.
    """
    names = [f"_k{i}" for i in range(len(key_exprs))]
    cols = [F.col(c) for c in rows.columns]
    # Hashes pass over NULLs, so where they stand is hashed too.
    digest = F.xxhash64(*cols, *[c.isNull() for c in cols])
    keyed = rows.select("*", *[e.alias(n) for e, n in zip(key_exprs, names)])
    shared = (keyed.groupBy(*names).agg(F.min(digest).alias("_low"), F.max(digest).alias("_high"))
              .where("_low <> _high").select(*names))
    return keyed.join(shared, names, "left_semi").drop(*names).distinct()


def shared_current_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """Current rows whose key another current row has too.

    The reduction to current rows has dealt and sorted them by key, so counting in a window
    needs no further exchange or sort.
    """
    held = F.count(F.lit(1)).over(Window.partitionBy(*key))
    return rows.dropna(subset=key).withColumn("_n", held).where(F.col("_n") > 1).drop("_n")


def check_primary_key(t: Tables) -> DataFrame:
    """Distinct rows whose key (text parts ignoring case) equals another row's key."""
    frames = []
    for table in PRIMARY_KEY_TABLES:
        key = list(SPECS[table].key)
        if SPECS[table].version_col:
            dups = shared_current_rows(current_rows(t, table), key)
        else:
            dups = shared_key_rows(t[table], [_norm(t[table], c) for c in key])
        frames.append(dups.select(
            F.lit(table).alias("table_name"), F.concat_ws("|", *[_text(c) for c in key]).alias("row_key"),
            F.lit("primary_key").alias("rule"), F.lit(",".join(key)).alias("column_name"),
            F.lit(None).cast("string").alias("value")))
    return _union(frames)


def prefix_key_columns(table: str) -> tuple[str, str]:
    spec = SPECS[table]
    return spec.key[0], spec.prefix_key


def suspect_prefix_rows(rows: DataFrame, owner: str, text: str) -> DataFrame:
    """Distinct rows of owners that hold several texts with one prefix, found by digests.

    Texts are long and collisions rare, so only digests of all texts are exchanged.
    """
    prefix = F.xxhash64(F.lower(F.substring(F.col(text), 1, 255)))
    digests = rows.select(F.col(owner).alias("_owner"), prefix.alias("_prefix"), F.md5(F.col(text).cast("binary")).alias("_text"))
    shared = (digests.groupBy("_owner", "_prefix").agg(F.min("_text").alias("_low"), F.max("_text").alias("_high"))
              .where("_low <> _high"))
    return rows.join(shared, F.col(owner).eqNullSafe(F.col("_owner")) & (prefix == F.col("_prefix")), "left_semi").distinct()


def check_prefix_key(t: Tables) -> DataFrame:
    """Texts of one owner whose first 255 characters collide (ignoring case)."""
    frames = []
    for table in ("ehr", "provider_schedules"):
        owner, text = prefix_key_columns(table)
        rows = suspect_prefix_rows(t[table].select(owner, text), owner, text)
        prefix = F.substring(F.col(text), 1, 255)
        dups = duplicate_key_rows(rows, [F.col(owner), F.lower(prefix)])
        frames.append(dups.select(
            F.lit(table).alias("table_name"), _text(owner).alias("row_key"),
            F.lit("prefix_key").alias("rule"), F.lit(text).alias("column_name"),
            prefix.alias("value")))
    return _union(frames)


def _fk_children(t: Tables, table: str) -> DataFrame:
    if table == "appointments":
        return current_rows(t, "appointments")
    return t[table].distinct()


def dangling_references(t: Tables, table: str, rows: DataFrame | None = None,
                        parents: dict[str, DataFrame] | None = None, scratch: str | None = None) -> DataFrame:
    """``rows`` of ``table`` with one boolean ``_dangling_<column>`` per reference.

    Each reference is one left join to the parent's distinct keys (a broadcast
    when the parent is small), so a child table is read once however many
    references it has. ``parents`` may replace parent tables, e.g. by their
    accepted rows. Rows without a reference join on a hash of their own, so they
    spread over all tasks; should a key equal it, they still count as not dangling.

    With ``scratch``, a new folder for this run, whole rows aren't exchanged for each
    reference: the values of ``table`` that name no parent are found first and stored there.
    They are few as a rule, and are then sent to the rows. ``rows`` must come from ``table``.
    """
    rows = rows if rows is not None else _fk_children(t, table)
    own = F.xxhash64(*[c for c in rows.columns if c in SCHEMAS[table].fieldNames()])
    for fk in [f for f in FOREIGN_KEYS if f.table == table]:
        parent = (parents or {}).get(fk.parent)
        parent = parent if parent is not None else t[fk.parent]
        hit = f"_hit_{fk.column}"
        if scratch:
            norm = F.lower if fk.ignore_case else F.col
            known = parent.select(norm(fk.parent_column).alias("_pk"))
            missing = store(t[table].select(norm(fk.column).alias("_pk")).dropna().distinct().join(known, "_pk", "left_anti"),
                            f"{scratch}/{fk.column}").withColumn(hit, F.lit(True))
            probe = F.coalesce(norm(fk.column), own.cast("string") if fk.ignore_case else own)
            rows = (rows.join(missing, probe == missing["_pk"], "left").drop("_pk")
                    .withColumn(f"_dangling_{fk.column}", F.col(fk.column).isNotNull() & F.col(hit).isNotNull())
                    .drop(hit))
            continue
        if fk.ignore_case:
            keys = parent.select(F.lower(fk.parent_column).alias("_pk")).distinct()
            probe = F.coalesce(F.lower(F.col(fk.column)), own.cast("string"))
        else:
            keys = parent.select(F.col(fk.parent_column).alias("_pk")).distinct()
            probe = F.coalesce(F.col(fk.column), own)
        keys = keys.where(F.col("_pk").isNotNull()).withColumn(hit, F.lit(True))
        rows = (rows.join(keys, probe == keys["_pk"], "left").drop("_pk")
                .withColumn(f"_dangling_{fk.column}", F.col(fk.column).isNotNull() & F.col(hit).isNull())
                .drop(hit))
    return rows


def check_foreign_keys(t: Tables) -> DataFrame:
    """Non-NULL references, over all 13 foreign keys, that name no parent row."""
    frames = []
    for table in dict.fromkeys(fk.table for fk in FOREIGN_KEYS):
        cols = [fk.column for fk in FOREIGN_KEYS if fk.table == table]
        flagged = dangling_references(t, table)
        items = F.array(*[
            F.when(F.col(f"_dangling_{c}"), F.struct(F.lit(c).alias("column_name"), _text(c).alias("value")))
            for c in cols])
        frames.append(
            flagged.where(reduce(lambda a, b: a | b, [F.col(f"_dangling_{c}") for c in cols]))
            .select(_text(first_column(table)).alias("row_key"),
                    F.explode(F.filter(items, lambda x: x.isNotNull())).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_key", F.lit("foreign_key").alias("rule"),
                    "v.column_name", "v.value"))
    return _union(frames)


def vial_reuse_rows(appointments: DataFrame) -> DataFrame:
    """Rows among ``appointments`` whose (BatchId, VialId) pair a lower-``Seq`` row holds.

    Pairs with a NULL part never conflict and are filtered out first, so the
    many vial-less bookings never reach the per-pair shuffle.
    """
    paired = appointments.where(F.col("BatchId").isNotNull() & F.col("VialId").isNotNull())
    # The first holder per pair is a partial aggregation, so a pair named by a
    # huge number of rows is combined map-side rather than sorted in one task.
    first = paired.groupBy("BatchId", "VialId").agg(F.min("Seq").alias("_first_seq"))
    return (paired.join(first, ["BatchId", "VialId"], "inner")
            .where(F.col("Seq") > F.col("_first_seq")).drop("_first_seq"))


def check_vial_reuse(t: Tables) -> DataFrame:
    """Appointments naming a (batch, vial) pair that an earlier appointment holds."""
    reused = vial_reuse_rows(current_rows(t, "appointments"))
    return reused.select(
        F.lit("appointments").alias("table_name"), _text("AppointmentId").alias("row_key"),
        F.lit("vial_reuse").alias("rule"), F.lit("VialId").alias("column_name"),
        F.concat_ws("|", _text("BatchId"), _text("VialId")).alias("value"))


def integrity_report(t: Tables, as_of, strict_email: bool = False) -> DataFrame:
    """Violation counts per table and rule over all row, key, reference and vial checks.

    Row rules read every stored version; the key, reference and vial checks
    read current appointments, which are reduced once and checkpointed here
    instead of once per check.
    """
    tc = t
    if not t.is_current("appointments"):
        checkpoint_dir(t.spark)
        tc = t.with_current(appointments=current_rows(t, "appointments").checkpoint())
    allv = _union([validate_row_rules(t, as_of, strict_email), check_primary_key(tc),
                   check_prefix_key(tc), check_foreign_keys(tc), check_vial_reuse(tc)])
    return allv.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


# Expected-result SQL (DuckDB) for the checks above; see vaxflow.functions.sql.render.
def _nn(table: str, key: str, cols: list[str]) -> str:
    checks = " UNION ALL ".join(
        f"SELECT '{table}', CAST({key} AS VARCHAR), 'not_null', '{c}', NULL FROM (SELECT DISTINCT * FROM {table}) "
        f"WHERE {c} IS NULL" for c in cols)
    return checks


CHECK_NOT_NULL_SQL = " UNION ALL ".join([
    "SELECT 'formulations' AS table_name, CAST(Formulation AS VARCHAR) AS row_key, 'not_null' AS rule, "
    "'Formulation' AS column_name, CAST(NULL AS VARCHAR) AS value FROM (SELECT DISTINCT * FROM formulations) "
    "WHERE Formulation IS NULL",
    _nn("formulations", "Formulation", ["KnownAllergen"]),
    _nn("batches", "BatchId", ["BatchId"]),
    _nn("vaccines", "VialId", ["VialId", "BatchId"]),
    _nn("patients", "PatientId", ["PatientId", "Name"]),
    _nn("ehr", "PatientId", ["PatientId", "HealthRecord"]),
    _nn("patient_phones", "PatientId", ["PatientId", "PhoneNumber"]),
    _nn("centers", "CenterId", ["CenterId"]),
    _nn("center_phones", "CenterId", ["CenterId", "PhoneNumber"]),
    _nn("providers", "ProviderId", ["ProviderId", "Name"]),
    _nn("provider_schedules", "ProviderId", ["ProviderId", "Schedule"]),
    _nn("works_at", "CenterId", ["CenterId", "ProviderId"]),
    _nn("appointments", "AppointmentId", ["AppointmentId", "Time", "Date"]),
])


def _len(table: str, key: str, col: str, n: int, fn: str = "length") -> str:
    return (f"SELECT '{table}', CAST({key} AS VARCHAR), 'type', '{col}', CAST({col} AS VARCHAR) "
            f"FROM (SELECT DISTINCT * FROM {table}) WHERE {fn}({col}) > {n}")


CHECK_TYPES_SQL = " UNION ALL ".join([
    "SELECT 'formulations' AS table_name, CAST(Formulation AS VARCHAR) AS row_key, 'type' AS rule, "
    "'Formulation' AS column_name, Formulation AS value FROM (SELECT DISTINCT * FROM formulations) "
    "WHERE length(Formulation) > 10",
    _len("formulations", "Formulation", "KnownAllergen", 255),
    _len("batches", "BatchId", "Formulation", 10),
    "SELECT 'batches', CAST(BatchId AS VARCHAR), 'type', 'Year', CAST(Year AS VARCHAR) "
    "FROM (SELECT DISTINCT * FROM batches) WHERE Year < 1901 OR Year > 2155",
    *[_len("patients", "PatientId", c, 100)
      for c in ["Sex", "Ethnicity", "Name", "Email", "City", "Street", "ZipCode"]],
    *[_len("centers", "CenterId", c, 100) for c in ["CenterName", "City", "Street", "ZipCode"]],
    _len("center_phones", "CenterId", "PhoneNumber", 100),
    _len("patient_phones", "PatientId", "PhoneNumber", 100),
    _len("providers", "ProviderId", "JobTitle", 100),
    _len("providers", "ProviderId", "Name", 100),
    _len("appointments", "AppointmentId", "AdverseEffectEvent", 255),
    "SELECT 'appointments', CAST(AppointmentId AS VARCHAR), 'type', 'Time', Time "
    "FROM (SELECT DISTINCT * FROM appointments) "
    "WHERE Time IS NOT NULL AND NOT regexp_matches(Time, '^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\\z')",
    _len("ehr", "PatientId", "HealthRecord", 65535, "strlen"),
    _len("provider_schedules", "ProviderId", "Schedule", 65535, "strlen"),
])

CHECK_ALLERGEN_SQL = """
SELECT 'formulations' AS table_name, Formulation AS row_key, 'allergen' AS rule,
       'KnownAllergen' AS column_name, KnownAllergen AS value
FROM (SELECT DISTINCT * FROM formulations) WHERE KnownAllergen = ''
"""

CHECK_ZIP_CODE_SQL = """
SELECT 'patients' AS table_name, CAST(PatientId AS VARCHAR) AS row_key, 'zip_code' AS rule,
       'ZipCode' AS column_name, ZipCode AS value
FROM (SELECT DISTINCT * FROM patients) WHERE NOT regexp_matches(ZipCode, '^[0-9]{{5}}(-[0-9]{{4}})?\\z')
UNION ALL
SELECT 'centers', CAST(CenterId AS VARCHAR), 'zip_code', 'ZipCode', ZipCode
FROM (SELECT DISTINCT * FROM centers) WHERE NOT regexp_matches(ZipCode, '^[0-9]{{5}}(-[0-9]{{4}})?\\z')
"""

CHECK_EMAIL_SQL = """
SELECT 'patients' AS table_name, CAST(PatientId AS VARCHAR) AS row_key, 'email' AS rule,
       'Email' AS column_name, Email AS value
FROM (SELECT DISTINCT * FROM patients)
WHERE NOT regexp_matches(Email, '(?s)^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+.[a-zA-Z0-9.-]+\\z')
"""

CHECK_SEX_SQL = """
SELECT 'patients' AS table_name, CAST(PatientId AS VARCHAR) AS row_key, 'sex' AS rule,
       'Sex' AS column_name, Sex AS value
FROM (SELECT DISTINCT * FROM patients)
WHERE lower(Sex) NOT IN ('male', 'female', 'other', 'prefer not to say')
"""

CHECK_NAME_SQL = """
SELECT 'patients' AS table_name, CAST(PatientId AS VARCHAR) AS row_key, 'name' AS rule,
       'Name' AS column_name, Name AS value
FROM (SELECT DISTINCT * FROM patients) WHERE NOT regexp_matches(Name, '^[^ ]+ [^ ]+\\z')
UNION ALL
SELECT 'providers', CAST(ProviderId AS VARCHAR), 'name', 'Name', Name
FROM (SELECT DISTINCT * FROM providers) WHERE NOT regexp_matches(Name, '^[^ ]+ [^ ]+\\z')
"""

CHECK_PHONE_SQL = """
SELECT 'patient_phones' AS table_name, CAST(PatientId AS VARCHAR) AS row_key, 'phone' AS rule,
       'PhoneNumber' AS column_name, PhoneNumber AS value
FROM (SELECT DISTINCT * FROM patient_phones) WHERE NOT regexp_matches(PhoneNumber, '^[+]?[0-9]{{10,15}}\\z')
UNION ALL
SELECT 'center_phones', CAST(CenterId AS VARCHAR), 'phone', 'PhoneNumber', PhoneNumber
FROM (SELECT DISTINCT * FROM center_phones) WHERE NOT regexp_matches(PhoneNumber, '^[+]?[0-9]{{10,15}}\\z')
"""

CHECK_BIRTH_DATE_SQL = """
SELECT 'patients' AS table_name, CAST(PatientId AS VARCHAR) AS row_key, 'birth_date' AS rule,
       'DateOfBirth' AS column_name, strftime(DateOfBirth, '%Y-%m-%d') AS value
FROM (SELECT DISTINCT * FROM patients) WHERE DateOfBirth > {as_of}
"""

VALIDATE_ROW_RULES_SQL = " UNION ALL ".join(
    s.strip() for s in [CHECK_NOT_NULL_SQL, CHECK_TYPES_SQL, CHECK_ALLERGEN_SQL, CHECK_ZIP_CODE_SQL,
                        CHECK_EMAIL_SQL, CHECK_SEX_SQL, CHECK_NAME_SQL, CHECK_PHONE_SQL,
                        CHECK_BIRTH_DATE_SQL])


def _pk(table: str, rows: str, key: list[str], norm: list[str]) -> str:
    parts = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
    keyn = ", ".join(norm)
    return (f"SELECT '{table}', {parts}, 'primary_key', '{','.join(key)}', CAST(NULL AS VARCHAR) "
            f"FROM (SELECT *, count(*) OVER (PARTITION BY {keyn}) AS n FROM (SELECT DISTINCT * FROM {rows})) "
            f"WHERE n > 1")


CHECK_PRIMARY_KEY_SQL = "WITH {ctes} " + " UNION ALL ".join([
    "SELECT 'formulations' AS table_name, Formulation AS row_key, 'primary_key' AS rule, "
    "'Formulation' AS column_name, CAST(NULL AS VARCHAR) AS value "
    "FROM (SELECT *, count(*) OVER (PARTITION BY lower(Formulation)) AS n "
    "FROM (SELECT DISTINCT * FROM formulations)) WHERE n > 1",
    _pk("batches", "batches", ["BatchId"], ["BatchId"]),
    _pk("vaccines", "vaccines", ["VialId", "BatchId"], ["VialId", "BatchId"]),
    _pk("patients", "cur_pat", ["PatientId"], ["PatientId"]),
    _pk("patient_phones", "patient_phones", ["PatientId", "PhoneNumber"], ["PatientId", "lower(PhoneNumber)"]),
    _pk("centers", "centers", ["CenterId"], ["CenterId"]),
    _pk("center_phones", "center_phones", ["CenterId", "PhoneNumber"], ["CenterId", "lower(PhoneNumber)"]),
    _pk("providers", "providers", ["ProviderId"], ["ProviderId"]),
    _pk("works_at", "works_at", ["CenterId", "ProviderId"], ["CenterId", "ProviderId"]),
    _pk("appointments", "cur_appt", ["AppointmentId"], ["AppointmentId"]),
])

CHECK_PREFIX_KEY_SQL = """
SELECT 'ehr' AS table_name, CAST(PatientId AS VARCHAR) AS row_key, 'prefix_key' AS rule,
       'HealthRecord' AS column_name, substring(HealthRecord, 1, 255) AS value
FROM (SELECT *, count(*) OVER (PARTITION BY PatientId, lower(substring(HealthRecord, 1, 255))) AS n
      FROM (SELECT DISTINCT * FROM ehr)) WHERE n > 1
UNION ALL
SELECT 'provider_schedules', CAST(ProviderId AS VARCHAR), 'prefix_key', 'Schedule', substring(Schedule, 1, 255)
FROM (SELECT *, count(*) OVER (PARTITION BY ProviderId, lower(substring(Schedule, 1, 255))) AS n
      FROM (SELECT DISTINCT * FROM provider_schedules)) WHERE n > 1
"""


def _fk(table: str, rows: str, col: str, parent: str, pcol: str, key: str, ci: bool = False) -> str:
    probe, pkey = (f"lower(c.{col})", f"lower({pcol})") if ci else (f"c.{col}", pcol)
    return (f"SELECT '{table}', CAST(c.{key} AS VARCHAR), 'foreign_key', '{col}', CAST(c.{col} AS VARCHAR) "
            f"FROM {rows} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE {pkey} = {probe})")


CHECK_FOREIGN_KEYS_SQL = "WITH {ctes} SELECT * FROM (" + " UNION ALL ".join([
    _fk("batches", "(SELECT DISTINCT * FROM batches)", "Formulation", "formulations", "Formulation",
        "BatchId", ci=True),
    _fk("vaccines", "(SELECT DISTINCT * FROM vaccines)", "BatchId", "batches", "BatchId", "VialId"),
    _fk("ehr", "(SELECT DISTINCT * FROM ehr)", "PatientId", "patients", "PatientId", "PatientId"),
    _fk("patient_phones", "(SELECT DISTINCT * FROM patient_phones)", "PatientId", "patients", "PatientId",
        "PatientId"),
    _fk("center_phones", "(SELECT DISTINCT * FROM center_phones)", "CenterId", "centers", "CenterId",
        "CenterId"),
    _fk("provider_schedules", "(SELECT DISTINCT * FROM provider_schedules)", "ProviderId", "providers",
        "ProviderId", "ProviderId"),
    _fk("works_at", "(SELECT DISTINCT * FROM works_at)", "CenterId", "centers", "CenterId", "CenterId"),
    _fk("works_at", "(SELECT DISTINCT * FROM works_at)", "ProviderId", "providers", "ProviderId", "CenterId"),
    _fk("appointments", "cur_appt", "PatientId", "patients", "PatientId", "AppointmentId"),
    _fk("appointments", "cur_appt", "ProviderId", "providers", "ProviderId", "AppointmentId"),
    _fk("appointments", "cur_appt", "CenterId", "centers", "CenterId", "AppointmentId"),
    _fk("appointments", "cur_appt", "VialId", "vaccines", "VialId", "AppointmentId"),
    _fk("appointments", "cur_appt", "BatchId", "batches", "BatchId", "AppointmentId"),
]) + ") AS v(table_name, row_key, rule, column_name, value)"

CHECK_VIAL_REUSE_SQL = """
WITH {ctes}
SELECT 'appointments' AS table_name, CAST(AppointmentId AS VARCHAR) AS row_key, 'vial_reuse' AS rule,
       'VialId' AS column_name, CAST(BatchId AS VARCHAR) || '|' || CAST(VialId AS VARCHAR) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY BatchId, VialId ORDER BY Seq) AS rn
      FROM cur_appt WHERE BatchId IS NOT NULL AND VialId IS NOT NULL)
WHERE rn > 1
"""

INTEGRITY_REPORT_SQL = ("WITH {ctes}, allv AS (" + " UNION ALL ".join(
    s.replace("WITH {ctes}", "").strip() for s in [
        VALIDATE_ROW_RULES_SQL, CHECK_PRIMARY_KEY_SQL, CHECK_PREFIX_KEY_SQL, CHECK_FOREIGN_KEYS_SQL,
        CHECK_VIAL_REUSE_SQL]) +
    ") SELECT table_name, rule, count(*) AS violations FROM allv GROUP BY table_name, rule")
