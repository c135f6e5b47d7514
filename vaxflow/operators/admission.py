"""Validated inserts and updates against a stored dataset.

``append_rows`` admits a batch of new rows into one table the way the schema's
constraints and triggers admit INSERT statements: omitted columns take their defaults, every row rule
and trigger rule is applied, references must name stored parents, keys must be
new (against stored rows and within the batch), a (batch, vial) pair may serve
one appointment, and omitted ids are generated consecutively after the
highest stored id. ``update_rows`` applies changes by key with the same rules
(the vial rule in its update form). Incoming rows carry ``_seq``, their order
of arrival; within a batch the earliest row wins a key or a vial.

Checks run in the order row rules, references, conflicts with stored rows, and
then keys and vials within the batch together, so a refused row never holds a key
or a vial that a later row could take. Both return the new table
and the rejected rows with the rule that rejected them; ``on_error='raise'``
fails instead when anything is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxflow.operators.changes import apply_defaults
from vaxflow.operators.validate import dangling_references, row_rules
from vaxflow.session import checkpoint_dir
from vaxflow.sources.parquet import Tables
from vaxflow.sources.schema import FOREIGN_KEYS, SCHEMAS, SPECS

# Tables whose single-column key is generated when it is omitted.
AUTO_IDS = {"batches": "BatchId", "vaccines": "VialId", "patients": "PatientId", "centers": "CenterId",
            "providers": "ProviderId", "appointments": "AppointmentId"}


class RejectedRows(ValueError):
    """Raised by ``on_error='raise'`` when a batch has rejected rows."""


@dataclass
class Admission:
    table: DataFrame       # the stored table after the change
    accepted: DataFrame    # the admitted rows as stored
    rejected: DataFrame    # incoming rows with ``rule``


def _key_exprs(df: DataFrame, table: str) -> list[Column]:
    spec = SPECS[table]
    if spec.prefix_key:
        return [F.col(spec.key[0]), F.lower(F.substring(F.col(spec.prefix_key), 1, 255))]
    types = dict(df.dtypes)
    return [F.lower(F.col(c)) if types[c] == "string" else F.col(c) for c in spec.key]


def _mark(df: DataFrame, cond: Column, rule: str) -> DataFrame:
    return df.withColumn("_rule", F.when(F.col("_rule").isNull() & cond, F.lit(rule)).otherwise(F.col("_rule")))


def _row_and_reference_rules(ds: Tables, table: str, rows: DataFrame, as_of, exempt: set[str]) -> DataFrame:
    rules = [r for r in row_rules(table, as_of) if not (r.rule == "not_null" and r.column in exempt)]
    first = F.coalesce(*[F.when(r.fails, F.lit(r.rule)) for r in rules]) if rules else F.lit(None)
    earlier = F.col("_rule") if "_rule" in rows.columns else F.lit(None)
    df = rows.withColumn("_rule", F.coalesce(earlier, first).cast("string"))
    fk_cols = [fk.column for fk in FOREIGN_KEYS if fk.table == table]
    if fk_cols:
        df = dangling_references(ds, table, df)
        for c in fk_cols:
            df = _mark(df, F.col(f"_dangling_{c}"), "foreign_key")
        df = df.drop(*[f"_dangling_{c}" for c in fk_cols])
    return df


def _first_in_batch(df: DataFrame, keys: list[Column], rule: str) -> DataFrame:
    """Among rows still admitted, only the earliest (``_seq``) per key stays.

    The earliest arrival per key is a partial aggregation, so a key repeated
    by a huge number of incoming rows is combined map-side.
    """
    names = [f"_b{i}" for i in range(len(keys))]
    keyed = df.select("*", *[k.alias(n) for k, n in zip(keys, names)])
    first = (keyed.where(F.col("_rule").isNull()).groupBy(*names)
             .agg(F.min("_seq").alias("_first")))
    return (keyed.join(first, names, "left")
            .transform(lambda d: _mark(d, F.col("_first").isNotNull() & (F.col("_seq") > F.col("_first")), rule))
            .drop("_first", *names))


def _settle_claims(df: DataFrame, claims: dict[str, list[Column]]) -> DataFrame:
    """Admit rows in ``_seq`` order when each may claim several things, as a key and a vial.

    ``claims`` maps each rule to the columns whose values a row takes for itself; a NULL among
    them claims nothing. A row is refused if an admitted earlier row holds one of its claims.
    In each step the rows that come first in all their claims are admitted and those that
    share a claim with them are refused, until none are left; only rows with a claim that
    others make too take part, as narrow rows.
    """
    checkpoint_dir(df.sparkSession)
    made = [F.when(reduce(lambda a, b: a & b, [c.isNotNull() for c in columns]),
                   F.struct(F.lit(rule).alias("claim"), F.array(*[c.cast("string") for c in columns]).alias("value")))
            for rule, columns in claims.items()]
    claim = ["claim", "value"]
    rows = (df.where(F.col("_rule").isNull()).select("_seq", F.explode(F.array_compact(F.array(*made))).alias("_c"))
            .select("_seq", "_c.*"))
    shared = rows.groupBy(*claim).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    waiting = rows.join(shared, claim, "left_semi").checkpoint()
    refused = df.sparkSession.createDataFrame([], df.select("_seq", F.lit("").alias("_lost")).schema)
    while not waiting.isEmpty():
        first = waiting.groupBy(*claim).agg(F.min("_seq").alias("_first"))
        admitted = (waiting.join(first, claim).groupBy("_seq")
                    .agg(F.bool_and(F.col("_seq") == F.col("_first")).alias("_all")).where("_all").select("_seq"))
        taken = waiting.join(admitted, "_seq", "left_semi").select(*claim)
        rest = waiting.join(admitted, "_seq", "left_anti")
        lost = rest.join(taken, claim, "left_semi").groupBy("_seq").agg(F.min("claim").alias("_lost"))
        refused = refused.unionByName(lost).checkpoint()
        waiting = rest.join(refused, "_seq", "left_anti").checkpoint()
    return (df.join(refused, "_seq", "left").withColumn("_rule", F.coalesce("_rule", "_lost")).drop("_lost"))


def _stored_vials(df: DataFrame, stored: DataFrame, update: bool) -> DataFrame:
    """Insert: a pair held by any stored row is taken. Update: by a row of another appointment."""
    paired = F.col("BatchId").isNotNull() & F.col("VialId").isNotNull()
    held = stored.where(paired).select("BatchId", "VialId", F.col("AppointmentId").alias("_holder"))
    if update:
        taken = (df.where(paired).select("_seq", "BatchId", "VialId", "AppointmentId")
                 .join(held, ["BatchId", "VialId"])
                 .where(F.col("_holder") != F.col("AppointmentId")).select("_seq").distinct())
    else:
        taken = df.where(paired).select("_seq", "BatchId", "VialId").join(
            held.select("BatchId", "VialId").distinct(), ["BatchId", "VialId"], "left_semi").select("_seq")
    df = df.join(taken.withColumn("_taken", F.lit(True)), "_seq", "left")
    return _mark(df, F.coalesce(F.col("_taken"), F.lit(False)), "vial_reuse").drop("_taken")


def _finish(rows: DataFrame, on_error: str) -> tuple[DataFrame, DataFrame]:
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    accepted = rows.where(F.col("_rule").isNull())
    rejected = rows.where(F.col("_rule").isNotNull()).withColumnRenamed("_rule", "rule")
    if on_error == "raise" and rejected.limit(1).count():
        example = rejected.select("_seq", "rule").first()
        raise RejectedRows(f"row with _seq {example['_seq']} breaks rule {example['rule']}")
    if on_error not in ("raise", "quarantine"):
        raise ValueError("on_error is 'raise' or 'quarantine'")
    return accepted, rejected


def append_rows(ds: Tables, table: str, rows: DataFrame, as_of, on_error: str = "quarantine",
                high_water: int | None = None) -> Admission:
    """Admit new ``rows`` (with ``_seq``) into ``table`` of the stored dataset ``ds``.

    ``high_water`` is the highest id ever handed out for the table (kept with
    a rebuilt snapshot); generated ids start after it as well.
    """
    stored = ds[table]
    cols = SCHEMAS[table].fieldNames()
    auto = AUTO_IDS.get(table)
    incoming = apply_defaults(rows, table, keep=("_seq",))
    exempt = {auto} if auto else set()
    df = _row_and_reference_rules(ds, table, incoming, as_of, exempt)
    # Keys given explicitly must not exist among stored rows (nor repeat in the batch).
    keys = _key_exprs(df, table)
    has_key = F.lit(True)
    for c in SPECS[table].key:
        has_key = has_key & F.col(c).isNotNull()
    knames = [f"_s{i}" for i in range(len(keys))]
    stored_keys = stored.select(*[k.alias(n) for k, n in zip(_key_exprs(stored, table), knames)]).distinct()
    clash = (df.where(has_key).select("_seq", *[k.alias(n) for k, n in zip(keys, knames)])
             .join(stored_keys, knames, "left_semi").select("_seq").withColumn("_clash", F.lit(True)))
    key_rule = "prefix_key" if SPECS[table].prefix_key else "primary_key"
    df = df.join(clash, "_seq", "left")
    df = _mark(df, F.coalesce(F.col("_clash"), F.lit(False)), key_rule).drop("_clash")
    if table == "appointments":
        df = _settle_claims(_stored_vials(df, stored, update=False),
                            {key_rule: keys, "vial_reuse": [F.col("BatchId"), F.col("VialId")]})
    else:
        df = _first_in_batch(df.where(has_key), keys, key_rule).unionByName(df.where(~has_key))
    accepted, rejected = _finish(df, on_error)
    if auto:
        accepted = _number_new_rows(accepted, stored, auto, high_water)
    accepted = accepted.select(*cols)
    return Admission(stored.select(*cols).unionByName(accepted), accepted, rejected)


def _number_new_rows(accepted: DataFrame, stored: DataFrame, id_col: str, high_water: int | None) -> DataFrame:
    """Consecutive ids in ``_seq`` order for rows without one.

    Numbering starts after the highest id stored or given in the batch, as an
    auto-increment counter would stand after the explicit ids.
    """
    from vaxflow.operators.ids import assign_ids

    given = accepted.where(F.col(id_col).isNotNull())
    missing = accepted.where(F.col(id_col).isNull())
    ids = stored.select(id_col).unionByName(given.select(id_col))
    start = max(ids.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_high")).first()["_high"], high_water or 0) + 1
    numbered = assign_ids(missing.drop(id_col), ["_seq"], start=start, id_col=id_col)
    return given.unionByName(numbered.select(*given.columns))


def update_rows(ds: Tables, table: str, changes: DataFrame, as_of, on_error: str = "quarantine") -> Admission:
    """Apply ``changes`` (key columns, ``_seq`` and the columns to set) to stored rows.

    A column present in ``changes`` is set, even to NULL. Keys that are not
    stored are rejected with rule 'missing_key', and a second change of one
    key in the batch with 'repeated_change'; keys cannot change here (use the
    rekey jobs). The vial rule compares with the stored table as it
    was before the batch, so two appointments cannot trade vials in one batch.
    """
    stored = ds[table]
    cols = SCHEMAS[table].fieldNames()
    key = list(SPECS[table].key)
    setting = [c for c in changes.columns if c not in key and c != "_seq"]
    base = stored.select(*cols).withColumn("_stored", F.lit(True))
    joined = changes.alias("c").join(base.alias("s"), key, "left")
    new = joined.select(*[F.col(f"c.{c}").alias(c) if c in setting else
                          (F.col(c) if c in key else F.col(f"s.{c}")).alias(c) for c in cols],
                        F.col("c._seq").alias("_seq"), F.col("s._stored").alias("_stored"))
    new = new.withColumn("_rule", F.when(F.col("_stored").isNull(), F.lit("missing_key"))).drop("_stored")
    df = _row_and_reference_rules(ds, table, new, as_of, set())
    if table == "appointments":
        df = _settle_claims(_stored_vials(df, stored, update=True),
                            {"repeated_change": [F.col(c) for c in key],
                             "vial_reuse": [F.col("BatchId"), F.col("VialId")]})
    else:
        df = _first_in_batch(df, [F.col(c) for c in key], "repeated_change")
    accepted, rejected = _finish(df, on_error)
    accepted = accepted.select(*cols)
    kept = stored.select(*cols).join(accepted.select(*key), key, "left_anti")
    return Admission(kept.unionByName(accepted), accepted, rejected)
