"""Where vials lie, which appointments get them, and which to move.

A vial is a pair of ``VialId`` and ``BatchId``. The log of transfers says where it lies: at the
center its latest move took it to, or in the central store (``CenterId`` NULL) without one.
Vials are handed out by number: the n-th appointment of a center and season gets its n-th free
vial. The numbering is split into ranges, so a center with a large share of all appointments or
vials spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxflow.functions.columns import date_lit, season_of, to_date
from vaxflow.functions.current import current_rows
from vaxflow.functions.prefix import running_sum_before
from vaxflow.sources.parquet import Tables

VIAL = ["VialId", "BatchId"]


def vial_places(t: Tables, as_of) -> DataFrame:
    """Every vial once: ``VialId, BatchId, CenterId, Year, Formulation, Used``.

    ``CenterId`` is where it lies at the start of ``as_of`` (UTC). A vial is used when any current
    appointment names it.
    """
    midnight = dt.datetime.combine(to_date(as_of), dt.time(), dt.timezone.utc)
    places = (t["vial_transfers"].where(F.col("MovedAt") < F.lit(midnight)).groupBy(*VIAL)
              .agg(F.max(F.struct("MovedAt", "TransferId", "CenterId"))["CenterId"].alias("CenterId")))
    used = (current_rows(t, "appointments").where("VialId is not null and BatchId is not null")
            .select(*VIAL).distinct().withColumn("Used", F.lit(True)))
    return (t["vaccines"].select(*VIAL).distinct().join(places, VIAL, "left").join(used, VIAL, "left")
            .join(t["batches"].select("BatchId", "Year", "Formulation"), "BatchId", "left")
            .select(*VIAL, "CenterId", "Year", "Formulation", F.coalesce("Used", F.lit(False)).alias("Used")))


def center_vial_stock(t: Tables, as_of) -> DataFrame:
    """Vials held, used and remaining per center, season and formulation."""
    return (vial_places(t, as_of).groupBy("CenterId", "Year", "Formulation")
            .agg(F.count("*").alias("StockVials"), F.count_if("Used").alias("UsedVials"))
            .withColumn("RemainingVials", F.col("StockVials") - F.col("UsedVials")))


def _numbered(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``df`` with ``Number``: how many rows of its group come before each row."""
    return running_sum_before(df.withColumn("_one", F.lit(1)), group, order, "_one", "Number").drop("_one")


def _free_vials(places: DataFrame) -> DataFrame:
    return places.where(~F.col("Used")).withColumn("_order", F.xxhash64(*VIAL))


def allocate_vials(t: Tables, as_of, places: DataFrame | None = None) -> DataFrame:
    """A free vial of the season, lying at the center, for each upcoming appointment without one.

    Earlier appointments go first. Appointments that get no vial, or name no center, have
    ``HasVial`` false. ``places`` is the result of ``vial_places`` when the caller has it written.
    """
    due = (current_rows(t, "appointments").where((F.col("Date") > date_lit(as_of)) & F.col("VialId").isNull())
           .select("AppointmentId", "CenterId", "Date", season_of(F.col("Date")).alias("Year"),
                   F.unix_date("Date").alias("_day")))
    free = _free_vials(vial_places(t, as_of) if places is None else places).where("CenterId is not null")
    given = _numbered(free, ["CenterId", "Year"], ["_order", *VIAL]).select(*VIAL, "CenterId", "Year", "Number")
    placed = _numbered(due.where("CenterId is not null"), ["CenterId", "Year"], ["_day", "AppointmentId"])
    columns = ["AppointmentId", "CenterId", "Date", F.col("VialId").isNotNull().alias("HasVial"), *VIAL]
    nowhere = due.where("CenterId is null").select(
        "AppointmentId", "CenterId", "Date", F.lit(False).alias("HasVial"), *[F.lit(None).cast("long").alias(c) for c in VIAL])
    return placed.join(given, ["CenterId", "Year", "Number"], "left").select(*columns).unionByName(nowhere)


def plan_vial_moves(t: Tables, as_of, places: DataFrame, allocation: DataFrame) -> DataFrame:
    """Moves of unused vials of this season to centers whose appointments lack one.

    ``places`` and ``allocation`` are the results of ``vial_places`` and ``allocate_vials``. The
    n-th appointment without a vial is served by the n-th vial that no appointment got.
    """
    day = to_date(as_of)
    season = day.year if day.month >= 9 else day.year - 1
    lacking = (allocation.where(~F.col("HasVial") & (season_of(F.col("Date")) == season))
               .join(t["centers"].select("CenterId").distinct(), "CenterId", "left_semi")
               .select("AppointmentId", F.col("CenterId").alias("ToCenterId")))
    surplus = (_free_vials(places).where(F.col("Year") == season)
               .join(allocation.where("HasVial").select(*VIAL), VIAL, "left_anti"))
    return (_numbered(surplus, [], ["_order", *VIAL]).join(_numbered(lacking, [], ["AppointmentId"]), "Number")
            .select(*VIAL, F.col("CenterId").alias("FromCenterId"), "ToCenterId"))


# ------------------------------------------------------------ expected results

CENTER_VIAL_STOCK_SQL = """
WITH {ctes},
moves AS (SELECT VialId, BatchId, CenterId FROM vial_transfers WHERE MovedAt < TIMESTAMPTZ '{midnight}'
  QUALIFY row_number() OVER (PARTITION BY VialId, BatchId ORDER BY MovedAt DESC, TransferId DESC) = 1),
vials AS (SELECT DISTINCT VialId, BatchId FROM vaccines),
used AS (SELECT DISTINCT VialId, BatchId, 1 AS u FROM cur_appt WHERE VialId IS NOT NULL AND BatchId IS NOT NULL)
SELECT m.CenterId, b.Year, b.Formulation, count(*), count(u), count(*) - count(u)
FROM vials v LEFT JOIN moves m USING (VialId, BatchId) LEFT JOIN used USING (VialId, BatchId)
LEFT JOIN batches b ON b.BatchId = v.BatchId
GROUP BY ALL
"""

# Which appointments get a vial; which vial each gets is open.
SERVED_APPOINTMENTS_SQL = """
WITH {ctes},
moves AS (SELECT VialId, BatchId, CenterId FROM vial_transfers WHERE MovedAt < TIMESTAMPTZ '{midnight}'
  QUALIFY row_number() OVER (PARTITION BY VialId, BatchId ORDER BY MovedAt DESC, TransferId DESC) = 1),
free AS (SELECT m.CenterId, b.Year, count(*) AS n
  FROM (SELECT DISTINCT VialId, BatchId FROM vaccines) v JOIN moves m USING (VialId, BatchId)
  JOIN batches b ON b.BatchId = v.BatchId
  WHERE NOT EXISTS (SELECT 1 FROM cur_appt a WHERE a.VialId = v.VialId AND a.BatchId = v.BatchId)
  GROUP BY ALL),
due AS (SELECT AppointmentId, CenterId, Date, year(Date) - (month(Date) < 9)::INT AS Year FROM cur_appt
  WHERE Date > {as_of} AND VialId IS NULL)
SELECT AppointmentId, d.CenterId, Date, coalesce(
  row_number() OVER (PARTITION BY d.CenterId, d.Year ORDER BY Date, AppointmentId) <= n, false)
FROM due d LEFT JOIN free f ON f.CenterId = d.CenterId AND f.Year = d.Year
"""
