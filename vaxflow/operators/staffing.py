"""Find providers for upcoming appointments that have none.

An appointment needs someone on its center's staff who is free at its date and time of day. Staff may
work at several centers, so this is a matching for each moment: nobody twice, and no appointment left
empty while one of its candidates is free.

It is found in turns. Each center looks at some of its staff, those who are free and not also wanted by
a center with a lower id, and gives them to its waiting appointments one by one. Centers that still lack
someone look at four times as many in the next turn. So the rows of a turn follow the number of
appointments that wait, not the product of appointments and staff, and the number of turns grows with
the logarithm of a center's staff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxflow.functions.columns import date_lit, normalize_time
from vaxflow.functions.current import current_rows
from vaxflow.functions.prefix import running_sum_before
from vaxflow.plans.output import write_and_read
from vaxflow.sources.parquet import Tables

MOMENT = ["Date", "_time"]


def center_staff(t: Tables) -> DataFrame:
    """``CenterId, ProviderId, _since, _place``: known providers of each center, numbered from 0."""
    long_ago = F.lit("0001-01-01").cast("date")
    staff = (t["works_at"].join(t["providers"].select("ProviderId").distinct(), "ProviderId", "left_semi")
             .groupBy("CenterId", "ProviderId").agg(F.min(F.coalesce("StartDate", long_ago)).alias("_since"), F.lit(1).alias("_one")))
    return running_sum_before(staff, ["CenterId"], ["ProviderId"], "_one", "_place").drop("_one")


def _number(group: list[str], order: Column) -> Column:
    return F.row_number().over(Window.partitionBy(*group).orderBy(order))


def reassign_appointments(t: Tables, as_of, scratch: str, first_look: int = 32) -> DataFrame:
    """``AppointmentId, CenterId, Date, Time, NewProviderId`` for upcoming appointments without a known provider.

    Appointments without a valid time of day get nobody and keep nobody busy. The steps are written under
    ``scratch``. A center first looks at ``first_look`` of its staff, and as many as it has appointments
    waiting at that moment.
    """
    upcoming = (current_rows(t, "appointments").where(F.col("Date") > date_lit(as_of))
                .select("AppointmentId", "CenterId", "ProviderId", "Date", "Time", normalize_time(F.col("Time")).alias("_time")))
    known = t["providers"].select("ProviderId", F.lit(True).alias("_known")).distinct()
    upcoming = write_and_read(upcoming.join(known, "ProviderId", "left"), f"{scratch}/upcoming")
    staff = write_and_read(center_staff(t), f"{scratch}/staff")
    sizes = staff.groupBy("CenterId").agg(F.count("*").alias("_staff"))
    busy = upcoming.where("_known and _time is not null").select("ProviderId", *MOMENT).distinct()
    due = upcoming.where("_known is null")
    waiting = due.where("_time is not null").join(sizes, "CenterId").select("AppointmentId", "CenterId", *MOMENT, "_staff")
    given = t.spark.createDataFrame([], "AppointmentId long, NewProviderId long")
    turn, place = 0, ["CenterId", *MOMENT]
    while not waiting.isEmpty():
        looks = F.least(F.col("_staff"), (F.count("*") + first_look) * 4 ** turn)
        wanted = waiting.groupBy(*place, "_staff").agg(looks.alias("_looks"))
        # Each moment begins elsewhere in the list of staff, so that work is spread over all.
        begin = F.pmod(F.xxhash64(*MOMENT), F.col("_staff"))
        seen = wanted.select(*place, (F.col("_looks") == F.col("_staff")).alias("_all"),
                             F.explode(F.sequence(F.lit(0), F.col("_looks") - 1)).alias("_step"), begin.alias("_begin"), "_staff")
        free = (seen.withColumn("_place", (F.col("_begin") + F.col("_step")) % F.col("_staff")).join(staff, ["CenterId", "_place"])
                .where(F.col("_since") <= F.col("Date")).join(busy, ["ProviderId", *MOMENT], "left_anti"))
        offers = write_and_read(free.groupBy("ProviderId", *MOMENT).agg(F.min("CenterId").alias("CenterId")), f"{scratch}/offers-{turn}")
        chosen = write_and_read(
            waiting.withColumn("_n", _number(place, F.col("AppointmentId")))
            .join(offers.withColumn("_n", _number(place, F.xxhash64("ProviderId", *MOMENT))), [*place, "_n"])
            .select("AppointmentId", "ProviderId", *MOMENT), f"{scratch}/given-{turn}")
        given = given.unionByName(chosen.select("AppointmentId", F.col("ProviderId").alias("NewProviderId")))
        busy = busy.unionByName(chosen.select("ProviderId", *MOMENT))
        # Who has looked at all staff and found nobody free, also none that another center took, is done.
        hopeful = free.select(*place).unionByName(wanted.where("_looks < _staff").select(*place)).distinct()
        waiting = write_and_read(waiting.join(chosen, "AppointmentId", "left_anti").join(hopeful, place, "left_semi"),
                                 f"{scratch}/waiting-{turn}")
        turn += 1
    return due.join(given, "AppointmentId", "left").select("AppointmentId", "CenterId", "Date", "Time", "NewProviderId")
