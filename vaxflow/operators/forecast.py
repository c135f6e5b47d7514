"""Daily appointment demand per center for the weeks after ``as_of``.

Flu vaccination repeats with the season, so a day's demand is estimated from
the same weekday 52, 104 and 156 weeks earlier (averaged over the years that
have history), scaled by the center's recent trend: its appointments in the
8 weeks before ``as_of`` against the same 8 weeks one year earlier. Bookings
already on the calendar are a floor. Everything is shifted and aggregated
per (center, day), so the work is one pass over the history with no cross
join; the horizon only bounds which shifted rows are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxflow.functions.columns import to_date
from vaxflow.functions.current import current_rows
from vaxflow.sources.parquet import Tables

YEAR_WEEKS = 364  # 52 weeks: same weekday one year earlier
LAGS = (1, 2, 3)
TREND_DAYS = 56


def appointment_demand_forecast(t: Tables, as_of, horizon_days: int = 28) -> DataFrame:
    """CenterId, Date, Booked, Baseline, Trend and Forecast for each day after ``as_of``."""
    day = to_date(as_of)
    first, last = day + dt.timedelta(days=1), day + dt.timedelta(days=horizon_days)
    appts = (current_rows(t, "appointments").where(F.col("Date").isNotNull())
             .join(t["centers"].select("CenterId"), "CenterId", "left_semi"))
    daily = appts.groupBy("CenterId", "Date").agg(F.count(F.lit(1)).alias("n"))
    history = daily.where(F.col("Date") <= F.lit(day))
    lag = F.explode(F.array(*[F.lit(k) for k in LAGS])).alias("_k")
    shifted = (history.select("CenterId", "Date", "n", lag)
               .withColumn("Date", F.date_add("Date", F.col("_k") * YEAR_WEEKS))
               .where(F.col("Date").between(F.lit(first), F.lit(last))))
    # A year counts when the center was already open on the day one of the lags points at.
    opened = history.groupBy("CenterId").agg(F.min("Date").alias("_first"))
    years = F.least(F.lit(len(LAGS)), F.floor(F.datediff("Date", "_first") / YEAR_WEEKS))
    baseline = (shifted.groupBy("CenterId", "Date").agg(F.sum("n").alias("_n")).join(opened, "CenterId")
                .select("CenterId", "Date", (F.col("_n") / years).alias("Baseline")))
    recent_from = day - dt.timedelta(days=TREND_DAYS - 1)
    window_now = F.col("Date").between(F.lit(recent_from), F.lit(day))
    window_then = F.col("Date").between(F.lit(recent_from - dt.timedelta(days=YEAR_WEEKS)),
                                        F.lit(day - dt.timedelta(days=YEAR_WEEKS)))
    trend = (history.groupBy("CenterId")
             .agg(F.sum(F.when(window_now, F.col("n")).otherwise(0)).alias("_now"),
                  F.sum(F.when(window_then, F.col("n")).otherwise(0)).alias("_then"))
             .select("CenterId", F.least(F.greatest((F.col("_now") + 1) / (F.col("_then") + 1), F.lit(0.5)),
                                         F.lit(2.0)).alias("Trend")))
    booked = (daily.where(F.col("Date").between(F.lit(first), F.lit(last)))
              .select("CenterId", "Date", F.col("n").alias("Booked")))
    return (baseline.join(booked, ["CenterId", "Date"], "full_outer")
            .join(trend, "CenterId", "left")
            .select("CenterId", "Date", F.coalesce("Booked", F.lit(0)).cast("long").alias("Booked"),
                    F.coalesce("Baseline", F.lit(0.0)).alias("Baseline"),
                    F.coalesce("Trend", F.lit(1.0)).alias("Trend"))
            .withColumn("Forecast", F.greatest(F.col("Baseline") * F.col("Trend"), F.col("Booked").cast("double"))))


def vial_stock_outlook(t: Tables, as_of, horizon_days: int = 28, share_days: int = 56) -> DataFrame:
    """Remaining vials per formulation against the doses expected in the coming weeks.

    Expected doses are the total demand forecast over the horizon, split by
    each formulation's share of the doses given in the ``share_days`` before
    ``as_of`` (by the batch's formulation code as stored). Remaining vials
    are summed over batches that are not expired and whose formulation exists. WeeksOfCover is remaining vials
    over expected doses per week; NULL when none are expected.
    """
    from vaxflow.operators.changes import is_expired
    from vaxflow.operators.views import batch_vial_usage

    day = to_date(as_of)
    stock = (batch_vial_usage(t).where(~is_expired(F.col("Year"), day)).groupBy("Formulation")
             .agg(F.sum(F.col("StockVials") - F.col("UsedVials")).alias("RemainingVials")))
    # Two totals, one number each, come back to the driver.
    demand = appointment_demand_forecast(t, as_of, horizon_days).agg(F.sum("Forecast")).first()[0] or 0.0
    recent = (current_rows(t, "appointments")
              .where(F.col("Date").between(F.lit(day - dt.timedelta(days=share_days)), F.lit(day - dt.timedelta(days=1))))
              .where(F.col("BatchId").isNotNull()).select("BatchId"))
    batches = t["batches"].select("BatchId", "Formulation")
    per_form = recent.join(batches, "BatchId").groupBy("Formulation").agg(F.count(F.lit(1)).alias("_n"))
    total = per_form.agg(F.sum("_n")).first()[0] or 0
    share = F.col("_n") / F.lit(total) if total else F.lit(0.0)
    expected = per_form.select("Formulation", share.alias("Share"),
                               (share * F.lit(float(demand))).alias("ExpectedDoses"))
    weeks = horizon_days / 7.0
    return (stock.join(expected, "Formulation", "left")
            .select("Formulation", "RemainingVials", F.coalesce("Share", F.lit(0.0)).alias("Share"),
                    F.coalesce("ExpectedDoses", F.lit(0.0)).alias("ExpectedDoses"))
            .withColumn("WeeksOfCover", F.when(F.col("ExpectedDoses") > 0,
                                               F.col("RemainingVials") / (F.col("ExpectedDoses") / weeks))))


# Expected-result SQL (DuckDB) for the two queries above; see vaxflow.functions.sql.render.
APPOINTMENT_DEMAND_FORECAST_SQL = """
WITH {ctes},
daily AS (SELECT CenterId, Date, count(*) AS n FROM cur_appt
          WHERE Date IS NOT NULL AND CenterId IN (SELECT CenterId FROM centers) GROUP BY CenterId, Date),
hist AS (SELECT * FROM daily WHERE Date <= {as_of}),
shifted AS (SELECT CenterId, CAST(Date + INTERVAL (364 * k) DAY AS DATE) AS Date, n
            FROM hist, (VALUES (1), (2), (3)) lags(k)),
opened AS (SELECT CenterId, min(Date) AS first FROM hist GROUP BY CenterId),
baseline AS (SELECT s.CenterId, s.Date, sum(n) / least(3, floor((s.Date - o.first) / 364)) AS Baseline
             FROM shifted s JOIN opened o ON s.CenterId = o.CenterId
             WHERE s.Date BETWEEN {as_of} + 1 AND {as_of} + {horizon} GROUP BY s.CenterId, s.Date, o.first),
trend AS (SELECT CenterId, least(greatest(
            (coalesce(sum(n) FILTER (WHERE Date BETWEEN {as_of} - 55 AND {as_of}), 0) + 1.0)
            / (coalesce(sum(n) FILTER (WHERE Date BETWEEN {as_of} - 55 - 364 AND {as_of} - 364), 0) + 1.0),
            0.5), 2.0) AS Trend FROM hist GROUP BY CenterId),
booked AS (SELECT CenterId, Date, n AS Booked FROM daily WHERE Date BETWEEN {as_of} + 1 AND {as_of} + {horizon}),
j AS (SELECT coalesce(b.CenterId, k.CenterId) AS CenterId, coalesce(b.Date, k.Date) AS Date,
             coalesce(k.Booked, 0) AS Booked, coalesce(b.Baseline, 0.0) AS Baseline
      FROM baseline b FULL OUTER JOIN booked k ON b.CenterId = k.CenterId AND b.Date = k.Date)
SELECT j.CenterId, j.Date, j.Booked, j.Baseline, coalesce(t.Trend, 1.0) AS Trend,
       greatest(j.Baseline * coalesce(t.Trend, 1.0), j.Booked) AS Forecast
FROM j LEFT JOIN trend t ON j.CenterId = t.CenterId
"""

VIAL_STOCK_OUTLOOK_SQL = """
WITH {ctes},
stock AS (SELECT BatchId, count(DISTINCT VialId) AS n FROM vaccines GROUP BY BatchId),
used AS (SELECT BatchId, count(DISTINCT VialId) AS n FROM cur_appt WHERE VialId IS NOT NULL GROUP BY BatchId),
rem AS (SELECT b.Formulation, sum(coalesce(stock.n, 0) - coalesce(used.n, 0)) AS RemainingVials
        FROM batches b JOIN formulations f ON b.Formulation = f.Formulation
        LEFT JOIN stock ON stock.BatchId = b.BatchId LEFT JOIN used ON used.BatchId = b.BatchId
        WHERE NOT coalesce(b.Year BETWEEN 1901 AND year({as_of}) - 2, false) GROUP BY b.Formulation),
fc AS ({forecast}),
demand AS (SELECT coalesce(sum(Forecast), 0.0) AS d FROM fc),
per AS (SELECT b.Formulation, count(*) AS n FROM cur_appt a JOIN batches b ON a.BatchId = b.BatchId
        WHERE a.Date BETWEEN {as_of} - {share_days} AND {as_of} - 1 GROUP BY b.Formulation),
shares AS (SELECT Formulation, n / (SELECT sum(n) FROM per) AS Share FROM per)
SELECT r.Formulation, CAST(r.RemainingVials AS BIGINT) AS RemainingVials, coalesce(s.Share, 0.0) AS Share,
       coalesce(s.Share * (SELECT d FROM demand), 0.0) AS ExpectedDoses,
       CASE WHEN coalesce(s.Share * (SELECT d FROM demand), 0.0) > 0
            THEN r.RemainingVials / (s.Share * (SELECT d FROM demand) / ({horizon} / 7.0)) END AS WeeksOfCover
FROM rem r LEFT JOIN shares s ON r.Formulation = s.Formulation
"""
