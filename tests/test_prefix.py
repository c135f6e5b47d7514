"""The split running sum equals a plain per-group window, also for a hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from vaxflow.functions.prefix import running_sum_before


def test_running_sum_matches_window(spark):
    # Made-up events: group 0 holds nine rows in ten; pairs of rows share an order value.
    rows = [(0 if i % 10 else i % 7, i // 2, i % 2, (i * 37) % 5 - 2) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, seq long, kind int, d int")
    got = running_sum_before(df, ["g"], ["seq", "kind"], "d", "s", ranges=16)
    w = Window.partitionBy("g").orderBy("seq", "kind").rowsBetween(Window.unboundedPreceding, -1)
    exp = df.withColumn("s", F.coalesce(F.sum("d").over(w), F.lit(0)))
    assert {(r.seq, r.kind): r.s for r in got.collect()} == {(r.seq, r.kind): r.s for r in exp.collect()}
