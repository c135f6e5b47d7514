"""Running sums per group that do not put a hot group into one task.

A window ``partitionBy(group).orderBy(order)`` sends every row of a group to a
single task. Here the order column is first cut into ranges at quantiles of
its values (a sketch, one small action), so one group spreads over as many
tasks as there are ranges. Each (group, range) is summed in order on its own,
the totals of earlier ranges of the same group are added (a window over at
most ``ranges`` rows per group), and the two parts give the running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_of(col: Column, bounds: list) -> Column:
    """Index of the range ``col`` falls in: the number of bounds at or below it."""
    out = F.lit(0)
    for b in bounds:
        out = out + F.when(col >= F.lit(b), 1).otherwise(0)
    return out


def range_bounds(df: DataFrame, col: str, ranges: int = 64) -> list:
    """Cut points splitting ``col`` into about ``ranges`` equally filled ranges."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    return sorted(set(df.approxQuantile(col, probs, 0.001)))


def running_sum_before(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                       ranges: int = 64, bounds: list | None = None) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over earlier rows of the same group.

    Rows are ordered by ``order``; the first order column is the one cut into
    ranges (at ``bounds`` when given), and rows equal in it stay in one range.
    """
    lead = order[0]
    if bounds is None:
        bounds = range_bounds(df, lead, ranges)
    cut = df.withColumn("_range", range_of(F.col(lead), bounds))
    within = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = cut.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    totals = cut.groupBy(*group, "_range").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [*group, "_range"], "left")
            .withColumn(out, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0)))
            .drop("_range", "_local", "_offset"))
