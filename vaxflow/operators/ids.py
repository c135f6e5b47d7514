"""Consecutive ids in arrival order without funnelling rows through one task.

``row_number()`` over an unpartitioned window would sort every row in a single
task. Instead rows are range-partitioned on the order columns and sorted within
each partition; a row's position inside its partition comes from
``monotonically_increasing_id`` (which counts rows in processing order), the
partition sizes are prefix-summed over a table with one row per partition,
and the sum is added back. The numbered rows are checkpointed so that both
passes see the same partitioning, even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxflow.session import checkpoint_dir


def assign_ids(rows: DataFrame, order_cols: list[str], start: int = 1, id_col: str = "NewId",
               partitions: int | None = None) -> DataFrame:
    """``rows`` with ``id_col`` = start + position - 1 in ``order_cols`` order.

    The order columns must identify a row, so that the numbering does not
    depend on how the data is split.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    numbered = (ranged.select("*", F.spark_partition_id().alias("_part"),
                              F.monotonically_increasing_id().alias("_mono"))
                .withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
                .drop("_mono")
                .checkpoint())
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a size bound fixed by the partition count.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, F.lit(start).cast("long") + F.col("_offset") + F.col("_pos"))
            .drop("_part", "_pos", "_offset"))
