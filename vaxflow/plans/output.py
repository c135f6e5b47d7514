"""Output folders for jobs that write results.

Jobs write to a folder the caller names. When none is named, a fresh folder is
made under ``vaxflow.output.dir`` if the session sets it, else under the
session's shared checkpoint folder, so results never land on one machine's
local disk of a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vaxflow.session import checkpoint_dir


# Settings for the time of one written step. Python workers get rows in batches of a few megabytes, as
# ten thousand long texts or lists at once would take a large part of an executor's memory.
STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                 "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("vaxflow.output.dir", None)
    return root.rstrip("/") if root else checkpoint_dir(spark).rstrip("/") + "/vaxflow-output"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return what was written.

    Spark knows the size of a stored table, so joins send a small one to the other side's rows.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return what was written.

    Later steps read the written table, so Spark may drop the shuffle files of this one as soon as
    it ends. Jobs of many steps then need disk for one step at a time.
    """
    conf = df.sparkSession.conf
    before = {key: conf.get(key) for key in STEP_SETTINGS}
    for key, value in STEP_SETTINGS.items():
        conf.set(key, value)
    try:
        return store(df, path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
