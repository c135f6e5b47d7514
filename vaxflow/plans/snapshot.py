"""Versioned table snapshots with atomic publication.

A snapshot is a folder holding one Parquet folder per table. For a table that a
change left alone it holds a small file instead, ``<table>.link``, with the path of the
stored table, so a change of a few rows doesn't copy a whole dataset. Tables are
written under a hidden staging folder; only when every table is complete is
the folder renamed to its final name and a ``_CURRENT`` pointer written next
to it, so readers of the pointer never see a half-written snapshot. Old
snapshots are left in place for readers still using them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a complete copy is already there; never delete.

    The rows go to a fresh folder next to the target (under ``_attempts``,
    which readers skip) and are renamed into place. A replayed step whose
    folder already exists leaves it as it is. Returns whether it wrote; a
    rename that fails raises an error, so that no caller goes on without the rows.
    """
    spark = df.sparkSession
    if exists(spark, path):
        return False
    parent, name = path.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(attempt)
    fs, src = _fs(spark, attempt)
    _, dst = _fs(spark, path)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {attempt} to {path}")
    return True


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (never an input)."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def new_snapshot_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def publish_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame | str],
                     name: str | None = None) -> str:
    """Write ``tables`` as a new snapshot under ``root`` and make it current.

    A table given as a path stays where it is; the snapshot links to it. Returns the snapshot folder. Each table is written by its own Spark job;
    a failure leaves only an unpublished staging folder behind.
    """
    name = name or new_snapshot_name()
    root = root.rstrip("/")
    staging = f"{root}/_staging-{name}"
    for table, df in tables.items():
        if isinstance(df, str):
            fs, place = _fs(spark, df)
            _write_text(spark, f"{staging}/{table}.link", fs.makeQualified(place).toString())
        else:
            df.write.mode("errorifexists").parquet(f"{staging}/{table}")
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, f"{root}/{name}")
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish snapshot {name} under {root}")
    _write_text(spark, f"{root}/_CURRENT", name)
    return f"{root}/{name}"


def current_snapshot(spark: SparkSession, root: str) -> str:
    """Folder of the snapshot the ``_CURRENT`` pointer names."""
    return f"{root.rstrip('/')}/{read_text(spark, root.rstrip('/') + '/_CURRENT').strip()}"
