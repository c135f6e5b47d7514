"""Keyed tables that streaming jobs write to, on plain Parquet.

Parquet has no MERGE, so a keyed table is a log: each micro-batch appends its
rows in a folder named by the batch, reads keep the highest version per key,
and a compaction now and then folds the log into a new base version. Writes
cost what a batch holds, and keeping the highest version makes replaying a
micro-batch after a failure harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxflow.functions.current import latest_per_key
from vaxflow.plans.snapshot import exists, write_once


class VersionLog:
    """A keyed table kept as a compacted base plus per-micro-batch change folders.

    ``append(rows, batch_id)`` writes the batch's rows under
    ``changes/batch_id=<id>`` once (a replayed batch finds the folder there and
    the rows are the same): a micro-batch costs what it writes, whatever the
    table's size. Every ``compact_every`` batches the base and the newer
    changes are reduced to the highest version per key and written as
    ``base/v=<id>``; the ``_BASE`` pointer moves only after that write is
    complete. Reading reduces the current base and the changes after it.
    Superseded versions are left in place for readers still using them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str], version: str,
                 compact_every: int = 10):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.version = version
        self.compact_every = compact_every

    def _base_id(self) -> int:
        from vaxflow.plans.snapshot import read_text

        pointer = f"{self.path}/_BASE"
        return int(read_text(self.spark, pointer).strip()) if exists(self.spark, pointer) else -1

    def _changes_after(self, base_id: int, upto: int | None = None) -> DataFrame:
        folder = f"{self.path}/changes"
        if not exists(self.spark, folder):
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        df = self.spark.read.schema(stored).parquet(folder).where(F.col("batch_id") > base_id)
        if upto is not None:
            df = df.where(F.col("batch_id") <= upto)
        return df.drop("batch_id")

    def _base(self, base_id: int) -> DataFrame:
        if base_id < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/base/v={base_id}")

    def table(self) -> DataFrame:
        base_id = self._base_id()
        return latest_per_key(self._base(base_id).unionByName(self._changes_after(base_id)), self.key, self.version)

    def current_of(self, keys: DataFrame, before_batch: int) -> DataFrame:
        """Current rows of the keys in ``keys``, as of the end of batch ``before_batch - 1``.

        The keys are semi-joined before the per-key reduction, so only their
        versions are shuffled.
        """
        base_id = self._base_id()
        if base_id >= before_batch:
            raise RuntimeError(f"base already folds in batch {base_id}; cannot read state before {before_batch}")
        rows = self._base(base_id).unionByName(self._changes_after(base_id, before_batch - 1))
        return latest_per_key(rows.join(keys, self.key, "left_semi"), self.key, self.version)

    def lookup(self, keys: DataFrame, on: list[str]) -> DataFrame:
        """Current rows whose ``on`` columns match a row of ``keys`` (semi-joined before reducing)."""
        base_id = self._base_id()
        rows = self._base(base_id).unionByName(self._changes_after(base_id))
        return latest_per_key(rows.join(keys.select(*on).distinct(), on, "left_semi"), self.key, self.version)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        from vaxflow.plans.snapshot import _write_text

        fresh = latest_per_key(rows.select(*self.schema.fieldNames()), self.key, self.version)
        write_once(fresh, f"{self.path}/changes/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            base_id = self._base_id()
            if base_id < batch_id:
                merged = latest_per_key(self._base(base_id).unionByName(self._changes_after(base_id, batch_id)),
                                        self.key, self.version)
                write_once(merged, f"{self.path}/base/v={batch_id}")
                _write_text(self.spark, f"{self.path}/_BASE", str(batch_id))
