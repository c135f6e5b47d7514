"""Read the raw vaccination tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vaxflow.plans.snapshot import exists, read_text
from vaxflow.sources.schema import LOG_SCHEMAS, SCHEMAS


def table_path(spark: SparkSession, base: str, table: str) -> str:
    """``<base>/<table>.parquet`` when that exists, else what ``<base>/<table>.link`` names, else ``<base>/<table>``.

    The store that holds ``base`` is asked, local or remote.
    """
    place = f"{base.rstrip('/')}/{table}"
    if exists(spark, f"{place}.parquet"):
        return f"{place}.parquet"
    return read_text(spark, f"{place}.link").strip() if exists(spark, f"{place}.link") else place


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one table with its declared schema, so nothing is inferred per file."""
    schema = SCHEMAS[table] if table in SCHEMAS else LOG_SCHEMAS[table]
    return spark.read.schema(schema).parquet(table_path(spark, base, table))


class Tables:
    """Lazy ``name -> DataFrame`` mapping over a folder of table files.

    A table is read only when a job asks for it, so a report touching four
    tables scans four files. Entries can be replaced to run a job over other
    DataFrames, for example an accepted snapshot.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 frames: dict[str, DataFrame] | None = None, current: frozenset[str] = frozenset()):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._read: dict[str, DataFrame] = {}
        # Versioned tables known to hold only current rows (one per key), such
        # as an accepted snapshot; jobs then skip the reduction to current rows.
        self.current = frozenset(current)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if name not in self._read:
            if self.base is None:
                raise KeyError(name)
            self._read[name] = read_table(self.spark, self.base, name)
        return self._read[name]

    def stored(self, name: str) -> DataFrame | str:
        """The path of a table that is read as stored, else its DataFrame."""
        return self._frames[name] if name in self._frames else table_path(self.spark, self.base, name)

    def __contains__(self, name: str) -> bool:
        return name in self._frames or self.base is not None

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped for other DataFrames (of all versions)."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base, merged, self.current - set(frames))

    def with_current(self, **frames: DataFrame) -> "Tables":
        """A copy with versioned tables swapped for DataFrames of their current rows."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base, merged, self.current | set(frames))

    def is_current(self, name: str) -> bool:
        return name in self.current

    def names(self) -> Iterable[str]:
        return SCHEMAS.keys()


def load_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)
