"""Drop lines that many documents repeat, keeping each in one document.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased. Keys of at least ``min_chars`` code points that at least ``min_docs``
documents hold lose all their lines, except in the largest ``doc_id`` that holds
them.

What is known about line keys lives in a :class:`LineIndex`: levels of sorted runs,
each a Parquet folder of ``(k1, k2, n_docs, keeper)``. A new batch of documents is
reduced to one row for each key, merge-anti-joined with the runs to leave out keys
on which it can change nothing, and added as a run of its own. When a level holds
``fanout`` runs, they are compacted into one run of the next level. Batches are
taken from the largest ids down, so a key that is frequent early on costs later
batches nothing.

Defined results: a NULL or empty text is one empty line and stays as it is; rows are
documents, so rows that repeat a ``doc_id`` count as several documents and keep or
lose a line together; a NULL ``doc_id`` is below all others; an empty table gives an
empty result; other columns are left alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.words import BLANKS, texts_of
from vaxflow.plans.output import fresh_output_dir, write_and_read

KEY = ["k1", "k2"]
RUN_SCHEMA = "k1 long, k2 long, n_docs long, keeper long"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit key of a line, or None when the line is too short to count."""
    text = line.strip(BLANKS).lower()
    if len(text) < min_chars or len(text.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(text)


def line_keys(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """The distinct line keys of each document: ``doc_id, k1, k2``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [], []
            for text in texts_of(batch.column("text")):
                own = {key for key in (line_key(line, min_chars) for line in text.split(b"\n")) if key}
                found.append(b"".join(own))
                counts.append(len(own))
            pairs = np.frombuffer(b"".join(found), dtype="<i8").reshape(-1, 2)
            rows = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["doc_id", *KEY])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "doc_id long, k1 long, k2 long")


class LineIndex:
    """Levelled sorted runs of line keys under one folder of the shared file system."""

    def __init__(self, spark: SparkSession, root: str, min_docs: int = 3, fanout: int = 3):
        self.spark, self.root, self.min_docs, self.fanout = spark, root, min_docs, fanout
        self.levels: list[list[str]] = []
        self._written = 0

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(*paths)

    def _write(self, rows: DataFrame) -> str:
        path = f"{self.root}/run-{self._written:05d}"
        self._written += 1
        write_and_read(rows.sortWithinPartitions(*KEY), path)
        return path

    def add(self, lines: DataFrame) -> None:
        """Add a batch of documents, given as the result of :func:`line_keys`."""
        own = lines.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        if self.levels:
            settled = self._read([path for level in self.levels for path in level]).where(
                F.col("n_docs") >= self.min_docs).withColumnRenamed("keeper", "settled_keeper").drop("n_docs")
            own = own.join(settled, [*(own[k] == settled[k] for k in KEY),
                                     F.coalesce(own["keeper"] <= settled["settled_keeper"], own["keeper"].isNull())],
                           "left_anti")
        self._place(self._write(own), 0)

    def _place(self, path: str, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            merged = self._write(self._merged(self.levels[level]))
            self.levels[level] = []
            self._place(merged, level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def repeated(self) -> DataFrame:
        """Keys that enough documents hold, with the document that keeps them."""
        return self._merged([path for level in self.levels for path in level]).where(F.col("n_docs") >= self.min_docs)


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4,
                fanout: int = 3) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus three columns.

    ``n_lines`` counts the lines before, ``n_dropped`` those taken out, and
    ``kept_sha256`` is the digest of the text that stays.
    """
    spark = docs.sparkSession
    root = fresh_output_dir(spark, "line-index")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = (high - low) // batches + 1 if high is not None else 1
    # The keys are found once and kept by batch; the last batch also takes documents without an id.
    batch = F.coalesce(F.floor((F.lit(high) - F.col("doc_id")) / F.lit(width)), F.lit(batches - 1)).cast("int")
    line_keys(docs, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{root}/lines")
    lines = spark.read.schema("doc_id long, k1 long, k2 long, batch int").parquet(f"{root}/lines")

    index = LineIndex(spark, f"{root}/runs", min_docs, fanout)
    for number in range(batches):
        index.add(lines.where(F.col("batch") == number).drop("batch"))

    # Written first, so that Spark can split the lines of a very frequent key over several tasks.
    repeated = write_and_read(index.repeated(), f"{root}/repeated")
    doomed = (lines.join(repeated, KEY)
              .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
              .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("k1").alias("_doomed")))
    joined = docs.join(doomed, docs["doc_id"].eqNullSafe(doomed["_doc"]), "left").drop("_doc")
    return _without_doomed(joined, docs, min_chars)


def _without_doomed(joined: DataFrame, docs: DataFrame, min_chars: int) -> DataFrame:
    names = docs.columns

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("text")
            texts, counts, dropped, digests = [], [], [], []
            for text, keys in zip(texts_of(given), batch.column("_doomed").to_pylist(), strict=True):
                lines = text.split(b"\n")
                kept = lines
                if keys:
                    gone = {key.to_bytes(8, "little", signed=True) for key in keys}
                    kept = [line for line in lines if (line_key(line, min_chars) or b"")[:8] not in gone]
                stays = b"\n".join(kept)
                texts.append(stays.decode("utf-8", "replace"))
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
                digests.append(hashlib.sha256(stays).hexdigest())
            text = pa.array([new if old else None for new, old in zip(texts, given.is_valid().to_pylist(), strict=True)],
                            pa.string())
            columns = [text if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests, pa.string())],
                [*names, "n_lines", "n_dropped", "kept_sha256"])

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return joined.mapInArrow(drop, f"{kinds}, n_lines long, n_dropped long, kept_sha256 string")


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document, and the digest of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", "kept_sha256")
