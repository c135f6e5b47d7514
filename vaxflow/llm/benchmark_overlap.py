"""Find benchmark passages inside training documents by winnowed fingerprints.

Texts are cut into lower-cased words of letters and digits. A benchmark item's
windows are its runs of ``window`` (10) words; an item of fewer words is one window.
Every word of a document inside an occurrence of any window counts as hit.

Winnowing: of the ``gram``-word hashes inside a window, the smallest one is its
fingerprint. It depends on the window's words only, so a span of ``window`` words that a
document shares with an item always has the same fingerprint on both sides. Documents
keep only windows whose fingerprint occurs in the benchmark, tested against a bit filter
of fixed size, and those are extended to hashes of the whole window and joined. Items
shorter than a window are their own fingerprint. The filter only saves work: when a
large benchmark fills it, more windows reach the join and the result stays the same.

Defined results: NULL and empty texts have no words and no hits; an item without words
has no windows; an item with a NULL ``item_id`` marks words but is not listed; repeated
items count once; each row of ``docs`` gets a row of its own, also with a repeated or
NULL ``doc_id``; empty tables give no hits; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxflow.llm.words import alnum_words, gram_hashes, list_column, texts_of, word_hashes
from vaxflow.plans.output import fresh_output_dir, write_and_read

WINDOWS = "starts array<int>, sizes array<int>, hashes array<long>, prints array<long>"


class BitFilter:
    """A set of hashes, reduced to one bit each in a table of ``2 ** bits`` bits."""

    def __init__(self, words: np.ndarray, bits: int):
        self.words, self.shift = words, np.uint64(64 - bits)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> self.shift
        return (self.words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    @staticmethod
    def build(hashes: DataFrame, name: str, bits: int) -> "BitFilter":
        """Spark sets the bits; the driver gets ``2 ** (bits - 6)`` numbers at most."""
        place = F.shiftrightunsigned(name, 64 - bits)
        rows = (hashes.groupBy(F.shiftrightunsigned(place, 6).alias("word"))
                .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({name}, {64 - bits}) & 63 as int))"))
                     .alias("bits")).collect())
        words = np.zeros(1 << (bits - 6), dtype=np.uint64)
        for row in rows:
            words[row["word"]] = row["bits"] & 0xFFFFFFFFFFFFFFFF
        return BitFilter(words, bits)


def text_windows(hashes: np.ndarray, window: int, gram: int, short: list[int],
                 known: BitFilter | None) -> list[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """Windows of one text as ``(starts, size, hashes, fingerprints)`` for each size.

    With ``known``, only those whose fingerprint is in the filter.
    """
    found = []
    for size in [*short, window]:
        if len(hashes) < size:
            continue
        if size < window:
            prints = gram_hashes(hashes, size)
        else:
            grams = gram_hashes(hashes, gram)
            count = len(hashes) - window + 1
            prints = grams[:count]
            for shift in range(1, window - gram + 1):
                prints = np.minimum(prints, grams[shift:shift + count])
        starts = np.nonzero(known.has(prints))[0] if known else np.arange(len(prints))
        if len(starts):
            whole = prints if size < window else gram_hashes(hashes, window)
            found.append((starts, size, whole[starts], prints[starts]))
    return found


def _scan(texts: DataFrame, id_column: str, window: int, gram: int, short: list[int] | None,
          filter_words: np.ndarray | None, bits: int) -> DataFrame:
    """``id, n_words`` and the windows of each text; ``short`` None: each text sets its own."""
    shared = texts.sparkSession.sparkContext.broadcast(filter_words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BitFilter(shared.value, bits) if shared.value is not None else None
        for batch in batches:
            n_words, counts, parts = [], [], []
            for text in texts_of(batch.column("text")):
                hashes = word_hashes(alnum_words(text))
                sizes = short if short is not None else [len(hashes)] if 0 < len(hashes) < window else []
                found = text_windows(hashes, window, gram, sizes, known)
                n_words.append(len(hashes))
                counts.append(sum(len(part[0]) for part in found))
                parts += found
            join = lambda arrays, kind: np.concatenate([np.empty(0, kind), *arrays]).astype(kind)
            columns = [join([p[0] for p in parts], np.int32),
                       join([np.full(len(p[0]), p[1]) for p in parts], np.int32),
                       join([p[2].view(np.int64) for p in parts], np.int64),
                       join([p[3].view(np.int64) for p in parts], np.int64)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words, pa.int64()),
                 *(list_column(column, counts, kind) for column, kind in zip(columns, kinds, strict=True))],
                ["id", "n_words", "starts", "sizes", "hashes", "prints"])

    return texts.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(
        scan, f"id long, n_words long, {WINDOWS}")


def _exploded(scanned: DataFrame, *keep: str) -> DataFrame:
    return (scanned.where(F.size("starts") > 0)
            .select(*keep, F.explode(F.arrays_zip("starts", "sizes", "hashes", "prints")).alias("w"))
            .select(*keep, F.col("w.starts").alias("start"), F.col("w.sizes").alias("size"),
                    F.col("w.hashes").alias("hash"), F.col("w.prints").alias("print")))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5,
                  filter_bits: int = 23) -> DataFrame:
    """Words of each document that benchmark windows cover, and the items they come from.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` and ``items``,
    the sorted ids as text.
    """
    spark = docs.sparkSession
    root = fresh_output_dir(spark, "benchmark-overlap")
    items = write_and_read(
        _exploded(_scan(benchmark, "item_id", window, gram, None, None, filter_bits), "id")
        .select(F.col("id").alias("item_id"), "size", "hash", "print").distinct(), f"{root}/items")
    known = BitFilter.build(items, "print", filter_bits)
    short = sorted(row["size"] for row in items.where(F.col("size") < window).select("size").distinct().collect())
    scanned = write_and_read(
        _scan(docs, "doc_id", window, gram, short, known.words, filter_bits)
        .withColumn("row", F.monotonically_increasing_id()), f"{root}/documents")

    candidates = _exploded(scanned, "row")
    hits = candidates.join(items.select("print", "hash", "size").distinct(), ["print", "hash", "size"], "left_semi")
    in_order = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    covered = (hits.select("row", "start", (F.col("start") + F.col("size")).alias("end"))
               .withColumn("from", F.greatest("start", F.coalesce(before, F.lit(0))))
               .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    named = (candidates.select("row", "print", "hash", "size").distinct()
             .join(items.where(F.col("item_id").isNotNull()), ["print", "hash", "size"])
             .groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    none = F.array().cast("array<string>")
    return (scanned.select("row", F.col("id").alias("doc_id"), "n_words")
            .join(covered, "row", "left").join(named, "row", "left")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"), "items": F.coalesce("items", none)})
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "items"))


def benchmark_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in how many items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    return find_overlaps(docs, benchmark).drop("items")
