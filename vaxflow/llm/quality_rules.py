"""Quality rules whose thresholds follow the data of each language and source.

Each document gets counts of words, symbols, repeated lines, repeated word runs and capitals.
For each language and source, mergeable quantile sketches (KLL) of the rates give an upper fence.
The lower half of a source shows how far its ordinary documents lie apart: the fence is
``median + spread * (median - low quantile)``, so that junk can't lift it while it is less than half.
Fences of small sources are drawn towards that of their language, and those of small languages
towards that of the whole corpus, in proportion to the number of documents.

A document is rejected if one of its counts is above its fence by more than chance explains
(``SIGMAS``), so one repeated line in a short text is no fault. So is one that fails the two base
rules: fewer than ``min_words`` words, or more than half of its words inside repeated three-word
runs. Repeated runs have no fence: in ordinary texts their share grows with the length.

Sketches of several batches can be kept and merged with ``kll_merge_agg_double``;
:func:`fences` takes the sketches, not the rows.

Defined results: a NULL text has no words and is rejected; a NULL language or source
forms a group of its own; an empty table gives an empty result; repeated rows are
judged alike; other columns are left alone, but one that bears the name of a result gets the
ending ``_given``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.words import BLANKS, blank_words, gram_hashes, texts_of, word_hashes
from vaxflow.plans.output import fresh_output_dir, write_and_read

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
CAPITALS = bytes(range(65, 91))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]

# Rates with an upper fence: what is counted, and out of how many.
RATES = {"symbol_rate": ("n_symbols", "word_chars"), "dup_line_rate": ("n_dup_lines", "n_lines"),
         "capital_rate": ("n_capitals", "word_chars")}
LOW = 0.05  # the quantile that stands for the lowest ordinary documents
SIGMAS = 3.0  # standard deviations that a count may lie above its fence


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text."""
    words = blank_words(text)
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    inside = 0
    grams = gram_hashes(word_hashes(words), 3)
    if len(grams) > 1:
        _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
        again = times[which] > 1
        covered = np.zeros(len(words), dtype=bool)
        for shift in range(3):
            covered[shift:shift + len(grams)] |= again
        inside = int(covered.sum())
    return (len(words), len(text.translate(None, BLANKS + CONTINUATION)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), inside, len(text) - len(text.translate(None, CAPITALS)), len(lines))


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` plus one ``long`` column for each name in ``COUNTS``."""
    names = docs.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(text) for text in texts_of(batch.column("text"))], dtype=np.int64)
            rows = rows.reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), *(pa.array(rows[:, i]) for i in range(len(COUNTS)))],
                [*names, *COUNTS])

    kinds = [f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema]
    return docs.mapInArrow(count, ", ".join([*kinds, *(f"{name} long" for name in COUNTS)]))


def sketches(counted: DataFrame, k: int = 1000) -> DataFrame:
    """One quantile sketch for each rate, language and source."""
    rates = {rate: F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double") for rate, (part, whole) in RATES.items()}
    return counted.withColumns(rates).groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(rate, F.lit(k)).alias(rate) for rate in RATES))


def fences(sketched: DataFrame, spread: float = 3.0, prior: int = 30) -> DataFrame:
    """The upper fence of each rate by ``lang`` and ``source``.

    The fence of the next wider level counts as much as ``prior`` documents of the group's own.
    """

    def level(name: str, *keys: str) -> DataFrame:
        merged = sketched.groupBy(*keys).agg(*(F.kll_merge_agg_double(rate).alias(rate) for rate in RATES))
        columns = [F.col(key).alias(f"{name}_{key}") for key in keys]
        for rate in RATES:
            low, middle = (F.kll_sketch_get_quantile_double(rate, F.lit(q)) for q in (LOW, 0.5))
            columns.append(F.struct(F.kll_sketch_get_n_double(rate).alias("n"), (
                middle + F.lit(spread) * (middle - low)).alias("fence")).alias(f"{name}_{rate}"))
        return merged.select(columns)

    def drawn(own: str, wider: Column) -> Column:
        return (F.col(f"{own}.n") * F.col(f"{own}.fence") + prior * wider) / (F.col(f"{own}.n") + prior)

    levels = level("group", "lang", "source").join(
        level("language", "lang"), F.col("group_lang").eqNullSafe(F.col("language_lang"))).crossJoin(level("corpus"))
    return levels.select(F.col("group_lang").alias("lang"), F.col("group_source").alias("source"), *(
        drawn(f"group_{rate}", drawn(f"language_{rate}", F.col(f"corpus_{rate}.fence"))).alias(f"{rate}_fence")
        for rate in RATES))


def judge(docs: DataFrame, min_words: int = 50, spread: float = 3.0) -> DataFrame:
    """``docs`` plus the counts, ``base_failed`` and ``kept``.

    The fences are written before they are joined, so all rows of a run are held
    against the same values, and Spark knows the table's size when it picks a join.
    """
    spark = docs.sparkSession
    results = [*COUNTS, "base_failed", "kept"]
    inner = [name if name in ("lang", "source", "text") else f"column_{i}" for i, name in enumerate(docs.columns)]
    counted = with_counts(docs.toDF(*inner))
    measured = with_counts(docs.select("lang", "source", "text")).drop("text")
    sketched = write_and_read(sketches(measured), fresh_output_dir(spark, "quality-sketches"))
    limits = write_and_read(fences(sketched, spread), fresh_output_dir(spark, "quality-fences"))
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = counted.join(limits, counted["lang"].eqNullSafe(limits["_lang"])
                          & counted["source"].eqNullSafe(limits["_source"]), "left")
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    inside = F.lit(True)
    for rate, (part, whole) in RATES.items():
        inside = inside & (F.col(part) - SIGMAS * F.sqrt(part) <= F.col(f"{rate}_fence") * F.col(whole))
    given = [F.col(own).alias(f"{name}_given" if name in results else name) for own, name in zip(inner, docs.columns, strict=True)]
    return joined.withColumns({"base_failed": base_failed, "kept": ~base_failed & inside}).select(*given, *results)


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "source", "text")
    return judge(docs).drop("text")
