"""Turn raw documents into packed training sequences.

Five stages in a fixed order: drop documents of poor quality, drop lines that many documents
repeat, keep one document of each group of near duplicates, drop documents that hold
benchmark passages, and pack the rest into sequences. Each stage takes
``(spark, docs, folder)`` and works on all that the stage before it kept. The first stage gives
each row a ``row_key``, written with its result; later ones keep or drop rows by that key, so rows
that share a ``doc_id`` or have none are judged one by one. Extra columns stay with their rows up to the last stage,
whatever their names; only one named ``row_key`` is replaced. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.benchmark_overlap import find_overlaps
from vaxflow.llm.line_dedup import dedup_lines
from vaxflow.llm.near_duplicates import near_duplicates
from vaxflow.llm.quality_rules import judge
from vaxflow.llm.sequence_packing import pack_documents
from vaxflow.plans.output import fresh_output_dir, write_and_read


OWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars", "row_key")


def _safe_names(docs: DataFrame) -> dict[str, str]:
    """Names for extra columns that no operator uses for a column of its own."""
    return {name: f"extra_column_{i}" for i, name in enumerate(docs.columns) if name not in OWN_COLUMNS}


def _given_names(docs: DataFrame, safe: dict[str, str]) -> DataFrame:
    return docs.withColumnsRenamed({new: old for old, new in safe.items()})


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, each with a ``row_key`` of its own."""
    safe = _safe_names(docs)
    docs = docs.drop("row_key").withColumnsRenamed(safe)
    return _given_names(judge(docs).where("kept").select(*docs.columns, F.monotonically_increasing_id().alias("row_key")), safe)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that many repeat; those with no words left go."""
    safe = _safe_names(docs)
    docs = docs.withColumnsRenamed(safe)
    kept = (dedup_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))
    return _given_names(kept, safe)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of near duplicates; rows without an id come last."""
    groups = near_duplicates(docs.select(F.col("row_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_key")
    heads = groups.join(docs.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(
        F.min(order).alias("head")).select("head.row_key")
    return docs.join(write_and_read(heads, fresh_output_dir(spark, "group-heads")), "row_key", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    hit = find_overlaps(docs.select(F.col("row_key").alias("doc_id"), "text"),
                        spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated")
    hit = write_and_read(hit.select(F.col("doc_id").alias("row_key")), fresh_output_dir(spark, "contaminated"))
    return docs.join(hit, "row_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, with their place in the training sequences."""
    return pack_documents(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = fresh_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, folder), f"{root}/{number}")
    return docs
