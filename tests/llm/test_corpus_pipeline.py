"""The corpus pipeline on small tables that the tests make up."""

from __future__ import annotations

import random

import corpus_pipeline
from vaxflow.plans.output import write_and_read

# Names that the operators give to columns of their own.
CLASHING = ["n_words", "kept", "_lang", "n_lines", "n_dropped", "_doomed", "component_id", "start"]
OWN = "doc_id long, text string, lang string, source string, n_chars int"


def _documents(spark, texts):
    rows = [(i, text, "en", "web", None, *[f"{name} {i}" for name in CLASHING]) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join([OWN, *(f"{name} string" for name in CLASHING)]))


def test_extra_columns_of_any_name_stay_with_their_rows(spark, scratch_dir):
    rng = random.Random(12)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80)) for _ in range(12)]
    docs = _documents(spark, [*texts, texts[3], "too short", None])
    spark.createDataFrame([(1, " ".join(texts[5].split()[10:30]))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = write_and_read(stage(spark, docs if not number else kept, scratch_dir), f"{scratch_dir}/{number}")
        assert kept.columns == [*docs.columns, "row_key"]
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == set(range(12)) - {5}
    assert all(r.text == texts[i] and all(r[name] == f"{name} {i}" for name in CLASHING) for i, r in rows.items())


def test_an_empty_table_gives_no_sequences(spark, scratch_dir):
    _documents(spark, []).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
