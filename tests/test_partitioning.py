"""Results do not depend on how the data is split."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import rows_of

from vaxflow.operators import clusters, merge, reports, validate
from vaxflow.sources.parquet import load_tables

AS_OF = dt.date(2025, 12, 1)


@pytest.mark.parametrize("build", [
    lambda t: reports.vaccination_history(t, AS_OF),
    validate.check_vial_reuse,
    validate.check_primary_key,
    lambda t: merge.upsert_appointments(t).merged,
    clusters.patient_identity_clusters,
])
def test_same_result_for_any_split(spark, odd, build):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows_of(build(load_tables(spark, odd))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
