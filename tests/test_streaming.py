"""Streams over a feed split into several files, stopped and restarted part way."""

from __future__ import annotations

import os
import shutil

import pytest
from helpers import assert_same, rows_of, sql_rows

from vaxflow.functions.sql import render
from vaxflow.sources.schema import SCHEMAS
from vaxflow.streaming import feed


def _land(spark, src: str, dst: str, table: str, files: int, upto: int | None = None) -> None:
    """Copy the first ``upto`` of ``files`` slices of a table (in Seq order) into a landing folder."""
    df = spark.read.schema(SCHEMAS[table]).parquet(f"{src}/{table}.parquet")
    key = "Seq" if table == "appointments" else "UpdatedAt"
    staged = f"{dst}/_slices_{table}"
    if not os.path.isdir(staged):
        df.repartitionByRange(files, key).write.parquet(staged)
    parts = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    os.makedirs(f"{dst}/{table}", exist_ok=True)
    # Later slices land first: rows arrive out of Seq order.
    for name in list(reversed(parts))[:upto]:
        shutil.copy(f"{staged}/{name}", f"{dst}/{table}/{name}")


def _compacting(job):
    return lambda spark, base, target, ckpt, **kw: job(spark, base, target, ckpt, compact_every=2, **kw)


JOBS = {
    "ingest": (feed.ingest_appointments, feed.INGEST_APPOINTMENTS_SQL, "appointments"),
    "current": (_compacting(feed.appointment_current), feed.APPOINTMENT_CURRENT_SQL, "appointments"),
    "patients": (_compacting(feed.patient_latest), feed.PATIENT_LATEST_SQL, "patients"),
    "daily": (_compacting(feed.adverse_events_daily), render(feed.ADVERSE_EVENTS_DAILY_SQL), "appointments"),
    "hourly": (_compacting(feed.arrivals_hourly), feed.ARRIVALS_HOURLY_SQL, "appointments"),
    "alerts": (_compacting(feed.vial_reuse_alerts), feed.VIAL_REUSE_ALERTS_SQL, "appointments"),
}


@pytest.mark.parametrize("name", list(JOBS))
def test_stream_survives_restart(spark, odd, scratch_dir, name):
    job, sql, table = JOBS[name]
    land, target, ckpt = f"{scratch_dir}/land", f"{scratch_dir}/target", f"{scratch_dir}/ckpt"
    _land(spark, odd, land, table, files=6, upto=3)
    job(spark, land, target, ckpt, max_files_per_trigger=1)
    _land(spark, odd, land, table, files=6)
    # A repeated delivery of an already processed file under a new name.
    first = sorted(os.listdir(f"{land}/{table}"))[0]
    shutil.copy(f"{land}/{table}/{first}", f"{land}/{table}/again-{first}")
    result = job(spark, land, target, ckpt, max_files_per_trigger=2)
    assert_same(rows_of(result), sql_rows(odd, sql))
