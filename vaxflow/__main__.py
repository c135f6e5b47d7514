"""Command line: run one job over a folder of tables and write its result.

    python -m vaxflow list
    python -m vaxflow run avg_vaccinations_by_sex /data/raw --as-of 2025-12-01 --out /data/reports/avg
    python -m vaxflow run find_patients /data/raw --param city=ames --show 20

Extra ``--param name=value`` pairs are passed to the job as keyword arguments
(integers and comma lists are recognised). With ``--out`` the result is written
as Parquet; with ``--show`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from vaxflow import jobs
from vaxflow.session import build_session


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def _value(text: str):
    if "," in text:
        return [_value(x) for x in text.split(",") if x]
    # Only plain numbers: a zip code such as 02139 stays text.
    return int(text) if text.isascii() and text.isdigit() and str(int(text)) == text else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vaxflow")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=_job_names())
    run.add_argument("tables", help="folder holding <table>.parquet files or <table>/ folders")
    run.add_argument("--as-of", help="reference date (yyyy-mm-dd) for jobs that take one")
    run.add_argument("--param", action="append", default=[], help="extra job argument name=value")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name in _job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    kwargs = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.as_of:
        kwargs["as_of"] = dt.date.fromisoformat(args.as_of)
    df = fn(spark, args.tables, **kwargs)
    if args.out:
        df.write.parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
