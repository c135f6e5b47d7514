"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

from vaxflow.__main__ import main


def test_list_and_run(spark, small, scratch_dir, capsys):
    main(["list"])
    listed = capsys.readouterr().out.splitlines()
    assert any(line.startswith("avg_vaccinations_by_sex ") for line in listed)
    out = scratch_dir + "/top"
    main(["run", "top_centers", small, "--as-of", "2025-12-01", "--param", "k=3", "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
