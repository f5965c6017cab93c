"""The command-line runner writes a job's result."""

from __future__ import annotations

from tidemark.__main__ import main


def test_cli_writes_the_job_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    main(["basketball.top_team_by_wins", sf0001, out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].total_wins >= 0
