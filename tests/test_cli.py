"""The command line finds every job by name."""

from stationflow.__main__ import jobs


def test_job_runs_from_its_name(spark, tables_root):
    df = jobs()["ingest_totals"](spark, str(tables_root / "sf0.001"))
    row = df.first()
    assert row.total_lines == row.total_rows + 1
