"""The BI error report job: what it writes reads back as the rows it returns."""

import datetime as dt
import glob

import pytest

from stationflow.plans import report
from stationflow.sources.station_files import measures_by_label
from stationflow.sources.tables import read_text_export


def test_bi_csv_reads_back_as_returned(spark, tables_root, tmp_path):
    tables = str(tables_root / "odd")
    out = str(tmp_path / "report")
    rows = report.prediction_error_report(spark, tables, out_dir=out)
    parts = glob.glob(f"{out}/bi_export.csv/part-*.csv")
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    header = text.splitlines()[0]
    assert header == ",".join(rows.columns)
    back = read_text_export(spark, f"{out}/bi_export.csv", rows.columns)
    want = sorted(
        tuple("" if v is None else str(v) for v in r) for r in rows.select(
            *[c for c in rows.columns if c not in ("data", "datetime_utc")]
        ).collect()
    )
    got = sorted(
        tuple("" if v is None else v for v in r) for r in back.select(
            *[c for c in rows.columns if c not in ("data", "datetime_utc")]
        ).collect()
    )
    assert got == want
    metrics = spark.read.parquet(f"{out}/metrics").first()
    assert metrics.n > 0 and metrics.rmse ** 2 == __import__("pytest").approx(metrics.mse)
    sample = spark.read.parquet(f"{out}/prediction_sample")
    assert sorted(r.position for r in sample.collect()) == list(range(min(500, rows.count())))


def test_formatted_columns_have_two_decimals_or_are_empty(spark, tables_root):
    rows = report.prediction_error_report(spark, str(tables_root / "sf0.01"))
    for r in rows.select("umidade_rel", "umidade_rel_pred", "umidade_abs_error").collect():
        for v in r:
            assert v == "" or __import__("re").fullmatch(r"-?\d+\.\d{2}", v)


def station_file(*lines, header="Data;Hora UTC;UMIDADE_REL;PRECIPITACAO_TOTAL;"):
    """A made-up station file: preamble, header and data lines."""
    return "\n".join([*(f"KEY {k}:;x" for k in range(8)), header, *lines]).encode()


def strict_cast(spark, folder, files):
    rows = [(f"upload/a/2023/WX_N_AM_A1_X_{k}.CSV", dt.datetime(2024, 1, 1), len(data), data) for k, data in enumerate(files)]
    folder.mkdir()
    spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary").write.parquet(str(folder / "station_files.parquet"))
    return report.cast_numeric_strict(spark, str(folder))


def test_strict_cast_reads_fields_by_their_label(spark, tmp_path):
    files = [
        station_file('2023/01/01;"0000 UTC";71;,8;', "", "2023/01/01;0100 UTC;;-1,5e1;"),
        station_file("2023/01/02;0000 UTC;2,5;93;", header="Data;Hora UTC;PRECIPITACAO_TOTAL;UMIDADE_REL;"),
        station_file("2023/01/03;0000 UTC;1;abc;;"),  # wider than its header: left out, unchecked
        b"no header",
        b"",
    ]
    found = strict_cast(spark, tmp_path / "t", files).orderBy("data", "hora_utc").collect()
    assert [(r.line_no, r.hora_utc, r.umidade_rel, r.precipitacao_total, r.temp_max_1h) for r in found] == [
        (10, "0000 UTC", 71.0, 0.8, None),
        (12, "0100 UTC", None, -15.0, None),
        (10, "0000 UTC", 93.0, 2.5, None),
    ]


def test_labels_are_looked_up_once_for_each_file(spark):
    files = spark.createDataFrame([("a", b"")], "path string, content binary")
    plan = measures_by_label(files, report.STATION_MEASURES)._jdf.queryExecution().optimizedPlan().toString()
    for_each_row, for_each_file = plan.split("Generate explode")
    assert "array_position" in for_each_file and "array_position" not in for_each_row


@pytest.mark.parametrize("value", ["abc", "nan", " ", "1,2,3"])
def test_strict_cast_fails_on_other_text(spark, tmp_path, value):
    with pytest.raises(ValueError, match=f"column umidade_rel: '{value}'"):
        strict_cast(spark, tmp_path / "t", [station_file("2023/01/01;0000 UTC;5;1;"), station_file(f"2023/01/01;0000 UTC;{value};1;")])
