"""Dashboard summaries, table snapshots, the upload of station files, and the jobs
that link the humidity model to its reports."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stationflow.io import fs
from stationflow.operators.merge import clean_merge
from stationflow.operators.summary import daily_station_summary
from stationflow.plans import landings, observations, report
from stationflow.sources.tables import raw_observations


@pytest.fixture(scope="module")
def tables(tables_root):
    return str(tables_root / "sf0.001")


def test_each_hour_counts_once_however_its_key_is_spelled(spark):
    rows = [
        ("A ", "2024/01/02", "0900 UTC", 20.0, 50.0, 1.0, None),
        ("A", "02/01/2024", "09:00", 22.0, None, 1.0, None),
        ("A", "2024/01/02", "1000 UTC", 10.0, 70.0, None, None),
        ("A", "bad", "1000 UTC", 99.0, 99.0, 9.0, 9.0),
        (None, "2024/01/02", "1000 UTC", 99.0, 99.0, 9.0, 9.0),
    ]
    names = "temperatura_bulbo_seco double, umidade_rel double, precipitacao_total double, vento_rajada_max double"
    clean = spark.createDataFrame(rows, f"estacao string, data string, hora_utc string, {names}")
    expected = [("A", dt.date(2024, 1, 2), 2, 16.0, 10.0, 22.0, 60.0, 1.0, None)]
    assert [tuple(r) for r in daily_station_summary(clean).collect()] == expected
    assert [tuple(r) for r in daily_station_summary(clean.union(clean)).collect()] == expected


def test_error_map_keeps_every_station_once(spark, tables):
    found = report.station_error_map(spark, tables).collect()
    assert len({r.estacao for r in found}) == len(found) > 0
    assert any(r.latitude is not None for r in found)


def test_snapshot_loses_nothing(spark, tmp_path):
    rows = [
        (1, ' padded "quoted", text ', 1e-20, b"\x00\xff", [1.5, None], dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
        (2, "two\nlines\r\nand more\r", 1.2345678901234568e25, b"", [], None),
        (3, "", float("nan"), None, None, None),
        (3, None, -0.1, None, None, None),
        (None, "ação", None, None, None, None),
    ]
    # Odd values made up for this test.
    table = spark.createDataFrame(rows, "n long, `a text` string, x double, raw binary, list array<double>, at timestamp")
    table.write.parquet(f"{tmp_path}/odd_values.parquet")
    back = observations.snapshot_table(spark, str(tmp_path), "odd_values", out_dir=f"{tmp_path}/out")
    assert back.schema == table.schema
    expected = table.withColumn("x", F.when(~F.isnan("x"), F.col("x")))
    assert Counter(map(repr, back.collect())) == Counter(map(repr, expected.collect()))
    size = spark.read.json(f"{tmp_path}/out/odd_values_20250101_120000_size").first()
    assert (size.n_rows, size.n_columns) == (5, 6)


def test_snapshot_of_an_unknown_table_writes_nothing(spark, tmp_path):
    with pytest.raises(AnalysisException):
        observations.snapshot_table(spark, str(tmp_path), "missing", out_dir=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_upload_adds_only_new_keys(spark, tables, tmp_path):
    added = landings.upload_station_files(spark, tables, work=str(tmp_path / "work"))
    assert added.count() > 0
    key = ["estacao", "data", "hora_utc"]
    history = clean_merge(raw_observations(spark, tables))
    assert added.join(history, key, "left_semi").count() == 0
    assert spark.read.parquet(f"{tmp_path}/work/clean").count() == history.count() + added.count()


def test_repeated_and_stopped_uploads_add_nothing_twice(spark, tables, tmp_path, monkeypatch):
    work, first, second = str(tmp_path / "work"), dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)

    def upload(stamp):
        return landings.upload_station_files(spark, tables, stamp, work)

    def sizes():
        return [spark.read.parquet(f"{work}/{table}").count() for table in ("raw", "clean")]

    # Stop before each write in turn; the next call goes on from there.
    publish, writes = fs.publish, []
    for stop in range(1, 7):
        def stopping(*args):
            if len(writes) == stop:
                raise InterruptedError
            writes.append(args[1])
            publish(*args)

        monkeypatch.setattr(fs, "publish", stopping)
        try:
            added = upload(first)
        except InterruptedError:
            continue
    monkeypatch.setattr(fs, "publish", publish)
    assert len(writes) == len(set(writes)) == 6
    raw, clean = sizes()
    assert clean == clean_merge(raw_observations(spark, tables)).count() + added.count()
    assert upload(first).count() == added.count() and sizes() == [raw, clean]
    assert observations.read_snapshot(spark, f"{work}/exports/clean_20250101_000000.csv").count() == clean
    # The same files again, under a new stamp: only rows without a whole key are new.
    again = upload(second)
    assert again.filter("estacao is not null and data is not null and hora_utc is not null").isEmpty()
    loaded = raw - raw_observations(spark, tables).count()
    assert sizes() == [raw + loaded, clean + again.count()]
