"""The clean merge: laws of its reports and variants, the streaming form
against the set form, and restarts that must add nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow.operators import merge
from stationflow.schema import CLEAN_COLUMNS, MEASURES, raw_schema
from stationflow.sources.tables import landed_lines, raw_observations
from stationflow.sources.landing import parse_landed_lines
from stationflow.streaming import clean_merge as stream_merge
from stationflow.streaming import ingest


def raw_row(station, date, hour, humidity=None, gust=None, t=1, source="f1", error=False):
    values = {m: None for m in MEASURES}
    values["umidade_rel"] = humidity
    values["vento_rajada_max"] = gust
    load_time = dt.datetime(2024, 1, t)
    return (station, date, hour, *[values[m] for m in MEASURES], source, load_time, error)


def small_raw(spark):
    """Raw loads made up for the test: the merge cases, NULL keys included."""
    rows = [
        raw_row("K", "2023/01/01", "0900 UTC", 70.0, t=1),
        raw_row("K", "2023/01/01", "0900 UTC", 80.0, t=2, source="f2"),
        raw_row("D", "2023/01/01", "0900 UTC", 70.0, t=1),
        raw_row("D", "2023/01/01", "0900 UTC", 70.0, t=1),
        raw_row("D", "2023/01/01", "0900 UTC", 71.0, t=2, source="f2"),
        raw_row("G", "2023/01/01", "0900 UTC", gust=5.0, t=1),
        raw_row("G", "2023/01/01", "0900 UTC", 80.0, t=2, source="f2"),
        raw_row("N", "2023/01/01", None, 70.0, t=1),
        raw_row("N", "2023/01/01", None, 70.0, t=2, source="f2"),
        raw_row("L", "2024/05/01", "0900 UTC", 60.0, t=1),
        raw_row("L", "2023/05/01", "0900 UTC", 61.0, t=2, source="f2"),
        raw_row("E", "2023/01/01", "0900 UTC", 50.0, t=1, error=True),
        raw_row("E", "2023/01/01", "0900 UTC", 55.0, t=2, source="f2"),
        raw_row("S", "2023/01/01", "0900 UTC", 40.0, t=1, source="b"),
        raw_row("S", "2023/01/01", "0900 UTC", 41.0, t=1, source="a"),
    ]
    return spark.createDataFrame(rows, raw_schema())


def test_merge_cases(spark):
    clean = merge.clean_merge(small_raw(spark))
    got = sorted((r.estacao, r.umidade_rel) for r in clean.collect())
    assert got == sorted(
        [("K", 70.0), ("D", 70.0), ("D", 70.0), ("G", 80.0), ("N", 70.0), ("N", 70.0),
         ("L", 60.0), ("L", 61.0), ("E", 55.0), ("S", 41.0)]
    )


def test_first_per_key_keeps_one_row_per_key(spark):
    clean = merge.clean_merge_first_per_key(small_raw(spark))
    got = sorted((r.estacao, r.umidade_rel) for r in clean.collect())
    assert got == sorted(
        [("K", 70.0), ("D", 70.0), ("G", 80.0), ("N", 70.0), ("N", 70.0),
         ("L", 60.0), ("L", 61.0), ("E", 55.0), ("S", 41.0)]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_report_laws(spark, tables_root, scale):
    raw = raw_observations(spark, str(tables_root / scale))
    report = merge.merge_batch_report(raw)
    bad = report.filter("n_rows <> n_failed + n_empty + n_inserted + n_known").count()
    assert bad == 0
    inserted = report.agg(F.sum("n_inserted")).first()[0]
    assert inserted == merge.clean_merge(raw).count()
    assert report.agg(F.sum("n_rows")).first()[0] == raw.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_per_key_law(spark, tables_root, scale):
    raw = raw_observations(spark, str(tables_root / scale))
    clean = merge.clean_merge_first_per_key(raw)
    keyed = clean.dropna(subset=["estacao", "data", "hora_utc"])
    assert keyed.count() == keyed.select("estacao", "data", "hora_utc").distinct().count()
    full_keys = merge.clean_merge(raw).dropna(subset=["estacao", "data", "hora_utc"]).select(
        "estacao", "data", "hora_utc").distinct().count()
    assert keyed.count() == full_keys


def _sorted(df):
    return sorted(df.select(*CLEAN_COLUMNS).collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_stream_merge_equals_set_merge_and_restart_adds_nothing(spark, tables_root, tmp_path):
    tables = tables_root / "sf0.001"
    raw_path = str(tables / "raw_observations.parquet")
    clean_path, ck = str(tmp_path / "clean"), str(tmp_path / "ck")
    streamed = stream_merge.drain_clean_merge(spark, raw_path, clean_path, ck)
    want = merge.clean_merge(raw_observations(spark, str(tables)))
    assert _sorted(streamed) == _sorted(want)
    again = stream_merge.drain_clean_merge(spark, raw_path, clean_path, ck)
    assert again.count() == want.count()


def test_stream_merge_over_two_arrivals(spark, tables_root, tmp_path):
    raw = raw_observations(spark, str(tables_root / "sf0.001"))
    cut = raw.agg(F.expr("timestamp_seconds(percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_seconds(load_time)))")).first()[0]
    src = tmp_path / "raw"
    raw.filter(F.col("load_time") <= cut).write.parquet(str(src / "part=1"))
    clean_path, ck = str(tmp_path / "clean"), str(tmp_path / "ck")
    stream_merge.drain_clean_merge(spark, str(src), clean_path, ck)
    raw.filter(F.col("load_time") > cut).write.parquet(str(src / "part=2"))
    streamed = stream_merge.drain_clean_merge(spark, str(src), clean_path, ck)
    assert _sorted(streamed) == _sorted(merge.clean_merge(raw))


def test_replayed_batch_rewrites_its_own_folder(spark, tables_root, tmp_path):
    raw = raw_observations(spark, str(tables_root / "sf0.001"))
    clean_path = str(tmp_path / "clean")
    stream_merge.merge_into(raw, clean_path, 0)
    stream_merge.merge_into(raw, clean_path, 0)
    assert stream_merge.clean_table(spark, clean_path).count() == merge.clean_merge(raw).count()


def test_stream_ingest_loads_each_file_once(spark, tables_root, tmp_path):
    tables = tables_root / "sf0.001"
    lines = ingest.stream_line_table(spark, str(tables / "landed_lines.parquet"))
    raw_path, ck = str(tmp_path / "raw"), str(tmp_path / "ck")
    loaded = ingest.drain_ingest(lines, raw_path, ck)
    want = parse_landed_lines(landed_lines(spark, str(tables)))
    assert loaded.count() == want.count()
    assert loaded.exceptAll(want.select(*loaded.columns)).count() == 0
    # A restart with nothing new loads nothing.
    lines = ingest.stream_line_table(spark, str(tables / "landed_lines.parquet"))
    assert ingest.drain_ingest(lines, raw_path, ck).count() == want.count()
    # A later batch carrying files already loaded adds nothing.
    assert ingest.read_status(spark, raw_path).count() == landed_lines(spark, str(tables)).select("landing_file").distinct().count()
    ingest.load_into(landed_lines(spark, str(tables)), raw_path, 99)
    assert ingest.read_loaded(spark, raw_path).count() == want.count()


def test_upload_cycle_equals_merge_of_history_and_landings(spark, tables_root, tmp_path):
    from stationflow.plans import landings

    tables = str(tables_root / "sf0.001")
    out = landings.refresh_and_export(spark, tables, work=str(tmp_path / "cycle"))
    history = raw_observations(spark, tables)
    landed = parse_landed_lines(landed_lines(spark, tables)).select(*history.columns)
    want = merge.clean_merge(history.unionByName(landed))
    assert _sorted(out) == _sorted(want)
    # Nothing new has landed, so a second cycle changes nothing.
    assert _sorted(landings.refresh_and_export(spark, tables, work=str(tmp_path / "cycle"))) == _sorted(want)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_loading_never_shuffles_lines(spark, tmp_path):
    lines = spark.createDataFrame(
        [(f, dt.datetime(2024, 1, 1), n, "A,2024/01/01,0000 UTC,1.5") for f in ("a", "b") for n in (1, 2)], ingest.LINE_SCHEMA
    )
    raw_path = str(tmp_path / "raw")
    assert "Exchange" not in _plan(ingest.fresh_lines(lines, raw_path, 0))
    ingest.load_into(lines.filter("landing_file = 'a'"), raw_path, 0)
    fresh = ingest.fresh_lines(lines, raw_path, 1)
    assert "Exchange hash" not in _plan(fresh)
    assert {r.landing_file for r in fresh.collect()} == {"b"}


def test_merge_reads_its_rows_twice(spark, tmp_path):
    small_raw(spark).write.parquet(str(tmp_path / "raw"))
    raw = spark.read.parquet(str(tmp_path / "raw"))
    # Once for the first load of each key, and once for the rows themselves.
    assert _plan(merge.clean_merge(raw)).count("FileScan") == 2
    assert _plan(stream_merge.new_rows(raw, str(tmp_path / "clean"), 0)).count("FileScan") == 2


def test_rows_without_a_key_all_enter(spark):
    # Made-up loads: a missing station, date or hour, each row twice and in two loads.
    keys = [(None, "2023/01/01", "0900 UTC"), ("N", None, "0900 UTC"), ("N", "2023/01/01", None), (None, None, None)]
    rows = [raw_row(*k, 70.0, t=t) for k in keys for t in (1, 1, 2)]
    rows += [raw_row(None, None, None, 70.0, error=True), raw_row(None, None, None), raw_row("N", "2023/01/01", "0900 UTC", 70.0)]
    assert merge.clean_merge(spark.createDataFrame(rows, raw_schema())).count() == 13


def test_first_merge_takes_one_join(spark, tmp_path):
    batch = small_raw(spark)
    clean_path = str(tmp_path / "clean")
    rows = stream_merge.new_rows(batch, clean_path, 0)
    assert _plan(rows).count("Join") == 1
    assert _sorted(rows.drop("month")) == _sorted(merge.clean_merge(batch))
    stream_merge.merge_into(batch, clean_path, 0)
    # Only rows without a complete key enter again.
    again = stream_merge.new_rows(batch, clean_path, 1)
    assert again.filter(merge.key_complete()).isEmpty()
    assert again.count() == merge.clean_merge(batch).filter(~merge.key_complete()).count()


def test_landing_folder_stream_loads_each_file_once(spark, tables_root, tmp_path):
    from stationflow.plans import stations
    from stationflow.sources.landing import landing_lines_of

    tables = str(tables_root / "sf0.001")
    root = str(tmp_path / "root")
    stations.land_consolidated_batch(spark, tables, dt.datetime(2025, 1, 1, 0, 0, 0), landing_root=root)
    raw_path, ck = str(tmp_path / "raw"), str(tmp_path / "ck")
    first = ingest.drain_ingest(ingest.stream_landing_files(spark, root), raw_path, ck).count()
    assert first == parse_landed_lines(landing_lines_of(spark, root)).count()
    stations.land_consolidated_batch(spark, tables, dt.datetime(2025, 1, 2, 0, 0, 0), landing_root=root)
    second = ingest.drain_ingest(ingest.stream_landing_files(spark, root), raw_path, ck).count()
    assert second == 2 * first
    again = ingest.drain_ingest(ingest.stream_landing_files(spark, root), raw_path, ck).count()
    assert again == second


def test_change_feed_remembers_its_position(spark, tables_root, tmp_path):
    from stationflow.plans import observations

    tables = str(tables_root / "sf0.001")
    position = str(tmp_path / "position")
    first = observations.change_feed(spark, tables, position_path=position)
    raw = raw_observations(spark, tables)
    assert first.count() == raw.filter("load_time > timestamp'2024-07-01 00:00:00+00:00'").count()
    assert observations.change_feed(spark, tables, position_path=position).count() == 0


def test_load_status_equals_the_load_report(spark, tables_root, tmp_path):
    from stationflow.plans import landings
    from stationflow.sources.landing import landing_load_report

    tables = str(tables_root / "sf0.01")
    status = landings.landing_load_status(spark, tables, work=str(tmp_path / "w"))
    report = landing_load_report(landed_lines(spark, tables))
    assert sorted(status.collect()) == sorted(report.select(*status.columns).collect())


def test_change_stream_yields_rows_once(spark, tables_root, tmp_path):
    from stationflow.sources.tables import scan_table, table_path
    from stationflow.streaming.change_feed import stream_changes

    tables = str(tables_root / "sf0.001")
    path = table_path(tables, "raw_observations")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    total = scan_table(spark, path).count()
    for _ in range(2):
        query = (
            stream_changes(spark, path)
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", ck)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        # The restart finds no new rows, so the sink still holds each row once.
        assert spark.read.parquet(out).count() == total


def test_many_files_at_one_load_time_merge(spark):
    """Hand-written case: 1,100 files share a load time; the first by name wins."""
    from stationflow.operators.merge import clean_merge, merge_batch_report

    files = spark.range(1100).selectExpr(
        "'S' as estacao", "'2024/01/01' as data", "'0000 UTC' as hora_utc", "false as load_error",
        "timestamp '2025-01-01 00:00:00' as load_time", "format_string('f%05d', id) as source_file",
        *[f"double(id) as {c}" for c in MEASURES],
    )
    assert [(r.source_file, r.umidade_rel) for r in clean_merge(files).collect()] == [("f00000", 0.0)]
    report = merge_batch_report(files)
    assert report.selectExpr("count(*)", "sum(n_inserted)", "sum(n_known)").first()[:] == (1100, 1, 1099)


def test_an_idle_feed_call_leaves_the_last_batch(spark, tables_root, tmp_path):
    from stationflow.plans.observations import change_feed

    position = str(tmp_path / "position")
    first = change_feed(spark, str(tables_root / "sf0.001"), position)
    rows = first.count()
    assert rows > 0
    assert change_feed(spark, str(tables_root / "sf0.001"), position).count() == 0
    assert first.count() == rows


def test_plain_decimals_keep_every_digit(spark):
    from stationflow.plans.observations import plain_decimal

    values = [1.2345678901234568e-05, 1e-20, 1e25, -1.5e7, 12345678.25, 0.5, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_decimal(F.col("v")).alias("t")).collect()
    assert all("E" not in (r.t or "") and (r.t is None) == (r.v is None) for r in rows)
    assert [r.t and float(r.t) for r in rows] == values


def test_key_audit_deals_rows_before_it_counts_them(spark):
    """Counting first would hold most of what a task reads in memory."""
    from stationflow.operators.audit import duplicate_key_audit

    def row(station, value, file, day):
        return (station, "2024/01/01", "0900 UTC", value, *[None] * (len(MEASURES) - 1), file, dt.datetime(2024, 1, day), False)

    rows = [row("A", 0.0, "x", 1), row("A", -0.0, "x", 2), row("A", None, "y", 3), row("B", 1.0, "x", 1), row(None, 1.0, "x", 1), row(None, 1.0, "x", 1)]
    found = duplicate_key_audit(spark.createDataFrame(rows, raw_schema()))
    assert [tuple(r)[3:6] for r in found.collect()] == [(3, 2, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "RepartitionByExpression" in plan
