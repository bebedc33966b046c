"""Station-file jobs against plain-Python statements of their rules, over the
stored tables and over small files built here (odd ones included)."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
from stationflow.plans import stations
from stationflow.sources import station_files as sf

FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

PREAMBLE = (
    "REGIAO:;NE\nUF:;PE\nESTACAO:;{name}\nCODIGO (WMO):;A001\nLATITUDE:;-8,91\n"
    "LONGITUDE:;-36,49\nALTITUDE:;827,8\nDATA DE FUNDACAO:;06/07/07\n"
)
HEADER = "Data;Hora UTC;" + ";".join(f"M{i}" for i in range(17)) + ";\n"
ROW = "2023/01/13;0900 UTC;0;922,4;922,5;921,9;35,2;19,6;18,1;19,7;19,1;18,2;17,9;93;91;91;104;4,2;,8;\n"


def small_files():
    """Station files made up for the test, with the awkward cases."""
    good = PREAMBLE.format(name="SÃO JOÃO") + HEADER + ROW + "\n" + ROW.replace("0900", "1000")
    files = {
        "upload/b1/2023/WX_NE_PE_A001_SAO JOAO_01.CSV": good.encode("utf-8"),
        "upload/b1/2023/latin.csv": good.replace("\n", "\r\n").encode("latin-1"),
        "upload/b1/2024/WX_A001_VALE VERDE_01.csv": (
            PREAMBLE.format(name="") + HEADER + ROW
        ).encode(),
        "upload/b1/2024/plain.csv": ("a\nb\nc;\n" + "x\n" * 6 + ROW).encode(),
        "upload/b1/2024/short.csv": ("a\n" * 9).encode(),
        "upload/b1/2024/empty.csv": b"",
        "upload/b1/2024/ten_blank.csv": ("a\n" * 9 + "   \n").encode(),
        "upload/b1/2024/wide.csv": (PREAMBLE.format(name="W") + HEADER + ROW.strip() + "extra;1,5\n").encode(),
        "upload/b1/2024/nomarker.csv": (PREAMBLE.format(name="N") + "Date;Hour\n" + ROW).encode(),
        "upload/b1/2023/sub/nested.csv": good.encode(),
        "upload/b1/2023/mixed.Csv": good.encode(),
        "upload/b1/2022/old.csv": good.encode(),
    }
    t = dt.datetime(2024, 1, 1)
    return [(p, t, len(c), c) for p, c in files.items()]


@pytest.fixture(scope="module", params=["small", "sf0.01", "odd"])
def files(request, spark, tables_root):
    if request.param == "small":
        rows = small_files()
    else:
        table = pq.read_table(tables_root / request.param / "station_files.parquet").to_pylist()
        rows = [(r["path"], r["modification_time"], r["length"], r["content"]) for r in table]
    return rows, spark.createDataFrame(rows, FILE_SCHEMA)


def test_scan_keeps_year_folders_and_exact_extensions(files):
    rows, df = files
    got = sorted(r.path for r in sf.scan_station_files(df).collect())
    assert got == sorted({r[0] for r in rows if brute.chosen(r[0])})


def test_decoding_and_station_names(files):
    rows, df = files
    chosen = sf.decode_station_files(sf.scan_station_files(df))
    got = {
        r.path: (r.encoding, r.n_lines, r.estacao, r.station_source)
        for r in sf.attach_station_name(chosen).collect()
    }
    want = {}
    for path, _, _, content in rows:
        if brute.chosen(path):
            enc, lines = brute.decode(content)
            want[path] = (enc, len(lines), *brute.station(lines, path))
    assert got == want


def test_consolidated_rows(files):
    rows, df = files
    got = sorted(tuple(r) for r in sf.consolidate_by_position(sf.scan_station_files(df)).collect())
    want = sorted(row for p, _, _, c in rows if brute.chosen(p) for row in brute.consolidated(p, c))
    assert got == want


def test_ingest_report_counts_rows_without_exploding(files):
    rows, df = files
    report = {r.path: (r.status, r.n_rows) for r in sf.ingest_report(sf.scan_station_files(df)).collect()}
    for path, _, _, content in rows:
        if not brute.chosen(path):
            continue
        _, lines = brute.decode(content)
        status = "processed" if len(lines) >= 10 else "failed"
        assert report[path] == (status, len(brute.consolidated(path, content)))


def test_small_file_cases(spark):
    df = spark.createDataFrame(small_files(), FILE_SCHEMA)
    named = {r.path: r.estacao for r in sf.attach_station_name(sf.decode_station_files(df)).collect()}
    # One name spelt in UTF-8 and in Latin-1 decodes to the same text.
    assert named["upload/b1/2023/WX_NE_PE_A001_SAO JOAO_01.CSV"] == "SÃO JOÃO"
    assert named["upload/b1/2023/latin.csv"] == "SÃO JOÃO"
    assert named["upload/b1/2024/WX_A001_VALE VERDE_01.csv"] == "VALE VERDE"
    assert named["upload/b1/2024/plain.csv"] == "plain"
    totals = sf.ingest_totals(sf.ingest_report(sf.scan_station_files(df))).first()
    assert totals.files_failed == 2
    assert totals.total_lines == totals.total_rows + 1
    rows = sf.consolidate_by_position(sf.scan_station_files(df)).filter("source_file like '%SAO JOAO%'")
    first = rows.orderBy("line_no").first()
    assert (first.pressao_atm_est, first.vento_velocidade) == ("922.4", ".8")


def test_marker_split_and_metadata(spark):
    df = spark.createDataFrame(small_files(), FILE_SCHEMA)
    decoded = sf.decode_station_files(sf.scan_station_files(df))
    marked = {r.path for r in sf.data_lines_by_marker(decoded).select("path").distinct().collect()}
    assert "upload/b1/2024/nomarker.csv" not in marked
    meta = {r.path: r for r in sf.file_metadata(decoded).collect()}
    m = meta["upload/b1/2023/latin.csv"]
    assert (m.estacao, m.uf, m.latitude, m.altitude) == ("SÃO JOÃO", "PE", -8.91, 827.8)
    assert m.situacao is None


def test_parse_delimited_rows_flags_wider_lines(spark):
    df = spark.createDataFrame(small_files(), FILE_SCHEMA)
    rows = sf.parse_delimited_rows(sf.data_lines_fixed(sf.decode_station_files(sf.scan_station_files(df))))
    wide = rows.filter("path like '%wide.csv'").first()
    assert wide.wider and wide.n_fields == wide.header_fields + 1


def test_landing_round_trip(spark, tables_root, tmp_path):
    stamp = dt.datetime(2025, 1, 1, 12, 0, 0)
    tables = str(tables_root / "sf0.001")
    landed = stations.land_consolidated_batch(spark, tables, stamp, landing_root=str(tmp_path))
    assert landed.first().landing_file == "landing/csv_20250101_120000concatenado.csv"
    rows = sf.consolidate_by_position(sf.scan_station_files(stations.station_files(spark, tables)))
    want = sorted(tuple(r)[2:] for r in rows.collect())
    got = sorted(tuple(r)[1:] for r in landed.collect())
    assert got == want
    with pytest.raises(FileExistsError):
        stations.land_consolidated_batch(spark, tables, stamp, landing_root=str(tmp_path))


def test_listing_real_folders_matches_the_table_form(spark, tmp_path):
    rows = small_files()
    for path, _, _, content in rows:
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    listed = sf.list_station_files(spark, str(tmp_path / "upload"))
    got = sorted((r.path, r.length) for r in listed.select("path", "length").collect())
    want = sorted((p, n) for p, _, n, _ in rows if brute.chosen(p))
    assert got == want
    got_rows = sorted(tuple(r) for r in sf.consolidate_by_position(listed).collect())
    want_rows = sorted(row for p, _, _, c in rows if brute.chosen(p) for row in brute.consolidated(p, c))
    assert got_rows == want_rows


def test_consolidate_by_name_matches_plain_rules(files):
    rows, df = files
    got = sf.consolidate_by_name(sf.scan_station_files(df), numeric=[])
    cols = got.columns[2:]
    got_rows = sorted(tuple(r) for r in got.collect())
    want_rows = []
    for path, _, _, content in rows:
        if not brute.chosen(path):
            continue
        parsed = brute.by_name(path, content)
        if parsed is None:
            continue
        for line_no, values in parsed[1]:
            want_rows.append((path, line_no, *[values.get(c) for c in cols]))
    assert got_rows == sorted(want_rows)


def test_landing_files_load_like_the_line_table(spark, tables_root, tmp_path):
    from stationflow.sources import landing

    stamp = dt.datetime(2025, 2, 3, 4, 5, 6)
    tables = str(tables_root / "sf0.001")
    stations.land_consolidated_batch(spark, tables, stamp, landing_root=str(tmp_path))
    lines = landing.landing_lines_of(spark, str(tmp_path))
    loaded = landing.parse_landed_lines(lines)
    rows = sf.consolidate_by_position(sf.scan_station_files(stations.station_files(spark, tables)))
    assert loaded.count() == rows.count()
    first = loaded.select("source_file", "load_time").distinct().collect()
    assert all(r.source_file.startswith("landing/csv_20250203_040506concatenado.csv/") for r in first)
    assert {r.load_time for r in first} == {stamp}
    # Every measure that was a plain number in the station file loads as that number.
    got = sorted((r.estacao, r.data, r.hora_utc, r.umidade_rel) for r in loaded.collect())
    want = sorted(
        (r.estacao, r.data, r.hora_utc, float(r.umidade_rel) if r.umidade_rel not in (None, "") else None)
        for r in rows.collect()
        if r.umidade_rel is None or r.umidade_rel == "" or brute.NUMBER.fullmatch(r.umidade_rel.strip())
    )
    assert set(want) <= set(got)


def test_forced_latin1_and_contains_marker(spark):
    df = spark.createDataFrame(small_files(), FILE_SCHEMA)
    forced = {r.path: r for r in sf.decode_station_files(df, encoding="ISO-8859-1").collect()}
    latin = forced["upload/b1/2023/latin.csv"]
    assert latin.encoding == "ISO-8859-1" and latin.lines[2] == "ESTACAO:;SÃO JOÃO"
    # A UTF-8 file forced to Latin-1 shows its multi-byte letters as two characters.
    assert forced["upload/b1/2023/WX_NE_PE_A001_SAO JOAO_01.CSV"].lines[2] == "ESTACAO:;SÃ\x83O JOÃ\x83O"
    decoded = sf.decode_station_files(df)
    prefix = {r.path for r in sf.data_lines_by_marker(decoded).select("path").distinct().collect()}
    anywhere = {r.path for r in sf.data_lines_by_marker(decoded, "Hora", match="contains").select("path").distinct().collect()}
    assert prefix <= anywhere


def test_name_consolidation_can_keep_wider_files(spark):
    df = spark.createDataFrame(small_files(), FILE_SCHEMA)
    strict = {r.source_file for r in sf.consolidate_by_name(df).select("source_file").distinct().collect()}
    loose = {r.source_file for r in sf.consolidate_by_name(df, strict_width=False).select("source_file").distinct().collect()}
    assert "upload/b1/2024/wide.csv" not in strict
    assert loose == strict | {"upload/b1/2024/wide.csv"}


def test_name_consolidation_report_matches_plain_rules(files):
    rows, df = files
    chosen = sf.scan_station_files(df)
    got = {r.path: (r.status, r.n_rows) for r in sf.name_consolidation_report(chosen).collect()}
    kept = {r.source_file for r in sf.consolidate_by_name(chosen, numeric=[]).select("source_file").distinct().collect()}
    for path, _, _, content in rows:
        if not brute.chosen(path):
            continue
        parsed = brute.by_name(path, content)
        _, lines = brute.decode(content)
        has_header = any(l.startswith("Data;Hora") for l in lines)
        status, n = got[path]
        if parsed is not None:
            assert status == "kept" and n == len(parsed[1])
            assert n == 0 or path in kept
        else:
            assert status == ("width_mismatch" if has_header else "no_header")
            assert path not in kept


def test_name_consolidation_totals_add_up(files):
    rows, df = files
    chosen = sf.scan_station_files(df)
    report = sf.name_consolidation_report(chosen)
    totals = sf.name_consolidation_totals(report).first()
    assert totals.files_found == chosen.count()
    assert totals.files_kept + totals.files_without_header + totals.files_width_mismatch == totals.files_found
    assert totals.rows_kept == sf.consolidate_by_name(chosen, numeric=[]).count()


def test_station_metadata_changes_find_moved_stations(spark):
    """Metadata rows made up for the test: one station moved, one did not."""
    rows = [
        ("a.csv", "S", "A001", -8.91, -36.49, 827.8),
        ("b.csv", "S", "A001", -8.91, -36.49, 830.0),
        ("c.csv", "T", "A002", 1.0, 2.0, None),
        ("d.csv", "T", "A002", 1.0, 2.0, None),
        ("e.csv", None, "A003", 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "path string, estacao string, codigo_wmo string, latitude double, longitude double, altitude double")
    got = {r.estacao: (r.n_files, r.n_altitude, r.n_latitude) for r in sf.station_metadata_changes(df).collect()}
    assert got == {"S": (2, 2, 1)}


def test_a_final_blank_line_counts(spark):
    from stationflow.sources.station_files import split_lines

    rows = spark.createDataFrame([(b"a\n\n",), (b"a\r\n\r\n",), (b"a\r\r",), (b"a\n",), (b"",)], "content binary")
    assert [r[0] for r in rows.select(split_lines("content")).collect()] == [["a", ""], ["a", ""], ["a", ""], ["a"], []]


def test_text_metadata_survives_the_name_based_route(spark, tables_root):
    from stationflow.plans.stations import consolidate_by_name

    rows = consolidate_by_name(spark, str(tables_root / "sf0.001"))
    assert dict(rows.dtypes)["UF"] == "string" and rows.filter("UF is not null").count() > 0


def test_consolidate_by_name_fails_without_a_usable_file(files):
    _, df = files
    with pytest.raises(ValueError, match="no station file has a header line"):
        sf.consolidate_by_name(df, marker="No line starts like this")


def test_files_stored_in_one_part_are_taken_apart_by_many_tasks(spark):
    text = "\n".join(["x"] * 9 + ["2024/01/01;0000 UTC;1,5"] * 3).encode()
    stored = spark.createDataFrame([(f"upload/a/2024/{i}.csv", text) for i in range(40)], "path string, content binary").coalesce(1)
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")  # so few bytes would go to one task again
    try:
        tasks = [r.n for r in sf.consolidate_by_position(stored).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    finally:
        spark.conf.set(joined, before)
    assert sum(tasks) == 120 and len(tasks) > 1
