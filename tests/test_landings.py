"""Landing jobs against plain-Python statements of the loader's rules."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

import brute
from stationflow.sources import landing
from stationflow.streaming import ingest

LINE_SCHEMA = T.StructType(
    [
        T.StructField("landing_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

HEADER = "ESTACAO,DATA,HORA," + ",".join(f"M{i}" for i in range(17))
GOOD = "A,2023/01/01,0900 UTC," + ",".join(str(i) for i in range(17))


def small_lines():
    """Landed lines made up for the test, dirty on purpose."""
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    body = [
        GOOD,
        '"NOVA, PIMITU",2023/01/01,1000 UTC,' + ",".join(["1.5"] * 17),
        'B,2023/01/01,1100 UTC,abc,' + ",".join(["NA"] * 16),
        "C,2023/01/01,1200 UTC," + ",".join(["-9999"] * 17) + ",",
        "D,2023/01/01,1300 UTC," + ",".join([" 2.5 "] * 16),
        "E,2023/01/01,1400 UTC," + ",".join(["1"] * 19),
        "   ",
        "F,2023/01/01,1500 UTC," + ",".join(["NULL", "na", "", "1e3", ".5", "5.", "+1"] + ["1"] * 10) + "\r",
        '"Q ""quoted""",x,y,1',
    ]
    first = [("landing/a.csv", t1, i + 1, line) for i, line in enumerate([HEADER] + body)]
    second = [("landing/b.csv", t2, i + 1, line) for i, line in enumerate([HEADER] + body)]
    third = [("landing/c.csv", t2, i + 1, line) for i, line in enumerate([HEADER] + body[:-1])]
    header_only = [("landing/d.csv", t2, 1, HEADER)]
    return first + second + third + header_only


@pytest.fixture(scope="module", params=["small", "sf0.01", "odd"])
def lines(request, spark, tables_root):
    if request.param == "small":
        rows = small_lines()
    else:
        table = pq.read_table(tables_root / request.param / "landed_lines.parquet").to_pylist()
        rows = sorted({(r["landing_file"], r["landed_at"], r["line_no"], r["line"]) for r in table})
    return rows, spark.createDataFrame(rows, LINE_SCHEMA)


def test_loader_matches_plain_rules(lines):
    rows, df = lines
    got = {(r.source_file, r.line_no): (list(r)[:20], r.load_error) for r in landing.parse_landed_lines(df).collect()}
    want = {}
    for file, _, no, line in rows:
        if no == 1:
            continue
        parsed = brute.load_line(line)
        if parsed is not None:
            want[(file, no)] = (parsed[0], parsed[1])
    assert got == want


def test_load_report_matches_plain_rules(lines):
    rows, df = lines
    got = {r.landing_file: (r.n_lines, r.n_flagged, r.n_short, r.n_long) for r in landing.landing_load_report(df).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for file, _, no, line in rows:
        want[file]
        if no == 1:
            continue
        parsed = brute.load_line(line)
        if parsed is None:
            continue
        text = line[:-1] if line.endswith("\r") else line
        n = len(brute.landed_fields(text))
        w = want[file]
        w[0] += 1
        w[1] += parsed[1]
        w[2] += n < 20
        w[3] += n > 20
    assert got == {k: tuple(v) for k, v in want.items()}


def test_repeated_landings_match_plain_comparison(lines):
    rows, df = lines
    content = defaultdict(dict)
    landed = {}
    for file, at, no, line in rows:
        content[file][no] = line
        landed[file] = at
    order = sorted(content, key=lambda f: (landed[f], f))
    want = {}
    for f in order:
        same = [g for g in order if content[g] == content[f]]
        want[f] = (len(content[f]), None if same[0] == f else same[0])
    got = {r.landing_file: (r.n_lines, r.same_as) for r in landing.repeated_landings(df).collect()}
    assert got == want


def test_small_cases(spark):
    df = spark.createDataFrame(small_lines(), LINE_SCHEMA)
    rows = {r.line_no: r for r in landing.parse_landed_lines(df).filter("source_file = 'landing/a.csv'").collect()}
    assert rows[3].estacao == "NOVA, PIMITU" and rows[3].precipitacao_total == 1.5
    assert rows[4].load_error and rows[4].precipitacao_total is None
    assert rows[5].radiacao_global == -9999.0 and not rows[5].load_error
    assert rows[6].vento_velocidade is None and rows[6].vento_rajada_max == 2.5
    assert 8 not in rows
    assert rows[9].temperatura_bulbo_seco == 5.0 and rows[9].radiacao_global == 0.5 and not rows[9].load_error
    assert rows[10].estacao == 'Q "quoted"'
    same = {r.landing_file: r.same_as for r in landing.repeated_landings(df).collect()}
    assert same == {"landing/a.csv": None, "landing/b.csv": "landing/a.csv", "landing/c.csv": None, "landing/d.csv": None}


def test_reordered_or_extended_content_is_not_a_repeat(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    body = [HEADER, GOOD, GOOD.replace("0900", "1000")]
    rows = [("landing/a.csv", t1, i + 1, l) for i, l in enumerate(body)]
    rows += [("landing/swapped.csv", t2, i + 1, l) for i, l in enumerate([body[0], body[2], body[1]])]
    rows += [("landing/longer.csv", t2, i + 1, l) for i, l in enumerate(body + [GOOD])]
    rows += [("landing/again.csv", t3, i + 1, l) for i, l in enumerate(body)]
    # Same instant as a.csv: the earlier name wins.
    rows += [("landing/0first.csv", t1, i + 1, l) for i, l in enumerate(body)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    same = {r.landing_file: r.same_as for r in landing.repeated_landings(df).collect()}
    assert same == {
        "landing/0first.csv": None,
        "landing/a.csv": "landing/0first.csv",
        "landing/swapped.csv": None,
        "landing/longer.csv": None,
        "landing/again.csv": "landing/0first.csv",
    }


def test_fail_mode_aborts_on_unparseable_measure(spark):
    import pytest
    from pyspark.errors import PySparkException

    df = spark.createDataFrame(small_lines(), LINE_SCHEMA)
    with pytest.raises(PySparkException, match="unparseable measure in landing/"):
        landing.parse_landed_lines(df, on_error="fail").collect()
    clean = df.filter("line not like 'B,%' and line not like '%x,y%'")
    assert landing.parse_landed_lines(clean, on_error="fail").count() > 0


def test_padding_inside_quotes_is_trimmed(spark):
    from pyspark.sql import functions as F

    from stationflow.sources.landing import field_value

    rows = spark.createDataFrame([('" NULL "',), ('" 1.5 "',), (' "a ""b""" ',)], "f string")
    assert [r[0] for r in rows.select(field_value(F.col("f"))).collect()] == [None, "1.5", 'a "b"']


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    """Made-up files with odd line ends, read in blocks of some thousand bytes."""
    folder = tmp_path / "landing" / "csv_20250101_000000concatenado.csv"
    folder.mkdir(parents=True)
    long = "".join(f'{n},"São, {n}"' + "x" * (n % 90) + ("\r\n", "\n", "\n\n")[n % 3] for n in range(3000))
    texts = {"a.csv": long, "b.csv": long + "no line end", "c.csv": "", "d.csv": "\n", "e.csv": "one", "f.csv": "y" * 5000 + "\nz\n"}
    for name, text in texts.items():
        (folder / name).write_text(text, newline="")
    want = {
        (f"landing/{folder.name}/{name}", number, line)
        for name, text in texts.items()
        for number, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1)
    }
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        lines = landing.landing_lines_of(spark, str(tmp_path))
        assert landing.located_lines(spark.read, str(tmp_path)).select("block").distinct().count() > 20
        found = [(row.landing_file, row.line_no, row.line) for row in lines.collect()]
        loaded = ingest.drain_ingest(ingest.stream_landing_files(spark, str(tmp_path)), str(tmp_path / "raw"), str(tmp_path / "ck"))
        streamed = sorted((row.source_file, row.line_no) for row in loaded.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(found) == len(want) and set(found) == want
    # The loader leaves out headers and blank lines.
    assert streamed == sorted((name, number) for name, number, line in want if number > 1 and line.strip())


def matches_in(df):
    """How many regular expressions the plan matches, nothing shortened."""
    return df._jdf.queryExecution().optimizedPlan().toJSON().count("expressions.RLike")


def test_fields_are_unquoted_in_one_place(spark):
    lines = spark.createDataFrame(small_lines(), LINE_SCHEMA)
    # Two for each measure at most (value and flag), and not one more for each field.
    assert matches_in(landing.parse_landed_lines(lines)) < 2 * 17 + 20


def test_report_counts_the_flags_of_loaded_rows(spark):
    lines = spark.createDataFrame(small_lines(), LINE_SCHEMA)
    loaded = landing.parse_landed_lines(lines).localCheckpoint()
    report = landing.landing_load_report(lines, loaded)
    assert sorted(report.collect()) == sorted(landing.landing_load_report(lines).collect())
    assert matches_in(report) < 17


def test_numbering_lines_does_not_shuffle_them(spark, tmp_path):
    folder = tmp_path / "landing" / "csv_20250101_000000concatenado.csv"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("one\ntwo\n")
    # As if the table of blocks were not known to be small.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = landing.landing_lines_of(spark, str(tmp_path))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
