"""Value-level rules of the cleaning and report expressions, on small rows
built here, including the awkward spellings."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stationflow.functions import text, timeparse
from stationflow.operators import profile


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def mapped(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_decimal_commas(spark):
    values = ["922,4", ",8", "1.234,5", "+1,5", "a,b", "0900 UTC", "", " 0,3 ", None]
    got = mapped(one_col(spark, values), text.normalize_decimal_comma("x"))
    assert got == ["922.4", ".8", "1.234.5", "+1,5", "a,b", "0900 UTC", "", " 0.3 ", None]


def test_coerce_numeric(spark):
    values = [" 71,5 ", "1e3", "1.234,5", "abc", "1d", "nan", "", None, "-,4", "5.", "\t2 "]
    got = mapped(one_col(spark, values), text.coerce_numeric("x"))
    assert got == [71.5, 1000.0, None, None, None, None, None, None, -0.4, 5.0, 2.0]


def test_strict_cast_fails_on_junk(spark):
    ok = mapped(one_col(spark, ["71,5", "", None]), text.cast_numeric_strict("x", "x"))
    assert ok == [71.5, None, None]
    for bad in ["abc", " ", "nan"]:
        with pytest.raises(PySparkException, match="unparseable value in column x"):
            one_col(spark, ["1", bad]).select(text.cast_numeric_strict("x", "x")).collect()


def test_strict_cast_of_padded_numbers(spark):
    values = [" 71,5", "\u00a0-,8e1\u2028", "3\n", "4.\u0085", "+5"]
    assert mapped(one_col(spark, values), text.cast_numeric_strict("x", "x")) == [71.5, -8.0, 3.0, 4.0, 5.0]
    for bad in ["1,2,3", "1d", "\u0665"]:
        with pytest.raises(PySparkException, match="unparseable value in column x"):
            one_col(spark, [bad]).select(text.cast_numeric_strict("x", "x")).collect()


def test_clean_hour(spark):
    values = ["0900 UTC", " 2330utc", "2500", "900", "09:00", None]
    got = mapped(one_col(spark, values), timeparse.clean_hour("x"))
    assert got == ["09:00", "23:30", "25:00", "00:00", "00:00", "00:00"]


def test_dates(spark):
    values = ["02/01/2023", "2023/01/02", "2023-01-02", "02-01-2023", "2023/02/30", "2023/1/2", "x", None]
    got = mapped(one_col(spark, values), timeparse.parse_date_text("x"))
    d = dt.date(2023, 1, 2)
    assert got == [d, d, d, d, None, None, None, None]


def test_timestamp_from_clean_hour(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 1, 13), "09:00"), (dt.date(2023, 1, 13), "25:00"), (None, "09:00")],
        "d date, h string",
    )
    got = mapped(df, timeparse.timestamp_from_date_and_hhmm("d", "h"))
    assert got == [dt.datetime(2023, 1, 13, 9, 0), None, None]


def test_hour_of(spark):
    values = ["9", "09", "0900 UTC", "0900utc", "09:30", "24", "x", None]
    got = mapped(one_col(spark, values), timeparse.hour_of("x"))
    assert got == [9, 9, 9, 9, 9, None, None, None]


def test_summary_and_histogram_examples(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, None], "double")
    row = profile.describe_numeric(df, ["x"]).first()
    assert (row["count"], row["mean"], row["p25"], row["p50"], row["p75"]) == (4, 2.5, 1.75, 2.5, 3.25)
    hist = profile.histogram(one_col(spark, [0.0, 1.0, 9.0], "double"), "x", 3).orderBy("bin").collect()
    assert [r.n for r in hist] == [2, 0, 1]
    flat = profile.histogram(one_col(spark, [5.0, 5.0], "double"), "x", 2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r.n) for r in flat] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]
    assert profile.histogram(one_col(spark, [None], "double"), "x", 3).count() == 0
    empty = profile.describe_numeric(one_col(spark, [None], "double"), ["x"]).first()
    assert empty["count"] == 0 and empty["p50"] is None and empty["std"] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_quartiles_are_within_rank_bound(spark, tables_root, scale):
    from stationflow.sources.tables import raw_observations
    from stationflow.schema import MEASURES

    raw = raw_observations(spark, str(tables_root / scale))
    approx = {r.column: r for r in profile.describe_numeric(raw, MEASURES, approx=True).collect()}
    for c in ["temperatura_bulbo_seco", "radiacao_global", "umidade_rel"]:
        values = sorted(r[0] for r in raw.select(c).dropna().collect())
        n = len(values)
        row = approx[c]
        assert row.min <= row.p25 <= row.p50 <= row.p75 <= row.max
        for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            target = q * (n - 1)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert min(abs(i - target) for i in ranks) <= 0.01 * n


@pytest.mark.parametrize("accuracy", [10, 40, 10000])
def test_exact_quartiles_equal_those_of_all_values(spark, accuracy):
    rng = random.Random(accuracy)
    columns = {
        "spread": [rng.gauss(0, 100) for _ in range(3001)],
        "tied": [float(rng.randrange(3)) for _ in range(3001)],
        "mostly one": [7.0] * 2500 + [rng.random() for _ in range(501)],
        "few": [1.0, 2.0, 3.0, 4.0] + [None] * 2997,
        "one": [-0.5] + [None] * 3000,
        "none": [None] * 3001,
        "ends": [float("nan"), float("inf"), -float("inf")] + [float(k) for k in range(2998)],
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` double" for c in columns))
    found = {r.column: (r.p25, r.p50, r.p75) for r in profile.describe_numeric(df, accuracy=accuracy).collect()}
    for name in columns:
        assert found[name] == tuple(df.select(*[F.percentile(f"`{name}`", F.lit(q)) for q in (0.25, 0.5, 0.75)]).first())


def test_profile_counts_missing_values_with_the_summary(spark, tmp_path):
    schema = "name string, x double, at timestamp, y double"
    spark.createDataFrame([("a", 1.0, None, None), (None, None, None, None), ("a", 2.0, None, None)], schema).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    found = profile.profile_columns(table)
    assert [tuple(r)[:6] + (r.p50, r.max) for r in found.orderBy("position").collect()] == [
        ("name", 1, "string", 1, None, None, None, None),
        ("x", 2, "double", 1, 2, 1.5, 1.5, 2.0),
        ("at", 3, "timestamp", 3, None, None, None, None),
        ("y", 4, "double", 3, 0, None, None, None),
    ]
    scans = [df._jdf.queryExecution().executedPlan().toString().count("FileScan") for df in (found, profile.describe_numeric(table))]
    assert scans[0] == scans[1]
    empty = profile.profile_columns(table.limit(0)).orderBy("position").collect()
    assert [(r.n_missing, r["count"], r.p25) for r in empty] == [(0, None, None), (0, 0, None), (0, None, None), (0, 0, None)]
