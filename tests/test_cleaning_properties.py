"""Cleaning expressions against plain-Python versions of their rules, on
random text drawn from the characters that matter (digits, signs, commas,
points, exponents, several kinds of space, `UTC`)."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationflow.functions import text, timeparse

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)
PIECES = ["0", "1", "2", "5", "9", "12", "2023", "/", "-", "+", ",", ".", "e", "E", " ", "\t", " ",
          " ", "UTC", "utc", ":", "a", "x", "nan", "1d"]

texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=50, max_size=200)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr).collect()]


def py_coerce(s):
    if s is None:
        return None
    t = s.strip().replace(",", ".")
    return float(t) if NUMBER.fullmatch(t) else None


def py_decimal_comma(s):
    if s is not None and re.fullmatch(r"[\d\s,.\-]+", s.strip()):
        return s.replace(",", ".")
    return s


def py_hour(s):
    t = "" if s is None else s.upper().replace("UTC", "").strip()
    return f"{t[:2]}:{t[2:]}" if re.fullmatch(r"[0-9]{4}", t) else "00:00"


def py_date(s):
    if s is None:
        return None
    t = s.strip()
    for fmt, shape in [("%Y/%m/%d", r"\d{4}/\d{2}/\d{2}"), ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"),
                       ("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}"), ("%d-%m-%Y", r"\d{2}-\d{2}-\d{4}")]:
        if re.fullmatch(shape, t, re.ASCII):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


@SETTINGS
@given(values=texts)
def test_coerce_numeric_matches_rule(spark, values):
    assert run(spark, values, text.coerce_numeric("x")) == [py_coerce(v) for v in values]


@SETTINGS
@given(values=texts)
def test_decimal_comma_matches_rule(spark, values):
    assert run(spark, values, text.normalize_decimal_comma("x")) == [py_decimal_comma(v) for v in values]


@SETTINGS
@given(values=texts)
def test_clean_hour_matches_rule(spark, values):
    assert run(spark, values, timeparse.clean_hour("x")) == [py_hour(v) for v in values]


dates = st.lists(
    st.tuples(st.integers(1, 40), st.integers(0, 14), st.integers(1990, 2030), st.sampled_from(["/", "-"]),
              st.booleans(), st.sampled_from(["", " ", "\t"])).map(
        lambda p: p[5] + (f"{p[2]}{p[3]}{p[1]:02d}{p[3]}{p[0]:02d}" if p[4] else f"{p[0]:02d}{p[3]}{p[1]:02d}{p[3]}{p[2]}")
    ),
    min_size=50,
    max_size=200,
)


@SETTINGS
@given(values=dates)
def test_dates_match_rule(spark, values):
    assert run(spark, values, timeparse.parse_date_text("x")) == [py_date(v) for v in values]
