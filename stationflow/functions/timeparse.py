"""Dates and hours from the text spellings found in station data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.text import strip_space

# Accepted date spellings, in order of preference, with the shape each must
# have in full (two-digit day and month). Year-day-month is never tried.
DATE_FORMATS = [
    ("yyyy/MM/dd", r"^\d{4}/\d{2}/\d{2}$"),
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
    ("dd/MM/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
    ("dd-MM-yyyy", r"^\d{2}-\d{2}-\d{4}$"),
]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date_text(
    col: Column | str, formats: list[tuple[str, str]] | None = None
) -> Column:
    """Date from text in one of ``formats`` (pairs of a Spark date pattern and
    the regex its text must match in full; default :data:`DATE_FORMATS`),
    tried in order; anything else is NULL. Calendar-impossible dates such as
    2023/02/30 are NULL too.
    """
    t = strip_space(col)
    candidates = [
        F.when(t.rlike(shape), F.try_to_date(t, fmt)) for fmt, shape in (formats or DATE_FORMATS)
    ]
    return F.coalesce(*candidates)


def clean_hour(col: Column | str, default: str | None = "00:00") -> Column:
    """``HH:MM`` from hour text such as ``0900 UTC``.

    Upper-cases, deletes every ``UTC`` and strips; exactly four ASCII digits
    become ``HH:MM`` with no range check. Anything else, NULL included, gives
    ``default`` (``None`` leaves it NULL).
    """
    t = strip_space(F.replace(F.upper(_c(col)), F.lit("UTC"), F.lit("")))
    hhmm = F.when(
        t.rlike(r"^[0-9]{4}$"), F.concat(F.substring(t, 1, 2), F.lit(":"), F.substring(t, 3, 2))
    )
    return hhmm if default is None else F.coalesce(hhmm, F.lit(default))


def timestamp_from_date_and_hhmm(date: Column | str, hhmm: Column | str) -> Column:
    """Zone-less timestamp of ``date`` at ``HH:MM``; NULL if the date is NULL
    or the time is out of range (hour above 23 or minute above 59)."""
    hh = F.substring(_c(hhmm), 1, 2).try_cast("int")
    mm = F.substring(_c(hhmm), 4, 2).try_cast("int")
    d = _c(date)
    ok = hh.between(0, 23) & mm.between(0, 59)
    return F.when(
        ok,
        F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hh, mm, F.lit(0)),
    )


def hour_of(col: Column | str) -> Column:
    """Hour number from the spellings of the hour column.

    One or two digits alone give that number; four digits followed by
    optional spaces and ``UTC`` in any case give the first two; ``HH:MM``
    gives HH. Anything else, or an hour above 23, is NULL.
    """
    t = strip_space(col)
    candidates = [
        F.when(t.rlike(r"^\d{1,2}$"), t),
        F.when(t.rlike(r"(?i)^\d{4}\s*UTC$"), F.substring(t, 1, 2)),
        F.when(t.rlike(r"^\d{2}:\d{2}$"), F.substring(t, 1, 2)),
    ]
    h = F.coalesce(*candidates).try_cast("int")
    return F.when(h.between(0, 23), h)


def timestamp_from_date_and_hour(date: Column | str, hour: Column | str) -> Column:
    """Zone-less timestamp at ``hour``:00:00 of ``date``; NULL if either is NULL."""
    d = _c(date)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), _c(hour), F.lit(0), F.lit(0))


def index_by_hour(df: DataFrame, date_col: str = "data", hour_col: str = "hora_utc") -> DataFrame:
    """Add ``date`` and an hourly ``datetime`` built from date and hour text."""
    return df.withColumn("date", parse_date_text(date_col)).withColumn(
        "datetime", timestamp_from_date_and_hour("date", hour_of(hour_col))
    )
