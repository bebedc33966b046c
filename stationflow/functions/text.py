"""Column expressions that repair numeric text.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and apply to batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# The same without anything around it, with a decimal point or comma.
BARE_NUMBER_PATTERN = r"^[+-]?(\d+([.,]\d*)?|[.,]\d+)([eE][+-]?\d+)?\z"

# Text that may hold a decimal comma: digits, white space, commas, points, minus.
DECIMAL_COMMA_PATTERN = r"^[\d\s,.\-]+$"

# The Unicode White_Space characters: tabs, line breaks, spaces of every width.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove white space of any kind at both ends (``trim`` only removes spaces)."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def is_filled(col: Column | str) -> Column:
    """True when text holds anything but white space; stops at the first such character."""
    return _c(col).rlike(f"[^{WHITE_SPACE}]")


def normalize_decimal_comma(col: Column | str) -> Column:
    """Text to text: replace every ``,`` by ``.`` when the stripped text looks
    numeric; padding is kept and any other value is returned unchanged."""
    c = _c(col)
    looks_numeric = strip_space(c).rlike(r"(?U)" + DECIMAL_COMMA_PATTERN)
    return F.when(looks_numeric, F.translate(c, ",", ".")).otherwise(c)


def numeric_text(col: Column | str) -> Column:
    """Stripped text with decimal commas turned into points."""
    return F.translate(strip_space(col), ",", ".")


def coerce_numeric(col: Column | str) -> Column:
    """Parse numeric text leniently: unreadable text becomes NULL.

    The regex guard decides what is a number, so text that Spark's cast would
    accept but is not a plain number (``1d``, ``nan``, ``Infinity``) is NULL.
    """
    t = numeric_text(col)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def cast_numeric_strict(col: Column | str, name: str) -> Column:
    """Parse numeric text strictly: NULL and ``''`` give NULL, anything else
    that is not a number aborts the query with an error naming the column."""
    c = _c(col)
    t = numeric_text(c)
    # Most numbers have no white space around them, and removing it costs more than the match.
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("double"))
        .when(c.rlike(BARE_NUMBER_PATTERN), F.replace(c, F.lit(","), F.lit(".")).cast("double"))
        .when(t.rlike(NUMBER_PATTERN), t.cast("double"))
        .otherwise(
            F.raise_error(
                F.concat(F.lit(f"unparseable value in column {name}: '"), c, F.lit("'"))
            ).cast("double")
        )
    )


def scrub_text(col: Column | str, chars: str = '"') -> Column:
    """Delete ``chars`` everywhere, then strip white space at both ends."""
    return strip_space(F.translate(_c(col), chars, ""))


def normalize_decimal_commas(df: DataFrame, cols: list[str]) -> DataFrame:
    """Apply :func:`normalize_decimal_comma` to ``cols`` present in ``df``."""
    return df.withColumns({c: normalize_decimal_comma(c) for c in cols if c in df.columns})


def coerce_numeric_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Apply :func:`coerce_numeric` to the listed columns present in ``df``."""
    return df.withColumns({c: coerce_numeric(c) for c in cols if c in df.columns})


def cast_numeric_strict_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Apply :func:`cast_numeric_strict` to the listed columns present in ``df``."""
    return df.withColumns({c: cast_numeric_strict(c, c) for c in cols if c in df.columns})
