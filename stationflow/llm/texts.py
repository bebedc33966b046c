"""Helpers the text operators share."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A long text is worked through in pieces of about this many characters.
PIECE_CHARS = 1_000_000


# Applications whose executors have this package.
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once in each application, so that
    Python functions run there without any installation."""
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp()) / package.name
        spark.sparkContext.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
        _shipped.add(application)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name when ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"{wanted}_"
    return wanted


def text_column(df: DataFrame, name: str) -> Column:
    """The column ``name`` of ``df``, also where the name holds dots."""
    return F.col(f"`{name}`").cast("string")


def per_text(start: Callable[[], Callable[[list[str | None]], pd.DataFrame]], schema: str) -> Callable[[Column], Column]:
    """A column function that turns texts into structs.

    ``start`` runs once per task, loads what the work needs, and returns the
    function that maps a list of texts to a frame with one row per text. It gets
    the texts in groups of about ``PIECE_CHARS`` characters, and each group's rows
    leave the task before the next one starts, so a task never holds the results
    of a whole batch. The
    column counts as nondeterministic, so that a later filter on one of its
    fields doesn't make Spark compute it twice.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        work = start()
        for batch in batches:
            yield from map(work, in_groups(None if t is None or t != t else t for t in batch))

    ship_package(SparkSession.active())
    return F.pandas_udf(run, schema).asNondeterministic()


def pieces(text: str, limit: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut after spaces or line breaks into parts of about ``limit``
    characters; a longer unbroken run stays whole."""
    start, size = 0, len(text)
    while size - start > limit:
        cut = max(text.rfind(" ", start, start + limit), text.rfind("\n", start, start + limit))
        if cut < start:
            found = [p for p in (text.find(" ", start + limit), text.find("\n", start + limit)) if p >= 0]
            cut = min(found, default=size - 1)
        yield text[start : cut + 1]
        start = cut + 1
    if start < size:
        yield text[start:]


def in_groups(texts: Iterable[str | None], limit: int = PIECE_CHARS) -> Iterator[list[str | None]]:
    """``texts`` in groups of at least ``limit`` characters, the last one aside."""
    group: list[str | None] = []
    held = 0
    for text in texts:
        group.append(text)
        held += len(text or "")
        if held >= limit:
            yield group
            group, held = [], 0
    if group:
        yield group
