"""Small file-system operations through the cluster's Hadoop file system, so
they work on any scheme Spark can read (local, HDFS, object stores)."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target``; the target's parent is created first.

    Returns False when the target already exists.
    """
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def publish(df: DataFrame, path: str, write: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet) -> None:
    """Write ``df`` so that ``path`` appears only once it is complete.

    The files are written to a hidden folder beside it, which is then renamed. A run
    that stops earlier leaves only that folder, which Spark's readers pass over. A
    ``path`` that exists is an error and stays as it is.
    """
    spark = df.sparkSession
    parent = path.rstrip("/").rpartition("/")[0]
    hidden = f"{parent}/_unfinished-{uuid.uuid4().hex[:12]}"
    if exists(spark, path):
        raise FileExistsError(f"already exists: {path}")
    write(df.write, hidden)
    if not rename(spark, hidden, path):
        raise FileExistsError(f"already exists: {path}")


def write_once(make: Callable[[], DataFrame], spark: SparkSession, path: str) -> None:
    """Publish the rows of ``make`` as Parquet, unless an earlier run did: the folder
    itself records that its step is finished."""
    if not exists(spark, path):
        publish(make(), path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The stream source treats a plain path as a directory; a table stored as a
    single file is passed as a one-file glob (its last character as a
    character class) so the source lists exactly that file.
    """
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def empty_files(spark: SparkSession, root: str, suffixes: tuple[str, ...]) -> list[tuple[str, int]]:
    """Zero-length files under ``root`` (recursively) whose names end in one
    of ``suffixes``, as (path, modification time in ms).

    File sources skip zero-length files when they plan their splits, so a
    listing that must report empty files gets them here. Only the paths of
    empty files are returned; the file index walks the tree just as Spark's
    own listing does.
    """
    fs, p = _fs_and_path(spark, root)
    if not fs.exists(p):
        return []
    found = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        name = str(status.getPath().getName())
        if status.getLen() == 0 and name.endswith(suffixes):
            found.append((str(status.getPath().toUri().getPath()), int(status.getModificationTime())))
    return found
