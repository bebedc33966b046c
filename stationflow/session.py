"""Spark session settings and the shared work folder.

Jobs that write files (landings, snapshots, models, checkpoints) write under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
on a shared file system; on a cluster it is never created here. Only a
local-mode session without the setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of the engine should carry.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "stationflow",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the engine's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for files the jobs write.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a
    local-mode session gets a fresh private folder; any other master raises,
    since a machine-local folder is not visible to executors.
    """
    current = _checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            # Named in the configuration only: make it the checkpoint folder too.
            spark.sparkContext.setCheckpointDir(current)
            current = spark.sparkContext.getCheckpointDir()
        # Spark appends a random sub-folder to the configured directory.
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running jobs"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the work folder for one run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
