"""Session construction and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder named by
``spark.checkpoint.dir``. On a cluster that folder must be shared storage, so it is
read from the session and never invented. Only a local-mode session without the
setting gets a private temporary folder, which is what tests and single-machine runs
need.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the jobs: adaptive execution, UTC, no web UI.

    ``shuffle_partitions`` should follow the data size (roughly input bytes / 128 MB
    for the widest shuffle); adaptive execution coalesces the small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, making sure Spark uses it.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    context). A local-mode session without one gets a fresh temporary folder; any
    other session must name shared storage, and an error says so.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
            "that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work area for one job run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/quarry-work/{name}-{uuid.uuid4().hex[:12]}"


def table_location(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where the job ``name`` keeps the table it writes for ``data_dir``; a rerun replaces it."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/quarry-tables/{name}-{hashlib.md5(data_dir.encode()).hexdigest()[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder path for intermediate data, which goes when the application ends."""
    path = work_path(spark, name)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return f"{path}/data"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def _session_is_utc(spark: SparkSession) -> bool:
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00", "Etc/GMT")


def utc_instant(df: DataFrame, name: str) -> Column:
    """Column ``name`` as a TIMESTAMP instant, reading zone-less values as UTC.

    The tables store event times as wall-clock UTC without a zone, which Spark loads
    as TIMESTAMP_NTZ. Windows, watermarks and the result schema use TIMESTAMP, so the
    value is converted without depending on the session time zone.
    """
    column = F.col(name)
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        if _session_is_utc(df.sparkSession):
            return column.cast("timestamp")
        return F.make_timestamp_ltz(
            F.year(column), F.month(column), F.day(column), F.hour(column), F.minute(column),
            F.extract(F.lit("SECOND"), column), F.lit("UTC"),
        )
    return column


def utc_date(df: DataFrame, name: str) -> Column:
    """The UTC calendar date of event-time column ``name``."""
    column = F.col(name)
    if isinstance(df.schema[name].dataType, TimestampNTZType) or _session_is_utc(df.sparkSession):
        return F.to_date(column)
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), column))
