"""Spark session defaults and the shared output folder.

Every job that publishes a table writes it below one output root. The root is
the shared folder named by ``spark.checkpoint.dir`` (or ``shoplens.output.dir``
when set), so outputs and lineage cuts survive the loss of any executor. Only a
local-mode session with neither setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OUTPUT_DIR_KEY = "shoplens.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "shoplens", shuffle_partitions: int = 8) -> SparkSession:
    """A session with adaptive execution on, the UI off, UTC timestamps and RocksDB stream state."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session. Only a local-mode session without one gets a fresh
    folder, so that tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, CHECKPOINT_DIR_KEY)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach before running jobs on a cluster"
        )
    local = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish their tables."""
    explicit = _conf(spark, OUTPUT_DIR_KEY)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/shoplens-tables"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def write_once(df: DataFrame, name: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a fresh folder below table ``name`` and return the written rows.

    Nothing that exists is touched, so frames of earlier runs stay readable.
    Reading the files back cuts the lineage: later actions and lost executors
    start from the written rows instead of recomputing the plan.
    """
    return _write_version(df, name, _new_version(), partition_by, fmt)


def write_numbered(df: DataFrame, name: str, number: str) -> DataFrame:
    """``df`` written once with a column ``number`` that differs on every row, whatever else its rows share."""
    return write_once(df.withColumn(number, F.monotonically_increasing_id()), name)


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _write_version(df: DataFrame, name: str, version: str, partition_by: list[str] | None, fmt: str) -> DataFrame:
    path = f"{table_path(df.sparkSession, name)}/{version}"
    writer = df.write.format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def publish(df: DataFrame, name: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return the written rows.

    The version becomes the current one only after all its rows are written, by
    adding its folder to the table's list of versions. A failed write leaves the
    earlier version current, and frames read from earlier versions stay valid.
    """
    spark = df.sparkSession
    version = _new_version()
    written = _write_version(df, name, version, partition_by, fmt)
    row = spark.range(0, 1, 1, 1).select(F.lit(version).alias("version"), F.lit(fmt).alias("format"),
                                F.lit(written.schema.json()).alias("schema"))
    row.write.mode("append").json(f"{table_path(spark, name)}/versions")
    return written


def published_path(spark: SparkSession, df: DataFrame, name: str) -> str:
    """Publish ``df`` and return the folder of the version just written."""
    publish(df, name)
    return f"{table_path(spark, name)}/{_current(spark, name)['version']}"


def _current(spark: SparkSession, name: str) -> Row:
    return spark.read.schema("version string, format string, schema string").json(
        f"{table_path(spark, name)}/versions").orderBy(F.col("version").desc()).first()


def save_model(spark: SparkSession, model, name: str) -> str:
    """Save a fitted model to a fresh folder below ``models/name``; returns the folder."""
    path = f"{table_path(spark, f'models/{name}')}/{_new_version()}"
    model.write().save(path)
    return path


def files_version(df: DataFrame) -> tuple:
    """Changes whenever the files behind ``df`` change; reads file metadata only."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The current version of table ``name``."""
    path, current = table_path(spark, name), _current(spark, name)
    schema = StructType.fromJson(json.loads(current["schema"]))
    return spark.read.schema(schema).format(current["format"]).load(f"{path}/{current['version']}")
