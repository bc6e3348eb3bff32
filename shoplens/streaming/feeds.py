"""File-stream plumbing shared by the streaming jobs: sources, sink locations and triggers.

A job's output table and checkpoint live below the shared output root, in a
folder named after the job and a hash of its source, so each source keeps its
own progress and a restart resumes where the last run stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..session import publish, read_published, table_path
from ..sources.schemas import SCHEMAS

#: A micro-batch takes files up to this size together; a backlog of many small files needs few batches.
MAX_BATCH_BYTES = 64 << 30


def feed_path(data_dir: str, name: str) -> str:
    """Glob matching the export file ``name.parquet`` in ``data_dir``.

    The file source watches folders or patterns; a pattern that matches only
    the one export file (and any later file of the same name) serves both.
    """
    return f"{data_dir.rstrip('/')}/{name}.parq[u]et"


def read_feed(spark: SparkSession, source: str, name: str, max_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes).parquet(source)


def stream_name(job: str, source: str) -> str:
    """Name of the table ``job`` keeps for one source; each source has its own progress."""
    return f"streams/{job}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"


def run_append(df: DataFrame, spark: SparkSession, job: str, source: str) -> DataFrame:
    base = table_path(spark, stream_name(job, source))
    out, checkpoint = f"{base}/table", f"{base}/checkpoint"
    query = (
        df.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    return spark.read.parquet(out)


def run_complete(df: DataFrame, spark: SparkSession, job: str, source: str, finish=None) -> DataFrame:
    """Complete-mode aggregate; every batch publishes the whole result as a new version of the table."""
    name = stream_name(job, source)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(finish(batch) if finish else batch, f"{name}/table")

    query = (
        df.writeStream.outputMode("complete")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", f"{table_path(spark, name)}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_published(spark, f"{name}/table")
