"""Readers and sinks.

Tables are read with their declared schemas, never inferred ones, so a file
with a drifted type fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import MAX_LENGTHS, SCHEMAS


def read_table(spark: SparkSession, data_dir: str | Mapping[str, DataFrame], name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir/name.<fmt>`` with its declared schema.

    Tables at hand may be given by name instead of a folder, so that a job can run
    on what earlier jobs left.
    """
    if isinstance(data_dir, Mapping):
        return data_dir[name]
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def read_source(spark: SparkSession, fmt: str, options: dict[str, str], schema: T.StructType | None = None) -> DataFrame:
    """Load a document collection through any Spark connector (JSON lines, a document store, ...)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()


def read_documents(spark: SparkSession, path: str, schema: T.StructType, fields: dict[str, str] | None = None,
                   fmt: str = "json") -> DataFrame:
    """Documents without a declared schema, as a table with the columns of ``schema``.

    Every document is looked at for its fields. ``fields`` maps a column to the
    name it has in the documents, where that differs. A field that a document
    lacks, or that no document has, is NULL, as is a value that can't be read as
    the column's type.
    """
    found = read_source(spark, fmt, {"path": path, "primitivesAsString": "true"})
    names = {c.name: (fields or {}).get(c.name, c.name) for c in schema}
    return found.select(*[
        (F.col(f"`{names[c.name]}`") if names[c.name] in found.columns else F.lit(None)).try_cast(c.dataType).alias(c.name)
        for c in schema
    ])


def read_typed(spark: SparkSession, path: str, schema: T.StructType, levels: dict[str, list[str]] | None = None,
               fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Load a typed table; factor levels are kept in each column's metadata."""
    df = spark.read.format(fmt).options(**(options or {})).schema(schema).load(path)
    for column, values in (levels or {}).items():
        df = df.withMetadata(column, {"levels": list(values)})
    return df


def create_table(spark: SparkSession, database: str, name: str, schema: T.StructType, path: str) -> None:
    """A catalogue table with the columns of ``schema`` over the Parquet files in ``path``.

    Text columns with a length limit are declared with it. If the table exists, it
    gets the new files in one step and readers never find it missing. Another session
    that has already read it sees the new rows after ``REFRESH TABLE``.
    """
    table = f"{database}.{name}"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
        return
    declared = T.StructType([
        T.StructField(c.name, T.VarcharType(MAX_LENGTHS[name, c.name]) if (name, c.name) in MAX_LENGTHS else c.dataType)
        for c in schema
    ])
    spark.catalog.createTable(table, path=path, source="parquet", schema=declared)


def preview(df: DataFrame, n: int = 20):
    """A bounded local preview; only ``n`` rows reach the driver."""
    return df.limit(n).toPandas()
