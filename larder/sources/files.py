"""File sources: JSON records (one array per file or one object per line),
document collections exported as JSON or Parquet, and Parquet tables.

Every reader takes a declared schema; nothing is inferred, so a field that
changes type upstream surfaces as a null or a quarantined line rather than a
silently different column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import text


def json_records(spark: SparkSession, path: str, schema: str, array_files: bool = False) -> DataFrame:
    """JSON records under ``path``: one object per line, or, with
    ``array_files``, one JSON array of objects per file (read whole-file, so
    such files should stay small; prefer JSON lines for large landings)."""
    return spark.read.schema(schema).option("multiLine", str(array_files).lower()).json(path)


def document_scan(spark: SparkSession, path: str, schema: str, fmt: str = "json",
                  typed_ids: bool = False) -> DataFrame:
    """A whole document collection exported to files, with its declared schema.

    A value that doesn't fit its column fails the read, since a null in its place would
    replace good data further on.
    Extended JSON object ids arrive as ``{"$oid": ...}`` or plain text; with
    ``typed_ids`` an ``_id_time`` column holds the creation time the id carries.
    """
    df = spark.read.schema(schema).option("mode", "FAILFAST").format(fmt).load(path)
    if typed_ids and "_id" in df.columns:
        df = df.withColumn("_id_time", text.object_id_time(F.col("_id")))
    return df


def parquet_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A Parquet table (file or folder); the schema, if given, prunes and types the scan."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
