"""Catalog (warehouse) tables: full-refresh loads and managed round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the warehouse dataset (database) if it is missing."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def replace_table(df: DataFrame, database: str, table: str, location: str) -> str:
    """Create the table if needed and replace its contents with ``df``.

    The table is external at ``location``, so its data lives in the shared
    work folder and a rerun replaces it rather than appending.
    """
    name = f"`{database}`.`{table}`"
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return name


def recreate_table(spark: SparkSession, database: str, table: str, ddl: str,
                   location: str) -> str:
    """Drop the table if it exists and create it empty with declared column types."""
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.createDataFrame([], ddl).write.mode("overwrite").parquet(location)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
    return name


def insert_rows(df: DataFrame, table_name: str, overwrite: bool = False) -> None:
    """Insert ``df`` into an existing table by column position."""
    df.write.insertInto(table_name, overwrite=overwrite)
