"""Typed loads of the landing zone's JSON lines, the quarantine and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import landing, zone
from larder.session import job_dir
from larder.sinks.lake import write_parquet
from larder.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_records")


def load_and_quarantine(spark: SparkSession, lines: DataFrame, system: str, entity: str,
                        out: str | None = None) -> DataFrame:
    """Write one entity's typed table and its quarantined lines; return the table."""
    typed, bad = landing.split_entity(lines, system, entity)
    base = out or job_dir(spark, "lake", "bronze", "landing")
    write_parquet(bad, f"{base}/_quarantine/{system}_{entity}")
    write_parquet(typed, f"{base}/{system}_{entity}")
    return spark.read.parquet(f"{base}/{system}_{entity}")


def landing_users_load(spark: SparkSession, root: str) -> DataFrame:
    """The mssql users landing lines as a typed table; unreadable lines quarantined."""
    return load_and_quarantine(spark, _lines(spark, root), "mssql", "users")


def landing_credit_cards_load(spark: SparkSession, root: str) -> DataFrame:
    """The mssql credit_card landing lines as a typed table; unreadable lines quarantined."""
    return load_and_quarantine(spark, _lines(spark, root), "mssql", "credit_card")


def landing_crm_merchants_load(spark: SparkSession, root: str) -> DataFrame:
    """The CRM-shaped merchant landing lines as a typed table; unreadable lines quarantined."""
    return load_and_quarantine(spark, _lines(spark, root), "salesforce", "merchants")


def landing_ops_merchants_load(spark: SparkSession, root: str) -> DataFrame:
    """The operations-shaped merchant landing lines as a typed table; unreadable lines quarantined."""
    return load_and_quarantine(spark, _lines(spark, root), "kafka", "merchants")


def landing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines that cannot be read against their entity's schema, with the reason."""
    return landing.rejects(_lines(spark, root))


def crm_subcategory_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """CRM merchant lines whose sub-category does not belong to their category."""
    return landing.subcategory_mismatches(landing.load_entity(_lines(spark, root), "salesforce", "merchants"))


def landing_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: run id, lines received, distinct lines and lines quarantined."""
    return landing.file_summary(_lines(spark, root))


def landing_zone_load(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Complete landing runs as typed lake tables, one per dataset, with a report on each run."""
    return zone.load_runs(read_table(spark, root, "landing_runs"), lake or job_dir(spark, "lake", "landing_zone"))
