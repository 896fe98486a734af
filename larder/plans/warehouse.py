"""Full-refresh pipelines into the lake and the warehouse, the silver rewrite,
the order lake merge and the catalog round trip.

Each refresh is two Spark actions per table: a scan, projection and bronze
Parquet write (counted on the fly with an observation, not a second pass),
then a bronze scan and a warehouse table overwrite.  No row passes through
the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import temporal
from larder.operators import orders as order_ops
from larder.operators.rows import audited, report_audit
from larder.session import cut_lineage, fresh_dir, job_dir
from larder.sinks.catalog import ensure_database, replace_table
from larder.sinks.lake import layer_path, publish, refuse_overlap, write_parquet
from larder.sources.files import document_scan
from larder.sources.relational import JdbcStore
from larder.tables import FOOD_ORDERS, MENU_ITEMS, SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)

WAREHOUSE_DB = "datalake"

# Warehouse projections: the columns each table keeps, in order.
def driver_projection() -> list[str | Column]:
    return [
        "driver_id", "uuid", "first_name", "last_name",
        temporal.date_text(F.col("date_birth")).alias("date_birth"),
        "city", "country", "phone_number", "license_number", "vehicle_type", "vehicle_make",
        "vehicle_model", "vehicle_year", "vehicle_license_plate", "cpf",
        temporal.timestamp_text(F.col("dt_current_timestamp")).alias("dt_current_timestamp"),
    ]



RESTAURANT_PROJECTION = ["restaurant_id", "uuid", "name", "address", "city", "country", "phone_number",
                         "cuisine_type", "opening_time", "closing_time", "average_rating",
                         "num_reviews", "cnpj", "dt_current_timestamp"]
USER_PROJECTION = ["user_id", "uuid", "first_name", "last_name", "date_birth", "city", "country",
                   "company_name", "job", "phone_number", "time_zone", "dt_current_timestamp", "cpf"]
PAYMENT_PROJECTION = ["payment_id", "uuid", "order_id", "amount", "currency", "payment_method",
                      "payment_date", "status", "user_id", "cpf", "dt_current_timestamp"]


@dataclass
class Refresh:
    table: DataFrame
    audit: dict
    bronze: str


def lake_root(spark: SparkSession) -> str:
    return job_dir(spark, "lake")


def warehouse_location(spark: SparkSession, table: str) -> str:
    return job_dir(spark, "warehouse", WAREHOUSE_DB, table)


def load_warehouse(spark: SparkSession, bronze: str, table: str, database: str = WAREHOUSE_DB) -> DataFrame:
    """Create the warehouse dataset and table if missing and replace the table's
    contents from the bronze snapshot."""
    ensure_database(spark, database, job_dir(spark, "warehouse", database))
    name = replace_table(spark.read.parquet(bronze), database, table, warehouse_location(spark, table))
    return spark.table(name)


def refresh(spark: SparkSession, source: DataFrame, table: str, projection: list,
            lake: str | None = None, database: str = WAREHOUSE_DB) -> Refresh:
    """Source → projection → audited bronze snapshot → warehouse table."""
    projected = source.select(*projection)
    counted, obs = audited(projected, table)
    bronze = publish(counted, lake or lake_root(spark), "bronze", table)
    audit = report_audit(table, projected.columns, obs)
    return Refresh(load_warehouse(spark, bronze, table, database), audit, bronze)


@dataclass(frozen=True)
class Database:
    """How to reach the relational source: JDBC URL, driver options such as user and
    password, and over how many connections to read a table."""
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    connections: int = 1


_KEYS = {"drivers": "driver_id", "restaurants": "restaurant_id"}


def relational_source(spark: SparkSession, root: str, table: str, database: Database | None = None) -> DataFrame:
    """The relational table as a DataFrame: from a database when one is given, in even
    ranges of the table's id, else from its Parquet export under ``root``."""
    if database is None:
        return read_table(spark, root, table)
    store = JdbcStore(spark, database.url, database.properties)
    if database.connections == 1:
        return store.read(table)
    return store.read_evenly(table, _KEYS[table], database.connections)


def drivers_to_warehouse(spark: SparkSession, root: str, database: Database | None = None) -> DataFrame:
    """Full refresh of drivers through bronze; birth date and batch time as text."""
    return refresh(spark, relational_source(spark, root, "drivers", database), "drivers", driver_projection()).table


def restaurants_to_warehouse(spark: SparkSession, root: str, database: Database | None = None) -> DataFrame:
    """Full refresh of restaurants through bronze, values unchanged."""
    source = relational_source(spark, root, "restaurants", database)
    return refresh(spark, source, "restaurants", RESTAURANT_PROJECTION).table


def _collection(spark: SparkSession, root: str, table: str, export: str | None) -> DataFrame:
    """A document collection from the folder of its JSON export, else from its Parquet export under ``root``."""
    return document_scan(spark, export, SCHEMAS[table]) if export else read_table(spark, root, table)


def users_to_warehouse(spark: SparkSession, root: str, export: str | None = None) -> DataFrame:
    """Full refresh of the users collection, without object id and last access."""
    return refresh(spark, _collection(spark, root, "user_docs", export), "users", USER_PROJECTION).table


def payments_to_warehouse(spark: SparkSession, root: str, export: str | None = None) -> DataFrame:
    """Full refresh of the payments collection, without the object id."""
    return refresh(spark, _collection(spark, root, "payment_docs", export), "payments", PAYMENT_PROJECTION).table


def freshness(table: DataFrame, name: str) -> DataFrame:
    """One row on a warehouse table: its rows, the newest batch time and how many rows carry it."""
    times = table.groupBy(F.col("dt_current_timestamp").cast("timestamp_ntz").alias("batch")).agg(F.count("*").alias("n"))
    return times.agg(F.lit(name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                     F.max("batch").alias("latest_batch"),
                     F.coalesce(F.max_by("n", "batch"), F.lit(0)).alias("latest_rows"))


def warehouse_refresh(spark: SparkSession, root: str, users_export: str | None = None,
                      payments_export: str | None = None, database: Database | None = None) -> DataFrame:
    """Refresh all four warehouse tables in one run and report how fresh each one is."""
    tables = {"drivers": drivers_to_warehouse(spark, root, database),
              "restaurants": restaurants_to_warehouse(spark, root, database),
              "users": users_to_warehouse(spark, root, users_export),
              "payments": payments_to_warehouse(spark, root, payments_export)}
    return reduce(DataFrame.unionByName, (freshness(table, name) for name, table in tables.items()))


def driver_preview(spark: SparkSession, source: DataFrame, n: int = 10) -> DataFrame:
    """At most ``n`` drivers, projected as in the warehouse; which ones is open."""
    return source.select(*driver_projection()).limit(n)


def reload_drivers_from_bronze(spark: SparkSession, lake: str | None = None) -> DataFrame | None:
    """Reload the warehouse drivers table from the existing bronze snapshot, if any."""
    bronze = layer_path(lake or lake_root(spark), "bronze", "drivers")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(bronze)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        log.warning("no bronze drivers snapshot at %s; nothing to reload", bronze)
        return None
    return load_warehouse(spark, bronze, "drivers")


def driver_preview_load(spark: SparkSession, root: str, n: int = 10, database: Database | None = None) -> DataFrame:
    """Manual run: a ten-driver preview, and, as a separate step, a reload of the
    warehouse drivers table from the bronze snapshot already in the lake.

    From a JDBC source the limit is pushed into the database query where the
    dialect supports it, so only ``n`` rows are read."""
    preview = driver_preview(spark, relational_source(spark, root, "drivers", database), n)
    reload_drivers_from_bronze(spark)
    return preview


def rewrite(spark: SparkSession, source: str, destination: str,
            step: Callable[[DataFrame], DataFrame] | None = None,
            schema: str | None = None) -> DataFrame:
    """Pass a Parquet table through a row step and write it to ``destination``.

    The default step is the identity.  A destination equal to or inside the
    source is refused before anything is written.  An empty input writes an
    empty table with the input schema.
    """
    refuse_overlap(source, destination)
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(source)
    out = step(df) if step else df
    write_parquet(out, destination, mode="overwrite")
    return spark.read.parquet(destination)


def batch_step(fn, schema: str) -> Callable[[DataFrame], DataFrame]:
    """A pandas step applied batch by batch (Arrow), for logic columns cannot express."""
    return lambda df: df.mapInPandas(lambda batches: (fn(b) for b in batches), schema)


def silver_rewrite(spark: SparkSession, root: str, step=None, table: str = "food_orders") -> DataFrame:
    """Bronze food_orders through a row step (identity by default) into silver."""
    dest = layer_path(lake_root(spark), "silver", table)
    return rewrite(spark, table_path(root, table), dest, step, FOOD_ORDERS)


def merge_orders(spark: SparkSession, batch: DataFrame, lake_table: str) -> int:
    """Merge one landing batch into the order lake: insert orders not yet present.

    The table is partitioned by order_day; the anti-join matches on
    (order_day, order_id), so only the partitions of the batch's days are
    read.  When the table already exists the rows to insert are materialised
    before the append, so a retry cannot read the table it is changing.  The
    inserted count is observed during the write.
    """
    first = order_ops.order_dedup(batch).withColumn("order_day", F.to_date("order_date"))
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(lake_table)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    exists = fs.exists(jvm_path)
    if exists:
        present = spark.read.schema(FOOD_ORDERS + ", order_day date").parquet(lake_table) \
            .select("order_day", "order_id")
        # Only the partitions between the batch's first and last order day are read.
        day = F.to_date("order_date")
        span = batch.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
        present = present.filter(F.col("order_day").between(span.first, span.last))
        first = first.join(present, ["order_day", "order_id"], "left_anti")
    # Range-partitioned on (order_day, order_id): each task writes a few
    # contiguous days, and a large day is split across tasks.
    new = first.select(*order_ops.ORDER_COLUMNS, "order_day").repartitionByRange("order_day", "order_id")
    if exists:
        # Materialised before the append, so the rows written are exactly the
        # rows checked, even if a task is retried after the append began.
        new = cut_lineage(new)
    counted, obs = audited(new, "orders_merge")
    write_parquet(counted, lake_table, mode="append", partition_by=["order_day"])
    return obs.get.get("rows", 0)


def orders_merge_into_lake(spark: SparkSession, root: str, lake_table: str | None = None) -> DataFrame:
    """Merge the order feed into a fresh order lake table and return the table."""
    target = lake_table or fresh_dir(spark, "lake", "orders_by_day")
    merge_orders(spark, read_table(spark, root, "food_orders"), target)
    return spark.read.schema(FOOD_ORDERS + ", order_day date").parquet(target)


def managed_table_roundtrip(spark: SparkSession, root: str, database: str = "larder",
                           table: str = "menu_items") -> DataFrame:
    """Drop the catalog table, create it with declared types, insert every row
    and read it back."""
    ensure_database(spark, database, job_dir(spark, "catalog", database))
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    location = fresh_dir(spark, "catalog", database, table)
    spark.sql(f"CREATE TABLE {name} ({MENU_ITEMS}) USING parquet LOCATION '{location}'")
    read_table(spark, root, "menu_items").write.insertInto(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


# Equivalent SQL (DuckDB), an independent statement of the results, for the refresh jobs.
DRIVERS_TO_WAREHOUSE_SQL = """
SELECT driver_id, uuid, first_name, last_name, strftime(date_birth, '%Y-%m-%d') AS date_birth, city,
       country, phone_number, license_number, vehicle_type, vehicle_make, vehicle_model, vehicle_year,
       vehicle_license_plate, cpf,
       CASE WHEN microsecond(dt_current_timestamp) % 1000000 = 0
            THEN strftime(dt_current_timestamp, '%Y-%m-%d %H:%M:%S')
            ELSE rtrim(strftime(dt_current_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '0') END AS dt_current_timestamp
FROM drivers
"""

RESTAURANTS_TO_WAREHOUSE_SQL = """
SELECT restaurant_id, uuid, name, address, city, country, phone_number, cuisine_type, opening_time,
       closing_time, average_rating, num_reviews, cnpj, dt_current_timestamp FROM restaurants
"""

USERS_TO_WAREHOUSE_SQL = """
SELECT user_id, uuid, first_name, last_name, date_birth, city, country, company_name, job,
       phone_number, time_zone, dt_current_timestamp, cpf FROM user_docs
"""

PAYMENTS_TO_WAREHOUSE_SQL = """
SELECT payment_id, uuid, order_id, amount, currency, payment_method, payment_date, status, user_id,
       cpf, dt_current_timestamp FROM payment_docs
"""

SILVER_REWRITE_SQL = "SELECT * FROM food_orders"

MANAGED_TABLE_ROUNDTRIP_SQL = "SELECT * FROM menu_items"

WAREHOUSE_REFRESH_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, count(*) AS row_count, max(dt_current_timestamp) AS latest_batch,
  count(*) FILTER (dt_current_timestamp = (SELECT max(dt_current_timestamp) FROM {source})) AS latest_rows
FROM {source}""" for name, source in
    {"drivers": "drivers", "restaurants": "restaurants", "users": "user_docs", "payments": "payment_docs"}.items())

ORDERS_MERGE_INTO_LAKE_SQL = """
SELECT order_id, user_id, restaurant_cnpj, menu_id, driver_license_number, order_date, total_amount,
       payment_id, dt_current_timestamp, CAST(order_date AS DATE) AS order_day
FROM (SELECT order_id, user_id, restaurant_cnpj, menu_id, driver_license_number, order_date,
             total_amount, payment_id, dt_current_timestamp,
             row_number() OVER (PARTITION BY order_id ORDER BY dt_current_timestamp) AS rn
      FROM food_orders) WHERE rn = 1
"""
