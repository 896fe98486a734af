"""Loads complete landing runs, eleven linked datasets each, into typed lake tables.

Every dataset has a table ``<lake>/<system>_<entity>`` with a partition per run, which also holds
the lines that can't be read and why.  A run's partitions are replaced as a whole, so a load that
was broken off or repeated never doubles a row.  The report doubles as the ledger: a run that it lists with the
same lines is not loaded again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.json import read_fields, with_object
from larder.session import cut_lineage, fresh_dir

_STAMP = "dt_current_timestamp timestamp_ntz"
# Declared columns of each dataset of a landing run.
DATASETS: dict[tuple[str, str], str] = {
    ("mssql", "users"): (
        "user_id array<bigint>, uuid string, first_name string, last_name string, date_birth date, city string, "
        "country string, company_name string, job string, phone_number string, last_access_time bigint, "
        f"time_zone string, {_STAMP}, cpf string"),
    ("mssql", "credit_card"): (
        "id bigint, uid string, credit_card_number string, credit_card_expiry_date date, credit_card_type string, "
        f"user_id array<bigint>, {_STAMP}"),
    ("postgres", "drivers"): (
        "driver_id bigint, uuid string, first_name string, last_name string, date_birth date, city string, "
        "country string, phone_number string, license_number string, vehicle_type string, vehicle_make string, "
        f"vehicle_model string, vehicle_year int, vehicle_license_plate string, {_STAMP}, cpf string"),
    ("postgres", "restaurants"): (
        "restaurant_id bigint, uuid string, name string, address string, city string, country string, "
        "phone_number string, cuisine_type string, opening_time string, closing_time string, "
        f"average_rating decimal(3,2), num_reviews int, {_STAMP}, cnpj string"),
    ("mongodb", "users"): (
        "id bigint, uid string, password string, first_name string, last_name string, username string, email string, "
        "avatar string, gender string, phone_number string, social_insurance_number string, date_of_birth date, "
        "employment struct<title:string,key_skill:string>, address struct<city:string,street_name:string,"
        "street_address:string,zip_code:string,state:string,country:string,coordinates:struct<lat:double,lng:double>>, "
        "credit_card struct<cc_number:string>, subscription struct<plan:string,status:string,payment_method:string,"
        f"term:string>, user_id array<bigint>, {_STAMP}, cpf string"),
    ("mongodb", "payments"): (
        "payment_id bigint, uuid string, order_id bigint, amount decimal(10,2), currency string, payment_method string, "
        f"payment_date timestamp_ntz, status string, {_STAMP}"),
    ("mongodb", "menu"): (
        "menu_id bigint, restaurant_id bigint, uuid string, item_name string, item_description string, "
        f"price decimal(10,2), category string, availability boolean, {_STAMP}, cnpj string"),
    ("salesforce", "merchants"): (
        "merchant_id bigint, name string, contract_type string, category string, sub_category string, "
        f"delivery_time int, {_STAMP}, cnpj string"),
    ("kafka", "merchants"): (
        "merchant_id bigint, city string, address string, min_order decimal(10,2), group_id string, price_range int, "
        f"shift_opening int, shift_closing int, week_availability string, {_STAMP}, cnpj string"),
    ("kafka", "orders"): (
        "order_id string, user_id string, restaurant_cnpj string, menu_id bigint, driver_license_number string, "
        f"order_date timestamp_ntz, total_amount decimal(10,2), payment_id string, {_STAMP}"),
    ("kafka", "status"): f"order_id string, step int, status string, timestamp timestamp_ntz, {_STAMP}",
}
# What an order's columns refer to in its run: dataset and column.
ORDER_REFERENCES = {
    "user_id": ("mssql", "users", "cpf"),
    "restaurant_cnpj": ("postgres", "restaurants", "cnpj"),
    "driver_license_number": ("postgres", "drivers", "license_number"),
    "menu_id": ("mongodb", "menu", "menu_id"),
    "payment_id": ("mongodb", "payments", "uuid"),
}
UNKNOWN = "unknown"
_LINES = "file_name string, line_no int, system string, entity string, record string, run string, dataset string"
_REPORT = ("system string, entity string, lines bigint, loaded bigint, rejected bigint, unresolved bigint, "
           "content bigint, run string")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Every (file, line number) once, with its run and dataset; of different copies the first in order stays.

    A line's run is the last part of its file's name without the ending; lines without a file
    name form the run ``unnamed``.
    """
    run = F.regexp_replace(F.element_at(F.split("file_name", "/"), -1), r"\.json$", "")
    name = F.concat_ws("_", "system", "entity")
    return (lines.groupBy("file_name", "line_no").agg(F.min(F.struct("system", "entity", "record")).alias("line"))
            .select("file_name", "line_no", "line.*", F.coalesce(run, F.lit("unnamed")).alias("run"))
            .withColumn("dataset", F.when(name.isin([f"{s}_{e}" for s, e in DATASETS]), name).otherwise(UNKNOWN)))


def _replace_runs(rows: DataFrame, path: str) -> None:
    """Write ``rows`` and replace only the runs that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path)


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A table written by ``_replace_runs``; one not written yet is empty."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    there = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(ddl).parquet(path) if there else spark.createDataFrame([], ddl)


def dataset(spark: SparkSession, lake: str, system: str, entity: str) -> DataFrame:
    """The typed table of one dataset, all runs, with the file and line that each row came from."""
    ddl = f"file_name string, line_no int, {DATASETS[system, entity]}, reason string, run string"
    return _read(spark, f"{lake}/{system}_{entity}", ddl).where("reason is null").drop("reason")


def quarantine(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """The lines of a dataset (``<system>_<entity>`` or ``unknown``) that can't be read, and why."""
    ddl = "file_name string, line_no int, record string, reason string, run string"
    return _read(spark, f"{lake}/{name}", ddl).where("reason is not null")


def _typed(lines: DataFrame, ddl: str) -> DataFrame:
    """Each line parsed once: the declared columns, or else its text and the reason it can't be read."""
    schema = T.StructType.fromDDL(ddl)
    fields, fits = read_fields(F.col("value"), schema)
    parsed = with_object(lines, "record", "value").select(
        "*", fields.alias("fields"), F.when(F.col("value").isNull(), "malformed").when(~fits, "type").alias("reason"))
    good = F.col("reason").isNull()
    return parsed.select("file_name", "line_no", *(F.when(good, F.col(f"fields.{f.name}")).alias(f.name) for f in schema),
                         F.when(~good, F.col("record")).alias("record"), "reason", "run")


def _unresolved_orders(spark: SparkSession, lake: str, runs: DataFrame) -> DataFrame:
    """Orders per run with a reference that no loaded row of the run holds.

    The referred keys are written before they are joined, so a restaurant that a large share of
    the orders name is split over tasks.
    """
    known = reduce(DataFrame.unionByName, (
        dataset(spark, lake, system, entity).join(runs, "run", "left_semi")
        .select("run", F.lit(name).alias("name"), F.col(column).cast("string").alias("value")).distinct()
        for name, (system, entity, column) in ORDER_REFERENCES.items()))
    references = F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).cast("string").alias("value")) for n in ORDER_REFERENCES))
    orders = dataset(spark, lake, "kafka", "orders").join(runs, "run", "left_semi")
    named = orders.select("run", "file_name", "line_no", F.inline(references)).where("value is not null")
    missing = named.join(cut_lineage(known), ["run", "name", "value"], "left_anti")
    return (missing.select("run", "file_name", "line_no").distinct().groupBy("run").count()
            .select("run", F.lit("kafka").alias("system"), F.lit("orders").alias("entity"), F.col("count").alias("unresolved")))


def _unresolved_statuses(spark: SparkSession, lake: str, runs: DataFrame) -> DataFrame:
    """Status rows per run whose order the run doesn't hold; summed per order before they are joined."""
    table = lambda entity: dataset(spark, lake, "kafka", entity).join(runs, "run", "left_semi").where("order_id is not null")
    missing = table("status").groupBy("run", "order_id").count().join(table("orders"), ["run", "order_id"], "left_anti")
    return missing.groupBy("run").agg(F.lit("kafka").alias("system"), F.lit("status").alias("entity"),
                                      F.sum("count").alias("unresolved"))


def _load(spark: SparkSession, lines: DataFrame, runs: DataFrame, lake: str) -> None:
    """Write every dataset's rows of these runs, side by side, then the report on them."""
    def write(name: str, ddl: str | None) -> None:
        own = lines.where(F.col("dataset") == name)
        rows = _typed(own, ddl) if ddl else own.drop("dataset").withColumn("reason", F.lit("dataset"))
        _replace_runs(rows, f"{lake}/{name}")

    tables = {f"{system}_{entity}": ddl for (system, entity), ddl in DATASETS.items()} | {UNKNOWN: None}
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, tables, tables.values()))

    counts = []
    for name in tables:
        system, entity = name.split("_", 1) if name != UNKNOWN else (None, None)
        names = [F.col("system"), F.col("entity")] if system is None else [F.lit(system), F.lit(entity)]
        ddl = "system string, entity string, reason string, run string"
        counts.append(_read(spark, f"{lake}/{name}", ddl).join(runs, "run", "left_semi").select(
            "run", names[0].alias("system"), names[1].alias("entity"), "reason"))
    counted = reduce(DataFrame.unionByName, counts).groupBy("run", "system", "entity").agg(
        F.count("*").alias("lines"), F.count_if(F.col("reason").isNull()).alias("loaded"), F.count("reason").alias("rejected"))
    unresolved = _unresolved_orders(spark, lake, runs).unionByName(_unresolved_statuses(spark, lake, runs))
    report = (counted.join(unresolved, ["run", "system", "entity"], "left").join(runs, "run")
              .withColumn("unresolved", F.coalesce("unresolved", F.lit(0))))
    _replace_runs(report.select([f.name for f in T.StructType.fromDDL(_REPORT)]), f"{lake}/_report")


def load_runs(lines: DataFrame, lake: str) -> DataFrame:
    """Load the runs among ``lines`` that the lake does not hold yet, and report on all of them.

    ``lines`` has file_name, line_no, system, entity and record.  Lines of a dataset not declared
    here are quarantined in ``unknown``.  Returns per run, system and entity the distinct lines,
    how many were loaded and rejected, and how many loaded ones refer to a row that their run lacks.
    """
    spark = lines.sparkSession
    staged = fresh_dir(spark, "landing_lines")
    distinct_lines(lines).write.partitionBy("dataset").parquet(staged)
    received = spark.read.schema(_LINES).parquet(staged)
    content = F.bit_xor(F.xxhash64("file_name", "line_no", "system", "entity", "record")).alias("content")
    runs = cut_lineage(received.groupBy("run").agg(content))
    ledger = lambda: _read(spark, f"{lake}/_report", _REPORT)
    new = cut_lineage(runs.join(ledger().select("run", "content"), ["run", "content"], "left_anti"))
    if not new.isEmpty():
        _load(spark, received.join(new.select("run"), "run", "left_semi"), new, lake)
    return ledger().join(runs, ["run", "content"], "left_semi").select(
        "run", "system", "entity", "lines", "loaded", "rejected", "unresolved")
