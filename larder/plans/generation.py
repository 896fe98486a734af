"""Generation jobs: seeded entity tables, enrichment columns, the landing-zone
build and the document-collection seed.

When ``n`` is not given, a generator takes its row count from the matching
input table (an aggregate, not a collect), so generated volumes follow the
data they stand in for.
"""

from __future__ import annotations

import calendar
import logging
import zlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import draws, temporal
from larder.generators import entities as G
from larder.operators import status as st
from larder.operators.rows import batch_audit as audit_op
from larder.operators.rows import dense_ordinal, positional_attach
from larder.session import job_dir
from larder.sinks.documents import append_documents, landing_json
from larder.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_AS_OF = datetime(2026, 12, 31, 23, 59, 59, 999000)
DEFAULT_SEED = 42


def _count(spark: SparkSession, root: str, table: str, system: str | None = None,
           entity: str | None = None) -> int:
    df = read_table(spark, root, table)
    if system is not None:
        df = df.filter((F.col("system") == system) & (F.col("entity") == entity))
    return df.count()


def gen_users(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED,
              as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """n seeded user rows (n defaults to the user_docs row count)."""
    return G.users(spark, n if n is not None else _count(spark, root, "user_docs"), seed, as_of)


def gen_customers(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED,
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """n seeded customer records with nested objects (n defaults to the user_docs row count)."""
    return G.customers(spark, n if n is not None else _count(spark, root, "user_docs"), seed, as_of)


def gen_drivers(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED,
                as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """n seeded driver rows (n defaults to the drivers row count)."""
    return G.drivers(spark, n if n is not None else _count(spark, root, "drivers"), seed, as_of)


def gen_restaurants(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED,
                    as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """n seeded restaurant rows (n defaults to the restaurants row count)."""
    return G.restaurants(spark, n if n is not None else _count(spark, root, "restaurants"), seed, as_of)


def gen_menu(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED,
             as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """n seeded menu item rows (n defaults to the menu_items row count)."""
    return G.menu(spark, n if n is not None else _count(spark, root, "menu_items"), seed, as_of)


def gen_payments(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED,
                 as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """n seeded payment rows (n defaults to the payment_docs row count)."""
    return G.payments(spark, n if n is not None else _count(spark, root, "payment_docs"), seed, as_of)


def gen_credit_cards(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED,
                     as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """n seeded credit cards (n defaults to the mssql credit_card landing line count)."""
    if n is None:
        n = _count(spark, root, "landing_records", "mssql", "credit_card")
    return G.credit_cards(spark, n, seed, as_of)


def gen_crm_merchants(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED,
                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """n seeded CRM merchants (n defaults to the salesforce merchants landing line count)."""
    if n is None:
        n = _count(spark, root, "landing_records", "salesforce", "merchants")
    return G.crm_merchants(spark, n, seed, as_of)


def gen_merchants(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED,
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """n seeded operations merchants (n defaults to the kafka merchants landing line count)."""
    if n is None:
        n = _count(spark, root, "landing_records", "kafka", "merchants")
    return G.merchants(spark, n, seed, as_of)


def order_parents(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, str]]:
    return {
        "user_id": (read_table(spark, root, "user_docs"), "cpf"),
        "restaurant_cnpj": (read_table(spark, root, "restaurants"), "cnpj"),
        "menu_id": (read_table(spark, root, "menu_items"), "menu_id"),
        "driver_license_number": (read_table(spark, root, "drivers"), "license_number"),
        "payment_id": (read_table(spark, root, "payment_docs"), "uuid"),
    }


def gen_orders(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED,
               as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """n orders whose foreign keys are drawn uniformly over the parent tables' rows
    (n defaults to the food_orders row count)."""
    if n is None:
        n = _count(spark, root, "food_orders")
    return G.orders(spark, n, seed, as_of, order_parents(spark, root))


def attach_user_ids(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, length: int = 100) -> DataFrame:
    """Drivers with a drawn user_id list of ``length`` integers added last."""
    return G.attach_user_ids(read_table(spark, root, "drivers"), seed, length)


def attach_cpf(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
               ids: DataFrame | None = None, ids_order: str = "position", ids_col: str = "cpf") -> DataFrame:
    """Each driver's uuid with a fresh valid cpf, or, given ``ids``, the i-th
    supplied value for the i-th row in (dt_current_timestamp, row_in_batch) order."""
    drivers = read_table(spark, root, "drivers")
    if ids is None:
        return G.attach_cpf(drivers, seed).select("uuid", "cpf")
    numbered = dense_ordinal(drivers, ["dt_current_timestamp", "row_in_batch", "uuid"], "_pos")
    return positional_attach(numbered, "_pos", ids, ids_order, ids_col, "cpf").select("uuid", "cpf")


def attach_cnpj(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each restaurant's uuid with a fresh valid cnpj."""
    return G.attach_cnpj(read_table(spark, root, "restaurants"), seed).select("uuid", "cnpj")


def pattern_fill(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                 licence_mask: str = "??######", plate_mask: str = "???###") -> DataFrame:
    """Each driver's uuid with a new licence number and plate drawn from masks."""
    drivers = read_table(spark, root, "drivers")
    key = draws.row_key(*[F.col(c) for c in drivers.columns])
    return drivers.select("uuid", draws.fill_mask(licence_mask, seed, "licence", key).alias("license_number"),
                          draws.fill_mask(plate_mask, seed, "plate", key).alias("vehicle_license_plate"))


def stamp_batch(spark: SparkSession, root: str, batch_ts: datetime = datetime(2027, 1, 1, 12, 30, 45, 123999)) -> DataFrame:
    """Drivers with dt_current_timestamp set to one batch time (truncated to ms)."""
    return G.stamp_batch(read_table(spark, root, "drivers"), batch_ts)


def batch_audit(spark: SparkSession, root: str, sample: bool = False) -> DataFrame:
    """Row count, column names, emptiness and an opt-in sample row of food_orders."""
    return audit_op(read_table(spark, root, "food_orders"), sample)


def sql_over_frame(spark: SparkSession, root: str, name: str = "restaurants_frame",
                   statement: str | None = None) -> DataFrame:
    """Run a SQL statement over the restaurants table registered under ``name``."""
    read_table(spark, root, "restaurants").createOrReplaceTempView(name)
    return spark.sql(statement or f"SELECT * FROM {name}")


# Landing zone ----------------------------------------------------------------

# The eleven datasets of one landing run: (system, entity, generator, enrichments).
LANDING_DATASETS = [
    ("mssql", "users", "users", ("user_id", "cpf")),
    ("mssql", "credit_card", "credit_cards", ("user_id",)),
    ("postgres", "drivers", "drivers", ("cpf",)),
    ("postgres", "restaurants", "restaurants", ("cnpj",)),
    ("mongodb", "users", "customers", ("user_id", "cpf")),
    ("mongodb", "payments", "payments", ()),
    ("mongodb", "menu", "menu", ("cnpj",)),
    ("salesforce", "merchants", "crm_merchants", ("cnpj",)),
    ("kafka", "merchants", "merchants", ("cnpj",)),
]


def _enrich(df: DataFrame, seed: int, tag: str, columns: tuple[str, ...], as_of: datetime) -> DataFrame:
    """Add the landing enrichment columns, keyed by (dataset, row position)."""
    key = F.xxhash64(F.lit(tag), F.col("_pos"))
    if "user_id" in columns:
        df = G.attach_user_ids(df, seed, key=key)
    df = G.stamp_batch(df, as_of)
    if "cpf" in columns:
        df = G.attach_cpf(df, seed + 1, key=key)
    if "cnpj" in columns:
        df = G.attach_cnpj(df, seed + 2, key=key)
    return df


def _run_seed(seed: int, run_time: datetime) -> int:
    """A seed of one run: other runs draw other rows, the same run repeats exactly."""
    return zlib.crc32(f"{seed} {run_time.isoformat()}".encode())


def build_landing_zone_run(spark: SparkSession, root: str, prefix: str | None = None, n: int | None = None,
                           seed: int = DEFAULT_SEED, run_time: datetime | None = None) -> DataFrame:
    """Generate one run of the eleven linked landing datasets and write each as
    JSON records (null fields kept) under ``<prefix>/<system>/<entity>/<run>``.

    ``root``'s landing_records is the landing zone already present: a run id
    it already holds is refused, and no earlier run is rewritten (each
    dataset folder must not exist yet).  Orders link to the users,
    restaurants, menu, drivers and payments of the same run; each order
    expands into its nine statuses.  Returns a manifest of what was written.
    """
    n = 10000 if n is None else n
    run_time = run_time or datetime.now()
    run_id = run_time.strftime("%Y_%m_%d_%H_%M_%S")
    seed = _run_seed(seed, run_time)
    present = (read_table(spark, root, "landing_records")
               .filter(F.element_at(F.split("file_name", "/"), -1).startswith(run_id)).limit(1).count())
    if present:
        raise ValueError(f"run {run_id} is already in the landing zone; refusing to overwrite it")
    prefix = (prefix or job_dir(spark, "landing")).rstrip("/")
    gens = {"users": G.users, "credit_cards": G.credit_cards, "drivers": G.drivers,
            "restaurants": G.restaurants, "customers": G.customers, "payments": G.payments,
            "menu": G.menu, "crm_merchants": G.crm_merchants, "merchants": G.merchants}
    manifest, frames = [], {}
    for system, entity, gen, enrich_cols in LANDING_DATASETS:
        df = gens[gen](spark, n, seed, run_time, position=True)
        df = _enrich(df, seed, f"{system}/{entity}", enrich_cols, run_time)
        frames[(system, entity)] = df
        out = df.drop("_pos")
        if "last_access_time" in out.columns:
            # Landing user records carry the last access as epoch milliseconds.
            out = out.withColumn("last_access_time",
                                 (temporal.epoch_micros(F.col("last_access_time")) / F.lit(1000)).cast("bigint"))
        path = landing_json(out, prefix, system, entity, run_id)
        manifest.append((system, entity, path, n))

    # Parents are the generated frames themselves: recomputing them gives the
    # rows just written, and their positions are already dense ordinals.
    parents = {
        "user_id": (frames[("mssql", "users")], "cpf", "_pos"),
        "restaurant_cnpj": (frames[("postgres", "restaurants")], "cnpj", "_pos"),
        "menu_id": (frames[("mongodb", "menu")], "menu_id", "_pos"),
        "driver_license_number": (frames[("postgres", "drivers")], "license_number", "_pos"),
        "payment_id": (frames[("mongodb", "payments")], "uuid", "_pos"),
    }
    orders = G.stamp_batch(G.orders(spark, n, seed, run_time, parents), run_time)
    orders_path = landing_json(orders, prefix, "kafka", "orders", run_id)
    manifest.append(("kafka", "orders", orders_path, n))
    starts = spark.read.schema("order_id string").json(orders_path) \
        .withColumn("start", G.batch_stamp(run_time))
    status = G.stamp_batch(st.timeline(starts, seed), run_time)
    status_path = landing_json(status, prefix, "kafka", "status", run_id)
    manifest.append(("kafka", "status", status_path, 9 * n))
    return spark.createDataFrame(manifest, "system string, entity string, path string, rows bigint")


def build_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """One landing run (10,000 rows per dataset) added to the landing zone."""
    from larder import cli
    return cli.run(spark, "landing", root, prefix=None, rows=10000, seed=DEFAULT_SEED, run_time=datetime.now())


def seed_documents_run(spark: SparkSession, root: str, target: str | None = None, n: int | None = None,
                       seed: int = DEFAULT_SEED, run_time: datetime | None = None) -> DataFrame:
    """Append one run of n users and n payments to the document collections.

    User i and payment i share one cpf (paired by generated position); each
    document gets a 24-hex-digit object id and a user_id list.  ``n``
    defaults to the size of the user collection in ``root``.  Returns the
    documents appended by this run, users and payments, with their collection.
    """
    run_time = run_time or datetime.now()
    seed = _run_seed(seed, run_time)
    if n is None:
        n = _count(spark, root, "user_docs")
    target = (target or job_dir(spark, "documents")).rstrip("/")
    # Object ids carry the run's wall time as UTC seconds, whatever the machine's zone.
    seconds = calendar.timegm(run_time.timetuple())

    def object_id(kind: int) -> F.Column:
        return F.concat(F.lower(F.lpad(F.hex(F.lit(seconds)), 8, "0")), F.lit(f"{kind:02x}"),
                        F.lower(F.lpad(F.hex(F.col("_pos")), 14, "0")))

    shared = G.attach_cpf(spark.range(0, n).select(F.col("id").alias("_pos")), seed + 1,
                          key=F.xxhash64(F.lit(run_time.isoformat()), F.col("_pos")))
    users = _enrich(G.users(spark, n, seed, run_time, position=True), seed, "users", ("user_id",), run_time)
    users = users.join(shared, "_pos").withColumn("_id", object_id(1))
    pays = _enrich(G.payments(spark, n, seed + 3, run_time, position=True), seed, "payments", ("user_id",),
                   run_time)
    pays = pays.join(shared, "_pos").withColumn("_id", object_id(2))
    append_documents(users.drop("_pos"), target, "users")
    append_documents(pays.drop("_pos"), target, "payments")
    keys = ["_pos", "_id", "uuid", "cpf", "dt_current_timestamp"]
    return (users.select(F.lit("users").alias("collection"), *keys)
            .unionByName(pays.select(F.lit("payments").alias("collection"), *keys)))


def seed_documents(spark: SparkSession, root: str) -> DataFrame:
    """One run of users and payments appended to the document collections (documents mode)."""
    from larder import cli
    return cli.run(spark, "documents", root, target=None, rows=None, seed=DEFAULT_SEED, run_time=None)


# Equivalent SQL (DuckDB), an independent statement of the results, for the jobs whose result is fixed by their input.
BATCH_AUDIT_SQL = """
SELECT count(*) AS row_count,
       ['order_id', 'user_id', 'restaurant_cnpj', 'menu_id', 'driver_license_number', 'order_date',
        'total_amount', 'payment_id', 'dt_current_timestamp'] AS columns,
       count(*) = 0 AS is_empty, CAST(NULL AS VARCHAR) AS sample
FROM food_orders
"""

SQL_OVER_FRAME_SQL = "SELECT * FROM restaurants"

STAMP_BATCH_SQL = """
SELECT * REPLACE (TIMESTAMP '2027-01-01 12:30:45.123' AS dt_current_timestamp) FROM drivers
"""
