"""Order-feed transforms: dedup, lateness, enrichment, orphans, daily and
calendar rollups, and approximate per-restaurant statistics.

The feed delivers some orders twice (an exact copy in the same batch, or the
same row again in a later batch), and one chain restaurant receives a large
share of all orders.  Per-restaurant work is therefore aggregate-based
(partial aggregation before the shuffle) and joins keyed on the restaurant
leave skew handling to adaptive execution, which splits oversized partitions
of the big side or broadcasts a side it has measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import temporal
from larder.operators.rows import first_per_key_agg, keep_first
from larder.session import cut_lineage

ORDER_COLUMNS = ["order_id", "user_id", "restaurant_cnpj", "menu_id", "driver_license_number",
                 "order_date", "total_amount", "payment_id", "dt_current_timestamp"]


def order_dedup(orders: DataFrame) -> DataFrame:
    """One row per order_id: the copy that landed first (copies agree otherwise)."""
    return keep_first(orders, ["order_id"], ["dt_current_timestamp"]).select(*ORDER_COLUMNS)


def late_arrivals(orders: DataFrame, lateness_minutes: float = 120.0) -> DataFrame:
    """Distinct (order_id, landing) pairs that landed more than ``lateness`` after the order."""
    lag = temporal.minutes_between(F.col("order_date"), F.col("dt_current_timestamp"))
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("dt_current_timestamp"))
    return (orders.filter(lag_micros > F.lit(int(lateness_minutes * 60_000_000)))
            .select("order_id", "dt_current_timestamp", "order_date", lag.alias("lag_minutes"))
            .distinct())


def first_restaurants(restaurants: DataFrame) -> DataFrame:
    return first_per_key_agg(restaurants.filter(F.col("cnpj").isNotNull()), "cnpj",
                             ["dt_current_timestamp", "row_in_batch"], ["name", "cuisine_type"])


def first_drivers(drivers: DataFrame) -> DataFrame:
    return first_per_key_agg(drivers.filter(F.col("license_number").isNotNull()), "license_number",
                             ["dt_current_timestamp", "row_in_batch"], ["driver_id", "vehicle_type"])


def first_users(users: DataFrame) -> DataFrame:
    return first_per_key_agg(users.filter(F.col("cpf").isNotNull()), "cpf",
                             ["dt_current_timestamp", "_id"], ["uuid"])


def first_payments(payments: DataFrame) -> DataFrame:
    return first_per_key_agg(payments.filter(F.col("uuid").isNotNull()), "uuid",
                             ["dt_current_timestamp", "_id"], ["payment_method", "status"])


def enrich(orders: DataFrame, restaurants: DataFrame, drivers: DataFrame, users: DataFrame,
           payments: DataFrame) -> DataFrame:
    """Each deduplicated order with its restaurant, driver, customer and payment.

    Left joins on exact text; one parent row per value (the first loaded), so
    no order is lost or repeated.  The parents are materialised first: Spark splits
    a restaurant with very many orders only where both sides come from a shuffle.
    """
    o = order_dedup(orders)
    r = first_restaurants(restaurants).select(
        F.col("cnpj").alias("restaurant_cnpj"), F.col("name").alias("restaurant_name"), "cuisine_type")
    d = first_drivers(drivers).select(
        F.col("license_number").alias("driver_license_number"), "driver_id", "vehicle_type")
    u = first_users(users).select(F.col("cpf").alias("user_id"), F.col("uuid").alias("customer_uuid"))
    p = first_payments(payments).select(
        F.col("uuid").alias("payment_id"), "payment_method", F.col("status").alias("payment_status"))
    r, d, u, p = map(cut_lineage, (r, d, u, p))
    joined = (o.join(r, "restaurant_cnpj", "left")
               .join(d, "driver_license_number", "left")
               .join(u, "user_id", "left")
               .join(p, "payment_id", "left"))
    return joined.select("order_id", "order_date", "total_amount", "restaurant_name", "cuisine_type",
                         "driver_id", "vehicle_type", "customer_uuid", "payment_method", "payment_status")


def orphan_keys(orders: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Order references that match no parent value, one row per order and column.

    ``parents`` maps each reference column to a one-column frame of parent
    values.  The deduplicated orders are computed once and unpivoted into
    (order_id, key_column, key_value) rows; the parents are unioned into one
    set of (key_column, key_value); a single join finds the orphans.  It is a left
    join on the materialised set, which Spark can split at a value with very many
    orders, and not an anti-join, which it can't.  Values compare as text, exactly.
    """
    refs = list(parents)
    o = order_dedup(orders)
    pairs = F.explode(F.array(*[F.struct(F.lit(r).alias("key_column"),
                                         F.col(r).cast("string").alias("key_value")) for r in refs]))
    keys = (o.select("order_id", pairs.alias("_k")).select("order_id", "_k.key_column", "_k.key_value")
            .filter(F.col("key_value").isNotNull()))
    values = None
    for ref, parent in parents.items():
        v = parent.select(F.lit(ref).alias("key_column"),
                          F.col(parent.columns[0]).cast("string").alias("key_value"))
        values = v if values is None else values.unionByName(v)
    values = cut_lineage(values.filter(F.col("key_value").isNotNull()).distinct().withColumn("known", F.lit(True)))
    found = keys.join(values, ["key_column", "key_value"], "left").filter(F.col("known").isNull())
    return found.select("order_id", "key_column", "key_value")


def restaurant_daily(orders: DataFrame) -> DataFrame:
    """Orders, revenue and distinct customers per restaurant and order day."""
    o = order_dedup(orders).withColumn("order_day", F.to_date("order_date"))
    return (o.groupBy("restaurant_cnpj", "order_day")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").alias("revenue"),
                 F.countDistinct("user_id").alias("customers")))


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One (order_id, order_date) per order; copies share the order date."""
    return orders.select("order_id", "order_date").dropDuplicates(["order_id"])


def black_friday(orders: DataFrame) -> DataFrame:
    return distinct_orders(orders).withColumn("is_black_friday",
                                              temporal.is_black_friday(F.col("order_date")))


def business_interval_counts(orders: DataFrame) -> DataFrame:
    start, end = temporal.business_interval(F.col("order_date"))
    return (distinct_orders(orders).select(start.alias("interval_start"), end.alias("interval_end"))
            .groupBy("interval_start", "interval_end").agg(F.count(F.lit(1)).alias("orders")))


def landing_batches(orders: DataFrame) -> DataFrame:
    """Each landing batch time as millisecond text and as the file-name run id."""
    return (orders.groupBy("dt_current_timestamp").agg(F.count(F.lit(1)).alias("rows"))
            .select("dt_current_timestamp",
                    temporal.millis_text(F.col("dt_current_timestamp")).alias("batch_text"),
                    temporal.run_id(F.col("dt_current_timestamp")).alias("run_id"), "rows"))


def approx_customers(orders: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct customers per restaurant, within a relative error bound.

    By default the count is exact: a two-phase distinct aggregation shuffles
    each distinct (restaurant, customer) pair once, after map-side
    de-duplication, and a hot restaurant is spread over its customers.  With
    ``rsd`` a HyperLogLog++ sketch of that relative standard error is used
    instead; Spark's sketches are dense (about 12 KB per group and map task at
    1%), so they pay off only for few groups with very many distinct values.
    Repeated rows cannot change either result; null customers are not counted.
    """
    if rsd is None:
        count = F.countDistinct("user_id")
    else:
        count = F.approx_count_distinct("user_id", rsd)
    return orders.groupBy("restaurant_cnpj").agg(count.cast("double").alias("customers"))


def delivery_quantiles(durations: DataFrame, orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per restaurant.

    ``percentile_approx`` keeps a mergeable quantile summary with rank error
    about ``1/accuracy`` of the count; the result is always an observed value.
    The default 1000 keeps the rank error a tenth of the 1% allowed, with
    summaries small enough to merge cheaply per restaurant and map task.
    """
    o = order_dedup(orders).select("order_id", "restaurant_cnpj")
    joined = durations.join(o, "order_id")
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (joined.groupBy("restaurant_cnpj")
            .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
            .select("restaurant_cnpj", "deliveries", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def driver_daily_deliveries(durations: DataFrame, orders: DataFrame) -> DataFrame:
    """Deliveries per driver and day of delivery, with the mean delivery minutes.

    Joins each order's placement-to-delivery duration to its driver (orders
    without a driver are left out) and aggregates with partial aggregation,
    so a very busy driver costs no more than any other.
    """
    o = order_dedup(orders).select("order_id", "driver_license_number") \
        .filter(F.col("driver_license_number").isNotNull())
    d = durations.join(o, "order_id")
    return (d.groupBy("driver_license_number", F.to_date("delivered_at").alias("delivery_day"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.avg("minutes").alias("avg_minutes")))
