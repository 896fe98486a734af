"""Jobs over the order feed and the order-status feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import orders as ops
from larder.operators import status as st
from larder.tables import read_table


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "food_orders")


def _clean_status(spark: SparkSession, root: str) -> DataFrame:
    return st.clean(read_table(spark, root, "order_status"))


def order_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: the first landing of each redelivered order."""
    return ops.order_dedup(_orders(spark, root))


def late_order_arrivals(spark: SparkSession, root: str, lateness_minutes: float = 120.0) -> DataFrame:
    """Order rows that landed later than ``lateness_minutes`` after the order."""
    return ops.late_arrivals(_orders(spark, root), lateness_minutes)


def order_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each order joined to its restaurant, driver, customer and payment."""
    return ops.enrich(_orders(spark, root), read_table(spark, root, "restaurants"),
                      read_table(spark, root, "drivers"), read_table(spark, root, "user_docs"),
                      read_table(spark, root, "payment_docs"))


def orphan_order_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order references that match no parent row, per reference column."""
    parents = {
        "user_id": read_table(spark, root, "user_docs").select("cpf"),
        "restaurant_cnpj": read_table(spark, root, "restaurants").select("cnpj"),
        "menu_id": read_table(spark, root, "menu_items").select("menu_id"),
        "driver_license_number": read_table(spark, root, "drivers").select("license_number"),
        "payment_id": read_table(spark, root, "payment_docs").select("uuid"),
    }
    return ops.orphan_keys(_orders(spark, root), parents)


def restaurant_daily_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, revenue and distinct customers per restaurant."""
    return ops.restaurant_daily(_orders(spark, root))


def black_friday_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each order flagged when placed on the last Friday of November."""
    return ops.black_friday(_orders(spark, root))


def business_interval_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per business interval: hourly on Black Friday, else 09:00-to-09:00 days."""
    return ops.business_interval_counts(_orders(spark, root))


def landing_batch_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each landing batch time as millisecond text and as a file-name run id."""
    return ops.landing_batches(_orders(spark, root))


def approx_distinct_customers_per_restaurant(spark: SparkSession, root: str,
                                             rsd: float | None = None) -> DataFrame:
    """Distinct customers per restaurant within 5%: exact by default, or a
    HyperLogLog++ estimate with relative standard error ``rsd``."""
    return ops.approx_customers(_orders(spark, root), rsd)


def status_clean(spark: SparkSession, root: str) -> DataFrame:
    """The status feed with canonical names, re-sent copies merged, untimed events dropped."""
    return _clean_status(spark, root)


def current_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Each order's latest status by event time."""
    return st.current_status(_clean_status(spark, root))


def delivery_durations(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from placement to delivery per order."""
    return st.delivery_durations(_clean_status(spark, root))


def status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders that reached each status of the delivery process."""
    return st.funnel(_clean_status(spark, root))


def delivery_time_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile delivery minutes per restaurant."""
    return ops.delivery_quantiles(st.delivery_durations(_clean_status(spark, root)),
                                  _orders(spark, root), accuracy)


def status_timeline(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Nine ordered status rows per distinct order, from its order date."""
    starts = (_orders(spark, root).select("order_id", F.col("order_date").alias("start"))
              .dropDuplicates(["order_id"]))
    return st.timeline(starts, seed)


def driver_daily_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per driver and delivery day, with mean minutes from placement."""
    return ops.driver_daily_deliveries(st.delivery_durations(_clean_status(spark, root)), _orders(spark, root))


def order_status_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose cleaned status history skips a step or runs backwards in time."""
    return st.anomalies(_clean_status(spark, root))


# Equivalent SQL (DuckDB), an independent statement of the results, for the order and status jobs.
ORDER_DEDUP_SQL = """
SELECT order_id, user_id, restaurant_cnpj, menu_id, driver_license_number, order_date,
       total_amount, payment_id, dt_current_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY dt_current_timestamp) AS rn
      FROM food_orders) WHERE rn = 1
"""

LATE_ORDER_ARRIVALS_SQL = """
SELECT DISTINCT order_id, dt_current_timestamp, order_date,
       date_diff('microsecond', order_date, dt_current_timestamp) / 60000000.0 AS lag_minutes
FROM food_orders
WHERE date_diff('microsecond', order_date, dt_current_timestamp) > 7200000000
"""

_FIRST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
             FROM {table} WHERE {key} IS NOT NULL) WHERE rn = 1)"""

ORDER_ENRICHMENT_SQL = f"""
SELECT o.order_id, o.order_date, o.total_amount, r.name AS restaurant_name, r.cuisine_type,
       d.driver_id, d.vehicle_type, u.uuid AS customer_uuid, p.payment_method,
       p.status AS payment_status
FROM ({ORDER_DEDUP_SQL}) o
LEFT JOIN {_FIRST.format(key='cnpj', order='dt_current_timestamp, row_in_batch', table='restaurants')} r
  ON o.restaurant_cnpj = r.cnpj
LEFT JOIN {_FIRST.format(key='license_number', order='dt_current_timestamp, row_in_batch', table='drivers')} d
  ON o.driver_license_number = d.license_number
LEFT JOIN {_FIRST.format(key='cpf', order='dt_current_timestamp, _id', table='user_docs')} u
  ON o.user_id = u.cpf
LEFT JOIN {_FIRST.format(key='uuid', order='dt_current_timestamp, _id', table='payment_docs')} p
  ON o.payment_id = p.uuid
"""

ORPHAN_ORDER_KEYS_SQL = f"""
WITH o AS ({ORDER_DEDUP_SQL})
SELECT order_id, 'user_id' AS key_column, user_id AS key_value FROM o
 WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT cpf FROM user_docs WHERE cpf IS NOT NULL)
UNION ALL
SELECT order_id, 'restaurant_cnpj', restaurant_cnpj FROM o
 WHERE restaurant_cnpj IS NOT NULL AND restaurant_cnpj NOT IN (SELECT cnpj FROM restaurants WHERE cnpj IS NOT NULL)
UNION ALL
SELECT order_id, 'menu_id', CAST(menu_id AS VARCHAR) FROM o
 WHERE menu_id IS NOT NULL AND menu_id NOT IN (SELECT menu_id FROM menu_items WHERE menu_id IS NOT NULL)
UNION ALL
SELECT order_id, 'driver_license_number', driver_license_number FROM o
 WHERE driver_license_number IS NOT NULL
   AND driver_license_number NOT IN (SELECT license_number FROM drivers WHERE license_number IS NOT NULL)
UNION ALL
SELECT order_id, 'payment_id', payment_id FROM o
 WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT uuid FROM payment_docs WHERE uuid IS NOT NULL)
"""

RESTAURANT_DAILY_ORDERS_SQL = f"""
SELECT restaurant_cnpj, CAST(order_date AS DATE) AS order_day, count(*) AS orders,
       sum(total_amount) AS revenue, count(DISTINCT user_id) AS customers
FROM ({ORDER_DEDUP_SQL}) GROUP BY ALL
"""

BLACK_FRIDAY_ORDERS_SQL = """
SELECT DISTINCT order_id, order_date,
       month(order_date) = 11 AND dayofweek(order_date) = 5 AND day(order_date) > 23 AS is_black_friday
FROM food_orders
"""

BUSINESS_INTERVAL_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM food_orders),
b AS (SELECT CASE WHEN month(order_date) = 11 AND dayofweek(order_date) = 5 AND day(order_date) > 23
                  THEN date_trunc('hour', order_date)
                  ELSE CAST(CAST(order_date - INTERVAL 9 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 9 HOUR
             END AS interval_start,
             month(order_date) = 11 AND dayofweek(order_date) = 5 AND day(order_date) > 23 AS bf
      FROM o)
SELECT interval_start,
       CASE WHEN bf THEN interval_start + INTERVAL 1 HOUR ELSE interval_start + INTERVAL 1 DAY END AS interval_end,
       count(*) AS orders
FROM b GROUP BY ALL
"""

LANDING_BATCH_IDS_SQL = """
SELECT dt_current_timestamp, strftime(dt_current_timestamp, '%Y-%m-%d %H:%M:%S.%g') AS batch_text,
       strftime(dt_current_timestamp, '%Y_%m_%d_%H_%M_%S') AS run_id, count(*) AS rows
FROM food_orders GROUP BY ALL
"""

_STATUS_NAMES = ("('order placed','Order Placed',1),('in analysis','In Analysis',2),('accepted','Accepted',3),"
                 "('preparing','Preparing',4),('ready for pickup','Ready for Pickup',5),"
                 "('picked up','Picked Up',6),('out for delivery','Out for Delivery',7),"
                 "('delivered','Delivered',8),('completed','Completed',9)")

STATUS_CLEAN_SQL = f"""
WITH names(k, name, step) AS (VALUES {_STATUS_NAMES})
SELECT s.order_id, n.name AS status, s.timestamp, min(s.dt_current_timestamp) AS first_landed,
       count(*) AS copies
FROM order_status s
JOIN names n ON lower(trim(regexp_replace(s.status, '\\s+', ' ', 'g'))) = n.k
WHERE s.timestamp IS NOT NULL
GROUP BY ALL
"""

CURRENT_ORDER_STATUS_SQL = f"""
WITH names(k, name, step) AS (VALUES {_STATUS_NAMES}),
c AS ({STATUS_CLEAN_SQL})
SELECT order_id, status, status_time, events FROM (
  SELECT c.order_id, c.status, c.timestamp AS status_time,
         count(*) OVER (PARTITION BY c.order_id) AS events,
         row_number() OVER (PARTITION BY c.order_id ORDER BY c.timestamp DESC, n.step DESC) AS rn
  FROM c JOIN names n ON c.status = n.name)
WHERE rn = 1
"""

DELIVERY_DURATIONS_SQL = f"""
SELECT order_id, placed_at, delivered_at,
       date_diff('microsecond', placed_at, delivered_at) / 60000000.0 AS minutes
FROM (SELECT order_id, min(CASE WHEN status = 'Order Placed' THEN timestamp END) AS placed_at,
             min(CASE WHEN status = 'Delivered' THEN timestamp END) AS delivered_at
      FROM ({STATUS_CLEAN_SQL}) GROUP BY order_id)
WHERE placed_at IS NOT NULL AND delivered_at IS NOT NULL
"""

STATUS_FUNNEL_SQL = f"""
WITH names(k, name, step) AS (VALUES {_STATUS_NAMES})
SELECT c.status, n.step, count(DISTINCT c.order_id) AS orders
FROM ({STATUS_CLEAN_SQL}) c JOIN names n ON c.status = n.name
GROUP BY ALL
"""

DRIVER_DAILY_DELIVERIES_SQL = f"""
WITH d AS ({DELIVERY_DURATIONS_SQL}),
o AS (SELECT order_id, driver_license_number FROM ({ORDER_DEDUP_SQL}) WHERE driver_license_number IS NOT NULL)
SELECT o.driver_license_number, CAST(d.delivered_at AS DATE) AS delivery_day, count(*) AS deliveries,
       avg(d.minutes) AS avg_minutes
FROM d JOIN o USING (order_id) GROUP BY ALL
"""

APPROX_DISTINCT_CUSTOMERS_PER_RESTAURANT_SQL = """
SELECT restaurant_cnpj, CAST(count(DISTINCT user_id) AS DOUBLE) AS customers FROM food_orders GROUP BY 1
"""

_STEP_NAMES = ["Order Placed", "In Analysis", "Accepted", "Preparing", "Ready for Pickup", "Picked Up",
               "Out for Delivery", "Delivered", "Completed"]
_FIRSTS = ",\n       ".join(f"min(CASE WHEN status = '{n}' THEN timestamp END) AS f{k}"
                             for k, n in enumerate(_STEP_NAMES, 1))
_REACHED = "greatest(" + ", ".join(f"CASE WHEN f{k} IS NOT NULL THEN {k} END" for k in range(1, 10)) + ")"
_MISSING = "list_filter([" + ", ".join(
    f"CASE WHEN f{k} IS NULL AND reached > {k} THEN '{n}' END" for k, n in enumerate(_STEP_NAMES, 1)) \
    + "], lambda x: x IS NOT NULL)"
_RUNNING = ["f1"]
for _k in range(2, 10):
    _RUNNING.append(f"greatest({_RUNNING[-1]}, f{_k})")
_BACKWARDS = " OR ".join(f"coalesce(f{k} < {_RUNNING[k - 2]}, false)" for k in range(2, 10))

ORDER_STATUS_ANOMALIES_SQL = f"""
WITH firsts AS (SELECT order_id, {_FIRSTS} FROM ({STATUS_CLEAN_SQL}) GROUP BY order_id),
flags AS (SELECT order_id, {_REACHED} AS reached, * EXCLUDE (order_id) FROM firsts)
SELECT order_id, ['Order Placed', 'In Analysis', 'Accepted', 'Preparing', 'Ready for Pickup', 'Picked Up', 'Out for Delivery', 'Delivered', 'Completed'][reached] AS last_step, {_MISSING} AS missing_steps,
       ({_BACKWARDS}) AS out_of_order
FROM flags
WHERE len({_MISSING}) > 0 OR ({_BACKWARDS})
"""
