"""Jobs for customer, payment and kitchen reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import insights as ops
from larder.operators import status as st
from larder.plans.orders import ORDER_DEDUP_SQL, STATUS_CLEAN_SQL
from larder.tables import read_table


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The customer table for marketing and support."""
    return ops.customer_profiles(read_table(spark, root, "user_docs"), read_table(spark, root, "food_orders"),
                                 read_table(spark, root, "restaurants"))


def payment_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Orders where money and delivery disagree."""
    return ops.payment_exceptions(read_table(spark, root, "food_orders"),
                                  st.clean(read_table(spark, root, "order_status")),
                                  read_table(spark, root, "payment_docs"))


def kitchen_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """Most orders in hand at once, per restaurant and day, to plan staff and order limits."""
    return ops.kitchen_peak_load(read_table(spark, root, "food_orders"),
                                 st.clean(read_table(spark, root, "order_status")))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first week come back in later weeks."""
    return ops.customer_retention(read_table(spark, root, "food_orders"))


# Equivalent SQL (DuckDB), an independent statement of the results.
CUSTOMER_PROFILES_SQL = f"""
WITH o AS ({ORDER_DEDUP_SQL}),
r AS (SELECT cnpj, arg_min(lower(trim(coalesce(cuisine_type, ''), E' \\t\\n\\r')), (dt_current_timestamp, row_in_batch)) AS c
      FROM restaurants GROUP BY cnpj),
known AS (SELECT * FROM (VALUES ('Italian'), ('Chinese'), ('Japanese'), ('Mexican'), ('Indian'), ('American'),
                                ('French')) AS t(cuisine)),
votes AS (SELECT o.user_id, k.cuisine, count(*) AS n
          FROM o JOIN r ON o.restaurant_cnpj = r.cnpj JOIN known k ON lower(k.cuisine) = r.c GROUP BY ALL),
favourite AS (SELECT user_id, cuisine FROM votes
              QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, cuisine) = 1),
u AS (SELECT cpf, uuid FROM user_docs
      QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY dt_current_timestamp, _id) = 1)
SELECT u.cpf, u.uuid AS user_uuid, count(o.order_id) AS orders,
       coalesce(sum(o.total_amount) FILTER (isfinite(o.total_amount)), 0) AS spend,
       min(o.order_date) AS first_order, max(o.order_date) AS last_order, f.cuisine AS favourite_cuisine
FROM u LEFT JOIN o ON o.user_id = u.cpf LEFT JOIN favourite f ON f.user_id = u.cpf
GROUP BY u.cpf, u.uuid, f.cuisine
"""

PAYMENT_EXCEPTIONS_SQL = f"""
WITH o AS ({ORDER_DEDUP_SQL}),
p AS (SELECT uuid, status FROM payment_docs
      QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY dt_current_timestamp, _id) = 1),
j AS (SELECT o.*, p.status AS payment_status,
             o.order_id IN (SELECT order_id FROM ({STATUS_CLEAN_SQL}) WHERE status IN ('Delivered', 'Completed')) AS done
      FROM o LEFT JOIN p ON o.payment_id = p.uuid)
SELECT order_id, CASE WHEN done THEN 'unpaid' ELSE 'undelivered' END AS issue, payment_status, order_date, total_amount
FROM j WHERE CASE WHEN done THEN coalesce(payment_status NOT IN ('Completed', 'Refunded'), true)
                  ELSE payment_status = 'Completed' END
"""

KITCHEN_PEAK_LOAD_SQL = f"""
WITH e AS ({STATUS_CLEAN_SQL}),
s AS (SELECT order_id, min(timestamp) FILTER (status = 'Accepted') AS a,
             min(timestamp) FILTER (status = 'Ready for Pickup') AS b FROM e GROUP BY order_id),
k AS (SELECT o.restaurant_cnpj, s.a, s.b FROM ({ORDER_DEDUP_SQL}) o JOIN s USING (order_id) WHERE s.a < s.b),
d AS (SELECT *, unnest(generate_series(date_trunc('day', a)::TIMESTAMP, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
      FROM k),
t AS (SELECT DISTINCT restaurant_cnpj, day, greatest(a, day) AS moment FROM d),
n AS (SELECT t.restaurant_cnpj, t.day, t.moment, count(*) AS level
      FROM t JOIN k ON k.restaurant_cnpj = t.restaurant_cnpj AND k.a <= t.moment AND t.moment < k.b GROUP BY ALL)
SELECT restaurant_cnpj, CAST(day AS DATE) AS day, level AS peak, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY restaurant_cnpj, day ORDER BY level DESC, moment) = 1
"""

CUSTOMER_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', order_date) AS DATE) AS week FROM ({ORDER_DEDUP_SQL})),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, count(*) AS customers, cohort_size,
       count(*) / cohort_size AS share
FROM w JOIN c USING (user_id) JOIN z USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
