"""Customer and kitchen reports that combine orders with events, payments and restaurants.

A restaurant, customer or payment may have a large share of all orders.  Counts and sums are
therefore aggregates with partial aggregation, and small parents are materialised before a join,
so that Spark can split a value with very many orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import temporal, text
from larder.operators import orders as order_ops
from larder.session import cut_lineage

CUISINES = ["Italian", "Chinese", "Japanese", "Mexican", "Indian", "American", "French"]
PAID = ["Completed", "Refunded"]
HOUR = 3_600_000_000


def customer_profiles(users: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One row per tax id among the users: orders, spending, first and last order, favourite cuisine.

    The user is the first document loaded with the tax id.  ``spend`` leaves out amounts that are
    not finite.  The favourite is the cuisine of most orders, the first by name among equals, and
    null without an order from a known cuisine.
    """
    names = F.create_map(*[F.lit(x) for c in CUISINES for x in (c.lower(), c)])
    kitchens = cut_lineage(order_ops.first_restaurants(restaurants).select(
        F.col("cnpj").alias("restaurant_cnpj"),
        F.try_element_at(names, F.lower(text.strip_ws(F.col("cuisine_type")))).alias("cuisine")))
    amount = F.col("total_amount")
    finite = F.when(~F.isnan(amount) & (F.abs(amount) != float("inf")), amount)
    per_cuisine = (order_ops.order_dedup(orders).join(kitchens, "restaurant_cnpj", "left")
                   .groupBy("user_id", "cuisine")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(finite).alias("spend"),
                        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")))
    ranked = F.when(F.col("cuisine").isNotNull(), F.struct((-F.col("n")).alias("n"), "cuisine"))
    totals = (per_cuisine.groupBy(F.col("user_id").alias("cpf"))
              .agg(F.sum("n").alias("orders"), F.sum("spend").alias("spend"),
                   F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
                   F.min(ranked)["cuisine"].alias("favourite_cuisine")))
    return (order_ops.first_users(users).withColumnRenamed("uuid", "user_uuid").join(totals, "cpf", "left")
            .select("cpf", "user_uuid", F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("spend", F.lit(0.0)).alias("spend"), "first_order", "last_order",
                    "favourite_cuisine"))


def payment_exceptions(orders: DataFrame, events: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders delivered without payment (``unpaid``) or paid but not delivered (``undelivered``).

    ``events`` is the cleaned status feed.  A refunded payment settles a delivered order.
    """
    paid = cut_lineage(order_ops.first_payments(payments).select(
        F.col("uuid").alias("payment_id"), F.col("status").alias("payment_status")))
    done = (events.where(F.col("status").isin("Delivered", "Completed"))
            .select("order_id", F.lit(True).alias("delivered")).distinct())
    status = F.col("payment_status")
    issue = (F.when(F.col("delivered") & ~F.coalesce(status.isin(PAID), F.lit(False)), "unpaid")
             .when(F.col("delivered").isNull() & (status == "Completed"), "undelivered"))
    return (order_ops.order_dedup(orders).join(done, "order_id", "left").join(paid, "payment_id", "left")
            .select("order_id", issue.alias("issue"), "payment_status", "order_date", "total_amount")
            .where(F.col("issue").isNotNull()))


def kitchen_peak_load(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Most orders that each restaurant had in hand at once, per day, and when that first was so.

    An order is in hand from its first Accepted event until just before its first Ready for
    Pickup event.  Each stay is divided at whole hours and the running number of orders is
    followed within one hour of one restaurant, so a busy restaurant is spread over many tasks.
    """
    def first(status: str):
        return F.min(F.when(F.col("status") == status, temporal.epoch_micros(F.col("timestamp"))))

    stays = (events.where(F.col("status").isin("Accepted", "Ready for Pickup")).groupBy("order_id")
             .agg(first("Accepted").alias("start"), first("Ready for Pickup").alias("end"))
             .where(F.col("start") < F.col("end")))
    begin, last = F.col("start"), F.col("end") - 1
    hours = F.sequence(begin - F.pmod(begin, F.lit(HOUR)), last - F.pmod(last, F.lit(HOUR)), F.lit(HOUR))
    parts = (order_ops.order_dedup(orders).select("order_id", "restaurant_cnpj").join(stays, "order_id")
             .select("restaurant_cnpj", "start", "end", F.explode(hours).alias("hour")))
    leaves = F.when(F.col("end") < F.col("hour") + HOUR, F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    enters = F.struct(F.greatest("start", "hour").alias("at"), F.lit(1).alias("change"))
    changes = (parts.select("restaurant_cnpj", "hour", F.inline(F.array_compact(F.array(enters, leaves))))
               .groupBy("restaurant_cnpj", "hour", "at").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("restaurant_cnpj", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    at = F.timestamp_add("MICROSECOND", F.col("at"), temporal.epoch())
    levels = changes.select("restaurant_cnpj", at.alias("peak_at"), F.sum("change").over(so_far).alias("level"))
    best = F.min(F.struct((-F.col("level")).alias("level"), "peak_at"))
    return (levels.where(F.col("level") > 0).groupBy("restaurant_cnpj", F.to_date("peak_at").alias("day"))
            .agg(best.alias("best"))
            .select("restaurant_cnpj", "day", (-F.col("best.level")).alias("peak"), "best.peak_at"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers by the week of their first order, and how many ordered again in each later week.

    Weeks start on Monday.  The weeks of a customer are gathered as a set, which stays small
    however many orders there are.
    """
    day = F.to_date("order_date")
    weeks = (order_ops.order_dedup(orders).groupBy("user_id")
             .agg(F.collect_set(F.date_sub(day, F.weekday(day))).alias("weeks")))
    seen = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    after = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = seen.groupBy("cohort_week", after.alias("weeks_after")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("share", F.col("customers") / F.col("cohort_size")))
