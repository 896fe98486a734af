"""Order-status feed transforms: cleaning, current status, durations, funnel,
and the nine-step status timeline generator.

One monitoring order re-emits statuses over the whole feed and holds a large
share of all rows, so per-order work is done with aggregates (partial
aggregation before the shuffle), never with a window over all of an order's
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import draws, temporal, text

# The delivery process, in order; an order's step is its position here (1..9).
STATUSES = [
    "Order Placed",
    "In Analysis",
    "Accepted",
    "Preparing",
    "Ready for Pickup",
    "Picked Up",
    "Out for Delivery",
    "Delivered",
    "Completed",
]


def canonical_status(status: Column) -> Column:
    """The canonical name of a status text, ignoring case and white space; null if unknown."""
    lookup = F.create_map(*[x for s in STATUSES for x in (F.lit(s.lower()), F.lit(s))])
    exact = F.when(status.isin(*STATUSES), status)
    return F.coalesce(exact, F.try_element_at(lookup, F.lower(text.collapse_spaces(status))))


def status_step(status: Column) -> Column:
    lookup = F.create_map(*[x for i, s in enumerate(STATUSES, 1) for x in (F.lit(s), F.lit(i))])
    return F.try_element_at(lookup, status)


def clean(feed: DataFrame) -> DataFrame:
    """One row per (order_id, canonical status, timestamp) with its first landing
    and the number of input rows that map to it; untimed or unknown rows dropped."""
    c = feed.select("order_id", canonical_status(F.col("status")).alias("status"),
                    "timestamp", "dt_current_timestamp")
    c = c.filter(F.col("timestamp").isNotNull() & F.col("status").isNotNull())
    return (c.groupBy("order_id", "status", "timestamp")
            .agg(F.min("dt_current_timestamp").alias("first_landed"),
                 F.count(F.lit(1)).alias("copies")))


def _packed(ts: Column, status: Column) -> Column:
    """(event time, step) as one long: microseconds since the epoch times 16 plus the step."""
    return F.timestamp_diff("MICROSECOND", temporal.epoch(), ts) * 16 + status_step(status)


def _unpack(best: Column) -> tuple[Column, Column]:
    names = F.array(*[F.lit(s) for s in STATUSES])
    status = F.element_at(names, F.pmod(best, F.lit(16)).cast("int"))
    when = F.timestamp_add("MICROSECOND", F.shiftright(best, 4), temporal.epoch())
    return status, when


PROGRESS = "order_id string, best bigint, events bigint, delivered_at timestamp_ntz"


def event_progress(cleaned: DataFrame) -> DataFrame:
    """Each event as the progress of an order that has no other.

    ``best`` packs the ordering key (event time, step) into one long, so the per-order maximum
    is a fixed-width hash aggregate with partial aggregation.
    """
    return cleaned.select("order_id", _packed(F.col("timestamp"), F.col("status")).alias("best"),
                          F.lit(1).cast("bigint").alias("events"),
                          F.when(F.col("status") == "Delivered", F.col("timestamp")).alias("delivered_at"))


def merge_progress(progress: DataFrame) -> DataFrame:
    """One row per order from progress over separate events."""
    return progress.groupBy("order_id").agg(F.max("best").alias("best"), F.sum("events").alias("events"),
                                            F.min("delivered_at").alias("delivered_at"))


def latest_status(progress: DataFrame) -> DataFrame:
    """The status that each order's progress ends with."""
    status, when = _unpack(F.col("best"))
    return progress.select("order_id", status.alias("status"), when.alias("status_time"), "events")


def current_status(cleaned: DataFrame) -> DataFrame:
    """Latest status per order by event time; ties go to the later step."""
    events = event_progress(cleaned)
    return latest_status(events.groupBy("order_id").agg(F.max("best").alias("best"), F.count("*").alias("events")))


def delivery_durations(cleaned: DataFrame) -> DataFrame:
    """Minutes from the earliest Order Placed to the earliest Delivered, per order."""
    placed = F.min(F.when(F.col("status") == "Order Placed", F.col("timestamp")))
    delivered = F.min(F.when(F.col("status") == "Delivered", F.col("timestamp")))
    d = (cleaned.filter(F.col("status").isin("Order Placed", "Delivered"))
         .groupBy("order_id").agg(placed.alias("placed_at"), delivered.alias("delivered_at"))
         .filter(F.col("placed_at").isNotNull() & F.col("delivered_at").isNotNull()))
    minutes = F.timestamp_diff("MICROSECOND", F.col("placed_at"), F.col("delivered_at")).cast("double") / 60e6
    return d.withColumn("minutes", minutes)


def funnel(cleaned: DataFrame) -> DataFrame:
    """How many distinct orders reached each status."""
    return (cleaned.groupBy("status").agg(F.countDistinct("order_id").alias("orders"))
            .select("status", status_step(F.col("status")).cast("int").alias("step"), "orders"))


def timeline(starts: DataFrame, seed: int, key: str = "order_id", start: str = "start",
             min_gap: int = 5, max_gap: int = 15) -> DataFrame:
    """Expand each (key, start) row into the nine ordered status rows.

    Step 1 is at ``start``; each later step follows the previous by a seeded
    whole number of minutes in ``min_gap..max_gap``, drawn from (seed, key,
    step).  The nine rows are built as one array of structs per input row and
    inlined, so the expansion is a narrow, code-generated projection with no
    window and no shuffle.
    """
    gaps = [draws.uniform_int(seed, "status_gap", min_gap, max_gap, F.col(key), F.lit(k))
            for k in range(2, len(STATUSES) + 1)]
    events = []
    offset: Column = F.lit(0).cast("bigint")
    for step, name in enumerate(STATUSES, 1):
        if step > 1:
            offset = offset + gaps[step - 2]
        events.append(F.struct(F.lit(step).alias("step"), F.lit(name).alias("status"),
                               F.timestamp_add("MINUTE", offset, F.col(start)).alias("timestamp")))
    return starts.select(key, F.inline(F.array(*events)))


def anomalies(cleaned: DataFrame) -> DataFrame:
    """Orders whose status history skips a step or runs backwards in time.

    Per order, the first time of each of the nine steps is one conditional
    minimum (a fixed-width hash aggregate, pre-aggregated per map task, so the
    busiest order costs no more than any other).  ``missing_steps`` lists the
    steps absent below the furthest step reached; ``out_of_order`` is true
    when some step first occurs before an earlier step's first occurrence.
    """
    firsts = [F.min(F.when(F.col("status") == name, F.col("timestamp"))).alias(f"_f{k}")
              for k, name in enumerate(STATUSES, 1)]
    per_order = cleaned.groupBy("order_id").agg(*firsts)
    f = [F.col(f"_f{k}") for k in range(1, len(STATUSES) + 1)]
    reached = F.greatest(*[F.when(fk.isNotNull(), F.lit(k)) for k, fk in enumerate(f, 1)])
    missing = F.array_compact(F.array(*[F.when(fk.isNull() & (reached > k), F.lit(STATUSES[k - 1]))
                                        for k, fk in enumerate(f, 1)]))
    running, backwards = f[0], []
    for fk in f[1:]:
        backwards.append(F.coalesce(fk < running, F.lit(False)))
        running = F.greatest(running, fk)
    out_of_order = backwards[0]
    for b in backwards[1:]:
        out_of_order = out_of_order | b
    names = F.array(*[F.lit(s) for s in STATUSES])
    return (per_order.select("order_id", F.element_at(names, reached).alias("last_step"),
                             missing.alias("missing_steps"), out_of_order.alias("out_of_order"))
            .filter((F.size("missing_steps") > 0) | F.col("out_of_order")))
