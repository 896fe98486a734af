"""Streaming jobs read a feed in landing order, are stopped part way and
restarted, and must end equal to the batch jobs over the same rows."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from larder.operators import orders, status
from larder.operators import landing as landing_ops
from larder.streaming import feeds
from larder.tables import FOOD_ORDERS, ORDER_STATUS, read_table
from tests.conftest import data_dir, rows_of


def stage(df, time_col, dest, parts=4):
    """Write ``df`` as ``parts`` one-file folders in ``time_col`` order; return their paths."""
    bounds = df.agg(F.min(time_col), F.max(time_col)).first()
    lo, hi = bounds[0], bounds[1]
    span = max((hi - lo).total_seconds(), 1.0)
    secs = F.timestamp_diff("SECOND", F.lit(lo.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"), F.col(time_col))
    tagged = df.withColumn("_b", F.least(F.floor(secs / span * parts), F.lit(parts - 1)))
    paths = []
    for b in range(parts):
        path = os.path.join(dest, f"b{b:04d}")
        tagged.filter(F.col("_b") == b).drop("_b").coalesce(1).sortWithinPartitions(time_col) \
            .write.parquet(path)
        paths.append(path)
    return paths


def in_two_runs(spark, table, time_col, run, scale="odd", df=None):
    """Stage the feed, run the job over the first half, then over all of it
    (a restart on the same checkpoint), then once more with nothing new."""
    base = tempfile.mkdtemp(prefix="stream-")
    df = df if df is not None else read_table(spark, data_dir(scale), table)
    staged = os.path.join(base, "all")
    paths = stage(df, time_col, staged)
    source = os.path.join(base, "source")
    os.makedirs(source)
    for p in paths[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    run(f"{source}/*", base)
    for p in paths[2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    run(f"{source}/*", base)
    run(f"{source}/*", base)
    return base


def same(a, b):
    assert a.columns == b.columns
    ra = rows_of([r.asDict(recursive=True) for r in a.collect()], a.columns)
    rb = rows_of([r.asDict(recursive=True) for r in b.collect()], b.columns)
    assert len(ra) == len(rb)
    assert ra == rb


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_order_feed_dedup(spark, scale):
    base = in_two_runs(spark, "food_orders", "dt_current_timestamp",
                       lambda src, b: feeds.order_feed_dedup(spark, src, f"{b}/log", f"{b}/cp", files_per_trigger=1), scale)
    same(feeds.read_first_orders(spark, f"{base}/log"),
         orders.order_dedup(read_table(spark, data_dir(scale), "food_orders")))


def test_document_feed(spark):
    base = in_two_runs(spark, "user_docs", "dt_current_timestamp",
                       lambda src, b: feeds.document_feed(spark, src, f"{b}/target", f"{b}/cp", files_per_trigger=1))
    out = feeds.read_documents(spark, f"{base}/target")
    same(out, read_table(spark, data_dir("odd"), "user_docs"))
    assert out.select("_id").distinct().count() == out.count()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_order_status_stream(spark, scale):
    base = in_two_runs(spark, "order_status", "dt_current_timestamp",
                       lambda src, b: feeds.order_status_stream(spark, src, f"{b}/log", f"{b}/cp", files_per_trigger=1), scale)
    expected = status.current_status(status.clean(read_table(spark, data_dir(scale), "order_status")))
    same(feeds.read_current_status(spark, f"{base}/log"), expected)


def test_hourly_orders_stream(spark):
    base = in_two_runs(spark, "food_orders", "dt_current_timestamp",
                       lambda src, b: feeds.hourly_orders_stream(spark, src, f"{b}/log", f"{b}/cp", files_per_trigger=1), "sf0.01")
    o = orders.distinct_orders(read_table(spark, data_dir("sf0.01"), "food_orders"))
    start = F.timestamp_add("HOUR", F.hour("order_date"), F.to_date("order_date").cast("timestamp_ntz"))
    expected = (o.groupBy(start.alias("window_start")).agg(F.count(F.lit(1)).alias("orders"))
                .select("window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
                        "orders"))
    same(feeds.read_hourly_orders(spark, f"{base}/log"), expected)


def _order(order_id, placed, landed):
    return (order_id, "u", "r", 1, "d", placed, 1.0, "p", landed)


def test_late_and_future_rows_lose_nothing(spark):
    """One order dated years ahead, one landing weeks late and a copy a week after the first."""
    at = datetime.datetime
    batches = [[_order("a", at(2024, 5, 1, 9, 10), at(2024, 5, 1, 10)), _order("b", at(2030, 1, 1), at(2024, 5, 1, 10))],
               [_order("c", at(2024, 5, 2), at(2024, 5, 2, 1)), _order("a", at(2024, 5, 1, 9, 10), at(2024, 5, 8))],
               [_order("d", at(2024, 4, 1, 9, 59), at(2024, 5, 20)), _order("d", at(2024, 4, 1, 9, 59), at(2024, 5, 20))]]
    base = tempfile.mkdtemp(prefix="stream-")
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, FOOD_ORDERS).coalesce(1).write.parquet(f"{base}/source/b{n}")
        feeds.order_feed_dedup(spark, f"{base}/source/*", f"{base}/log", f"{base}/cp")
        feeds.hourly_orders_stream(spark, f"{base}/source/*", f"{base}/hours", f"{base}/hours_cp")
    log = spark.read.parquet(f"{base}/log")
    assert sorted(r.order_id for r in log.collect()) == ["a", "b", "c", "d"]
    assert {r.order_id: r.dt_current_timestamp for r in feeds.read_first_orders(spark, f"{base}/log").collect()} == {
        "a": at(2024, 5, 1, 10), "b": at(2024, 5, 1, 10), "c": at(2024, 5, 2, 1), "d": at(2024, 5, 20)}
    assert {r.window_start: r.orders for r in feeds.read_hourly_orders(spark, f"{base}/hours").collect()} == {
        at(2024, 5, 1, 9): 1, at(2030, 1, 1): 1, at(2024, 5, 2): 1, at(2024, 4, 1, 9): 1}
    # A micro-batch with one event of early May and one of 2031 reads nothing between them.
    few = feeds.logged_on(spark, f"{base}/log", FOOD_ORDERS, [datetime.date(2024, 5, d) for d in (1, 2)] + [datetime.date(2031, 1, 1)])
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "log_day" in plan.split("PartitionFilters")[1].split("]")[0]
    assert {r.order_id for r in few.collect()} == {"a", "c"}


def test_deliveries(spark):
    """Orders and events that meet in either order, a second delivery, an unknown order."""
    at = datetime.datetime
    base = tempfile.mkdtemp(prefix="stream-")
    events = [[("a", "Delivered", at(2024, 5, 1, 11), at(2024, 5, 1, 12)), ("x", "Delivered", at(2024, 5, 1), at(2024, 5, 1))],
              [("a", " delivered", at(2024, 5, 1, 10), at(2024, 5, 3)), ("b", "Accepted", at(2024, 5, 1), at(2024, 5, 3))]]
    orders_in = [[_order("b", at(2024, 5, 1), at(2024, 5, 1))], [_order("a", at(2024, 5, 1, 9, 30), at(2024, 5, 4))]]
    for n in range(2):
        spark.createDataFrame(events[n], ORDER_STATUS).write.parquet(f"{base}/events/b{n}")
        spark.createDataFrame(orders_in[n], FOOD_ORDERS).write.parquet(f"{base}/orders/b{n}")
        feeds.order_status_stream(spark, f"{base}/events/*", f"{base}/event_log", f"{base}/event_cp")
        feeds.order_feed_dedup(spark, f"{base}/orders/*", f"{base}/order_log", f"{base}/order_cp")
    rows = feeds.read_deliveries(spark, f"{base}/order_log", f"{base}/event_log").collect()
    assert [tuple(r) for r in rows] == [("a", "r", "d", at(2024, 5, 1, 9, 30), at(2024, 5, 1, 10), 30.0)]


def test_landing_ingest(spark):
    root = data_dir("sf0.1")
    lines = read_table(spark, root, "landing_records").withColumn(
        "_t", F.to_timestamp(F.substring(F.element_at(F.split("file_name", "/"), -1), 1, 19), "yyyy_MM_dd_HH_mm_ss"))
    base = in_two_runs(spark, None, "_t",
                       lambda src, b: feeds.landing_ingest(spark, src, f"{b}/bronze", f"{b}/cp", files_per_trigger=1), df=lines)
    got = {(r.system, r.entity): (r.loaded, r.rejected) for r in feeds.landing_counts(spark, f"{base}/bronze").collect()}
    raw = read_table(spark, root, "landing_records")
    for system, entity in landing_ops.ENTITY_SCHEMAS:
        typed, bad = landing_ops.split_entity(raw, system, entity)
        assert got[(system, entity)] == (typed.count(), bad.count())
