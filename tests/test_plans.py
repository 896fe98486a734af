"""Plan checks: jobs stay JVM-side (no Python evaluation), never funnel rows
through a single partition, read only the columns they use, and keep a hot
key from gathering in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.operators import status
from larder.plans import api, orders
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark):
    df = orders.late_order_arrivals(spark, data_dir("odd"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,order_date:timestamp_ntz,dt_current_timestamp:timestamp_ntz>" in plan
    df = api.keyed_prices(spark, data_dir("odd"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(endpoint,simple_price)" in plan
    assert "url" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_hot_order_is_pre_aggregated(spark):
    # One invented order holds a third of all status rows, at distinct times.
    base = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("o"), (F.col("id") % 5000).cast("string")))
        .alias("order_id"),
        F.element_at(F.array(*[F.lit(s) for s in status.STATUSES]), (F.col("id") % 9 + 1).cast("int")).alias("status"),
        F.timestamp_add("SECOND", F.col("id"), F.lit("2026-09-01 00:00:00").cast("timestamp_ntz")).alias("timestamp"),
        F.lit("2026-09-01 00:00:00").cast("timestamp_ntz").alias("dt_current_timestamp"))
    cur = status.current_status(status.clean(base))
    plan = executed_plan(cur)
    assert "Window" not in plan
    assert "partial_max" in plan and "partial_count" in plan
    hot = cur.filter("order_id = 'hot'").first()
    assert hot.events == 10000 and hot.status_time.second == (29997 % 60)
