"""Column functions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from larder.functions import temporal, text
from larder.operators import prices, status


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clock_times(spark):
    cases = {"10:00 AM": "10:00:00", "10:00 PM": "22:00:00", "10:00 am": "10:00:00", "10:00pm": "22:00:00",
             "22:00": "22:00:00", " 9:05 AM ": "09:05:00", "12:00 AM": "00:00:00", "12:30 PM": "12:30:00",
             "25:61 PM": None, "13:00 PM": None, "24:00": None, "7:60": None, "": None, None: None}
    df = one_col(spark, list(cases))
    got = {r.v: r.t for r in df.select("v", temporal.parse_clock_time(F.col("v")).alias("t")).collect()}
    assert got == cases


def test_timestamp_texts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 0, 120000),),
                                (dt.datetime(2024, 1, 1, 10, 0, 0),),
                                (dt.datetime(2024, 1, 1, 10, 0, 0, 123999),)], "ts timestamp_ntz")
    rows = df.select(temporal.timestamp_text(F.col("ts")).alias("a"), temporal.millis_text(F.col("ts")).alias("b"),
                     temporal.run_id(F.col("ts")).alias("c")).collect()
    assert [r.a for r in rows] == ["2024-01-01 10:00:00.12", "2024-01-01 10:00:00", "2024-01-01 10:00:00.123999"]
    assert rows[2].b == "2024-01-01 10:00:00.123"
    assert rows[0].c == "2024_01_01_10_00_00"


def test_extended_json_dates(spark):
    # Extended JSON values made up for the test, including malformed ones.
    cases = {
        '{"$date": "2024-01-01T00:00:00Z"}': dt.datetime(2024, 1, 1),
        '{ "$date" : {"$numberLong": "-1000"} }': dt.datetime(1969, 12, 31, 23, 59, 59),
        '{"$date": {"$numberLong": "1788632382009"}}': dt.datetime(2026, 9, 5, 18, 19, 42, 9000),
        '{"$date": "2024-01-01T00:00:00.123456Z"}': dt.datetime(2024, 1, 1, 0, 0, 0, 123000),
        '{"$date": "2024-01-01T00:00:00+01:00"}': None,
        "not json": None,
        None: None,
    }
    df = one_col(spark, list(cases))
    got = {r.v: r.t for r in df.select("v", text.extended_json_instant(F.col("v")).alias("t")).collect()}
    assert got == cases


def test_object_id_time(spark):
    df = one_col(spark, ["6a9984de0100005ac3000000"])
    t = df.select(text.object_id_time(F.col("v")).alias("t")).first().t
    expected = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int("6a9984de", 16))
    assert t == expected


def test_black_friday_and_intervals(spark):
    days = [dt.datetime(2024, 11, 22, 10), dt.datetime(2024, 11, 29, 10, 30), dt.datetime(2029, 11, 23, 1),
            dt.datetime(2029, 11, 30, 1), dt.datetime(2024, 11, 27, 8, 0)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    start, end = temporal.business_interval(F.col("ts"))
    rows = df.select(temporal.is_black_friday(F.col("ts")).alias("bf"), start.alias("s"), end.alias("e")).collect()
    assert [r.bf for r in rows] == [False, True, False, True, False]
    assert (rows[1].s, rows[1].e) == (dt.datetime(2024, 11, 29, 10), dt.datetime(2024, 11, 29, 11))
    assert (rows[4].s, rows[4].e) == (dt.datetime(2024, 11, 26, 9), dt.datetime(2024, 11, 27, 9))


def test_money_and_number_text(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (-1.005,), (float("nan"),), (float("inf"),), (1e12,), (None,)],
                               "x double")
    got = [r.m for r in df.select(text.money(F.col("x")).alias("m")).collect()]
    assert [None if v is None else float(v) for v in got] == [2.68, 2.66, -1.0, None, None, None, None]
    df = spark.createDataFrame([(67000.0,), (-1.53,), (0.0005,), (12345678.9,)], "x double")
    assert [r.t for r in df.select(text.plain_number_text(F.col("x")).alias("t")).collect()] == \
        ["67000.0", "-1.53", "0.0005", "12345678.9"]


def test_price_thresholds(spark):
    values = [75000.0, 75000.01, 50000.0, 50000.01, 40000.0, 40000.01, 72000.0, 72000.01, None, float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, usd double")
    kept = {r.i for r in prices.above_threshold(df).collect()}
    assert kept == {1}
    rows = df.select("i", prices.route_high_low(F.col("usd")).alias("r"), prices.tier(F.col("usd")).alias("t")) \
        .orderBy("i").collect()
    assert [r.r for r in rows] == ["high", "high", "low", "high", "low", "low", "high", "high", None, None]
    assert [r.t for r in rows] == ["high", "high", "medium", "medium", "low", "medium", "medium", "high", None, None]


def test_canonical_status(spark):
    df = one_col(spark, ["order placed", "  Out  for\tDelivery ", "DELIVERED", "Shipped", None])
    got = [r.s for r in df.select(status.canonical_status(F.col("v")).alias("s")).collect()]
    assert got == ["Order Placed", "Out for Delivery", "Delivered", None, None]


def test_keyed_price_bodies(spark):
    # Bodies invented for the test: valid, NaN token, quoted, missing, truncated, error status.
    rows = [
        (1, "simple_price", "bitcoin", 200, '{"bitcoin": {"usd": 67000.5, "usd_24h_change": -1.5}}'),
        (2, "simple_price", "bitcoin", 200, '{"bitcoin": {"usd": NaN}}'),
        (3, "simple_price", "bitcoin", 200, '{"bitcoin": {"usd": "67000"}}'),
        (4, "simple_price", "bitcoin", 200, '{}'),
        (5, "simple_price", "bitcoin", 200, '{"bitcoin": {"usd": 1'),
        (6, "simple_price", "bitcoin", 429, '{"bitcoin": {"usd": 1.0}}'),
        (7, "simple_price", "dogecoin", 200, '{"dogecoin": {"usd": 0.2}, "x": 5}'),
        (8, "simple_price", None, 200, '{"bitcoin": {"usd": 1.0}}'),
    ]
    df = spark.createDataFrame([(r[0], r[1], r[2], "u", dt.datetime(2026, 9, 1), r[3], None, r[4]) for r in rows],
                               "response_id bigint, endpoint string, asset string, url string, "
                               "requested_at timestamp_ntz, http_status int, error string, body string")
    got = {r.response_id: (r.usd, r.ok) for r in prices.keyed_prices(df).collect()}
    assert got[1] == (67000.5, True)
    assert math.isnan(got[2][0]) and got[2][1] is False
    for k in (3, 4, 5, 6, 8):
        assert got[k] == (None, False), k
    assert got[7] == (0.2, True)


def test_latest_status_far_future_and_past(spark):
    rows = [("a", "Delivered", dt.datetime(2099, 12, 31, 23, 59, 59, 999999)),
            ("a", "Completed", dt.datetime(2099, 12, 31, 23, 59, 59, 999999)),
            ("b", "Order Placed", dt.datetime(1960, 1, 1, 0, 0, 0, 1)),
            ("b", "Accepted", dt.datetime(1959, 12, 31, 23, 59, 59))]
    df = spark.createDataFrame(rows, "order_id string, status string, timestamp timestamp_ntz")
    got = {r.order_id: (r.status, r.status_time, r.events) for r in status.current_status(df).collect()}
    assert got["a"] == ("Completed", dt.datetime(2099, 12, 31, 23, 59, 59, 999999), 2)
    assert got["b"] == ("Order Placed", dt.datetime(1960, 1, 1, 0, 0, 0, 1), 2)



def test_status_anomalies(spark):
    t = dt.datetime(2026, 9, 1, 12)
    m = dt.timedelta(minutes=1)
    # Status events made up for the test: a clean order, a skipped step, a step back in time.
    rows = [("ok", "Order Placed", t), ("ok", "In Analysis", t + m),
            ("skip", "Order Placed", t), ("skip", "Accepted", t + m),
            ("back", "Order Placed", t + 5 * m), ("back", "In Analysis", t)]
    df = spark.createDataFrame(rows, "order_id string, status string, timestamp timestamp_ntz")
    got = {r.order_id: (r.last_step, r.missing_steps, r.out_of_order) for r in status.anomalies(df).collect()}
    assert got == {"skip": ("Accepted", ["In Analysis"], False), "back": ("In Analysis", [], True)}


def test_custom_tiers_and_route(spark):
    df = spark.createDataFrame([(v,) for v in [5.0, 10.0, 10.5, 20.0, 20.5, None]], "usd double")
    bounds = ((20.0, "top"), (10.0, "mid"))
    rows = df.select(prices.tier(F.col("usd"), bounds, "base").alias("t"),
                     prices.route_high_low(F.col("usd"), 10.0).alias("r")).collect()
    assert [r.t for r in rows] == ["base", "base", "mid", "mid", "top", None]
    assert [r.r for r in rows] == ["low", "low", "high", "high", "high", None]
