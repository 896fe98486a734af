"""Values read strictly, on made-up rows with the expected results written out."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.functions import text
from larder.functions.json import parse_object
from larder.operators.landing import line_reason
from larder.operators.prices import price_usd, response_object
from larder.plans.generation import _run_seed
from larder.sinks.lake import refuse_overlap


def values(spark, column, rows, kind="string"):
    table = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], f"i int, v {kind}")
    return [r[0] for r in table.orderBy("i").select(column(F.col("v"))).collect()]


def test_one_json_object(spark):
    rows = ['{"a": 1}', ' {"a": {"b": 2}}\r\n', '{"a": 1} {"b": 2}', '{"a": 1},{"b": 2}', "[]", '{"a": 1', "", None, '{"a": NaN}', "1"]
    held = values(spark, lambda body: response_object(body).isNotNull(), rows + ["{'a': 1}"])
    assert held == [True, True] + [False] * 6 + [True, False, False]


def test_price_is_a_json_number(spark):
    body = '{"bitcoin": {"usd": %s, "usd_24h_change": 1.5}}'
    found = values(spark, lambda b: price_usd(b, F.lit("bitcoin"), F.lit(200)),
                   [body % "41000.5", body % "41000.5" + "\n", body % '"NaN"', body % '"Infinity"', body % '"5"', body % "1" + body % "2"])
    assert found == [41000.5, 41000.5, None, None, None, None]
    odd = ['{"x": {"y": 1}, "bitcoin": {"usd": "NaN"}}', '{"bitcoin": {"\\u0075sd": "Infinity"}}', "{'bitcoin': {'usd': 5}}",
           '{"list": [NaN, 1], "bitcoin": {"usd": 5, "usd_24h_change": NaN}}', '{"bitcoin": {"usd": NaN}}']
    found = values(spark, lambda b: price_usd(b, F.lit("bitcoin"), F.lit(200)), odd)
    assert found[:4] == [None, None, None, 5.0] and found[4] != found[4]


def test_landing_text_fields_hold_text(spark):
    line = '{"merchant_id": 1, "name": %s, "delivery_time": 5}'
    rows = [line % '"x"', line % "null", line % "123", line % "true", line % '{"q": 1}', line % '"x"' + "\r", line % '"x"' + line % '"y"',
            line.replace('"', "'") % "'x'", (line % "123").replace("}", ', "list": [NaN]}'), line % '123, "name": "x"']
    reason = lambda r: line_reason(parse_object(r), F.lit("salesforce"), F.lit("merchants"))
    assert values(spark, reason, rows) == [None, None, "type", "type", "type", None] + ["malformed"] * 4


def test_numbers_keep_every_digit(spark):
    rows = [1.2345678901234567e-05, 1e-20, 1e21, -1.53, 67000.0, 12345678.9, -2.5e-7, 1e7, 0.0]
    found = values(spark, text.plain_number_text, rows, "double")
    assert found[1:] == ["0.00000000000000000001", "1000000000000000000000.0", "-1.53", "67000.0",
                     "12345678.9", "-0.00000025", "10000000.0", "0.0"]
    assert [float(f) for f in found] == rows


def test_money_is_rounded_once(spark):
    assert values(spark, text.money, [0.1250000001, 0.125, 0.135, 2.675, float("nan")], "double") == [
        Decimal("0.13"), Decimal("0.12"), Decimal("0.14"), Decimal("2.68"), None]


def test_instants_out_of_range_are_null(spark):
    row = '{"$date": {"$numberLong": "%s"}}'
    assert values(spark, text.extended_json_instant, [row % "999999999999999999", row % "1000", row % "-62135596800001"]) == [
        None, datetime(1970, 1, 1, 0, 0, 1), None]


def test_overlapping_paths_are_refused():
    for source, destination in (("/a//b", "/a/b"), ("/a/x/../b", "/a/b"), ("/a/b", "/a/./b/in"), ("hdfs://host/a/b", "/a/b/c"),
                                ("file:///a/b", "/a/b"), ("/a/b/c", "/a/b")):
        with pytest.raises(ValueError):
            refuse_overlap(source, destination)
    refuse_overlap("/a/b", "/a/bc")
    refuse_overlap("s3a://one/a", "s3a://two/a")


def test_runs_draw_their_own_rows():
    first, second = datetime(2026, 9, 1, 1), datetime(2026, 9, 1, 2)
    assert _run_seed(7, first) == _run_seed(7, first) != _run_seed(7, second)
