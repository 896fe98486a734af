"""Price alerts from a stream, on made-up replies and against the same question in SQL."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from larder.streaming.alerts import TIER_ALERTS_SQL, read_alerts, tier_alerts, usable_replies
from larder.tables import API_RESPONSES, read_table
from tests.conftest import assert_matches_sql, data_dir
from tests.test_plans import executed_plan

START = datetime(2026, 9, 1)


def reply(n: int, usd, asset: str = "bitcoin", status: int = 200) -> tuple:
    body = f'{{"{asset}": {{"usd": {usd}}}}}'
    return n, "simple_price", asset, "http://prices.example", START + timedelta(minutes=n), status, None, body


@pytest.mark.parametrize("cuts", [[12], [1] * 12, [5, 0, 7], [3, 4, 5]])
def test_alerts_do_not_depend_on_batches(spark, tmp_path, cuts):
    usd = [41000, 72000, 72001, "null", 90000, "NaN", 30000, 30000, '"80000"', 50000, 40000, 40001]
    rows = [reply(n, u) for n, u in enumerate(usd)]
    rows[4] = reply(4, 1, "ethereum")
    rows[7] = reply(7, 90000, status=500)
    for n, size in enumerate(cuts):  # each part arrives after the stream has stopped, and is read on a restart
        part, rows = rows[:size], rows[size:]
        spark.createDataFrame(part, API_RESPONSES).coalesce(1).write.parquet(f"{tmp_path}/source/p{n}")
        for _ in range(1 + n % 2):
            tier_alerts(spark, f"{tmp_path}/source/*", f"{tmp_path}/target", f"{tmp_path}/checkpoint", 1)
    found = sorted((r.response_id, r.usd, r.previous_tier, r.tier) for r in read_alerts(spark, f"{tmp_path}/target").collect())
    assert found == [(2, 72001.0, "medium", "high"), (6, 30000.0, "high", "low"), (9, 50000.0, "low", "medium"),
                     (10, 40000.0, "medium", "low"), (11, 40001.0, "low", "medium")]


def test_alerts_match_sql(spark, tmp_path):
    root = data_dir("sf0.1")
    read_table(spark, root, "api_responses").orderBy("requested_at").write.parquet(f"{tmp_path}/source")
    tier_alerts(spark, f"{tmp_path}/source", f"{tmp_path}/target", f"{tmp_path}/checkpoint")
    assert_matches_sql(read_alerts(spark, f"{tmp_path}/target"), TIER_ALERTS_SQL, root)


def test_bodies_are_read_once(spark):
    rows = spark.createDataFrame([reply(0, 41000), reply(1, "null"), reply(2, 90000, "ethereum")], API_RESPONSES)
    found = usable_replies(rows, "bitcoin")
    assert [(r.response_id, r.usd, r.tier) for r in found.collect()] == [(0, 41000.0, "medium")]
    assert "json" not in executed_plan(found).lower()
