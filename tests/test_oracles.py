"""Every query with equivalent SQL equals that SQL's result (DuckDB) over the
same tables, on the regular sample and on the odd sample (nulls, repeated
rows, repeated keys)."""

from __future__ import annotations

import pytest

from larder.plans import api, orders
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("minutes", [0.0, 90.5, 24 * 60.0])
def test_lateness_parameter(spark, minutes):
    root = data_dir("sf0.01")
    sql = orders.LATE_ORDER_ARRIVALS_SQL.replace("> 7200000000", f"> {int(minutes * 60_000_000)}")
    assert_matches_sql(orders.late_order_arrivals(spark, root, minutes), sql, root)


@pytest.mark.parametrize("threshold", [30000.0, 60000.0, 90000.0])
def test_threshold_parameter(spark, threshold):
    root = data_dir("sf0.01")
    sql = api.PRICE_THRESHOLD_FILTER_SQL.replace("usd > 75000", f"usd > {threshold}")
    assert_matches_sql(api.price_threshold_filter(spark, root, threshold), sql, root)
