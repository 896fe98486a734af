"""Jobs without equivalent SQL: roster expansion, HTTP fetch, approximate
statistics, landing-zone runs, document seeding and the command entry point."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from larder import cli
from larder.operators import prices
from larder.plans import api, generation, orders
from larder.sources.http import http_json_fetch, keyed_requests
from larder.tables import read_table, table_path
from tests.conftest import data_dir

RESPONSES = ("response_id bigint, endpoint string, asset string, url string, requested_at timestamp_ntz, "
             "http_status int, error string, body string")


def test_roster_people_and_fallback(spark):
    t = dt.datetime(2026, 9, 1)
    # Roster payloads invented for the test: a good one, an error, a bad body, a missing list, an empty list.
    good = json.dumps({"message": "success", "number": 3, "people": [{"craft": "Kite", "name": "Ana Lima"},
                                                                     {"craft": "Kite", "name": "Bo Ng"}]})
    rows = [(1, 200, good), (2, 500, "<html>"), (3, 200, '{"people": [{"craft"'), (4, 200, '{"number": 2}'),
            (5, 200, '{"number": 0, "people": []}'), (6, None, None)]
    df = spark.createDataFrame([(i, "people", None, "u", t, s, None, b) for i, s, b in rows], RESPONSES)
    out = prices.roster_people(df).collect()
    by = {}
    for r in out:
        by.setdefault(r.response_id, []).append(r)
    assert [(r.position, r.name, r.craft, r.number, r.used_fallback) for r in by[1]] == \
        [(1, "Ana Lima", "Kite", 3, False), (2, "Bo Ng", "Kite", 3, False)]
    assert by[1][0].message == "Ana Lima is currently in space flying on the Kite! Hello! :)"
    for k in (2, 3, 4, 6):
        assert len(by[k]) == 12 and all(r.used_fallback and r.number == 12 for r in by[k])
        assert sum(r.craft == "ISS" for r in by[k]) == 9
    assert 5 not in by


def test_roster_on_odd_rows(spark):
    root = data_dir("odd")
    out = api.roster_people(spark, root)
    assert out.filter(F.col("position") < 1).count() == 0
    assert out.select("response_id", "position").distinct().count() == out.count()


def test_http_fetch_with_injected_transport(spark):
    # A made-up transport: no network call; it answers, fails or times out by URL.
    def transport(url, params, timeout):
        if "boom" in url:
            raise TimeoutError("timed out")
        if "missing" in url:
            return 404, "<html>404</html>", None
        return 200, json.dumps({"url": url, "params": params}), None

    keys = spark.createDataFrame([("bitcoin",), ("missing",), ("boom",)], "asset string")
    req = keyed_requests(keys, "https://prices.example/{key}?vs=usd", "asset")
    out = {r.asset: r for r in http_json_fetch(req, transport, params_col=None).collect()}
    assert out["bitcoin"].http_status == 200 and "prices.example/bitcoin" in out["bitcoin"].body
    assert (out["missing"].http_status, out["missing"].error) == (404, None)
    assert out["boom"].http_status is None and "timed out" in out["boom"].error


def test_approx_distinct_within_bound(spark):
    root = data_dir("sf0.1")
    exact = dict(duckdb.sql(f"SELECT restaurant_cnpj, count(DISTINCT user_id) FROM "
                            f"'{table_path(root, 'food_orders')}' GROUP BY 1").fetchall())
    for rsd in (None, 0.01):
        got = {r.restaurant_cnpj: r.customers
               for r in orders.approx_distinct_customers_per_restaurant(spark, root, rsd).collect()}
        assert set(got) == set(exact)
        for k, v in exact.items():
            assert abs(got[k] - v) <= 0.05 * v, (rsd, k, got[k], v)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delivery_quantile_ranks(spark, scale):
    root = data_dir(scale)
    q = {r.restaurant_cnpj: r for r in orders.delivery_time_quantiles(spark, root).collect()}
    d = orders.delivery_durations(spark, root).join(
        orders.order_dedup(spark, root).select("order_id", "restaurant_cnpj"), "order_id")
    values = {}
    for r in d.collect():
        values.setdefault(r.restaurant_cnpj, []).append(r.minutes)
    assert set(q) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[k].deliveries == n
        for p, got in ((0.5, q[k].p50), (0.9, q[k].p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_landing_runs_accumulate(spark):
    root = data_dir("odd")
    prefix = tempfile.mkdtemp(prefix="landing-")
    t1, t2 = dt.datetime(2026, 12, 1, 10, 0, 0, 123456), dt.datetime(2026, 12, 1, 11, 0, 0)
    m1 = generation.build_landing_zone_run(spark, root, prefix=prefix, n=50, seed=3, run_time=t1).collect()
    assert len(m1) == 11 and {(r.entity, r.rows) for r in m1 if r.system == "kafka"} == \
        {("merchants", 50), ("orders", 50), ("status", 450)}
    orders_run = spark.read.json(f"{prefix}/kafka/orders/2026_12_01_10_00_00")
    users = spark.read.json(f"{prefix}/mssql/users/2026_12_01_10_00_00")
    assert orders_run.join(users.select(F.col("cpf").alias("user_id")).distinct(), "user_id", "left_anti").count() == 0
    assert {r.dt_current_timestamp for r in users.select("dt_current_timestamp").distinct().collect()} == \
        {"2026-12-01T10:00:00.123Z"} or users.select("dt_current_timestamp").distinct().count() == 1
    generation.build_landing_zone_run(spark, root, prefix=prefix, n=50, seed=3, run_time=t2)
    assert spark.read.json(f"{prefix}/mssql/users/2026_12_01_10_00_00").count() == 50
    with pytest.raises(Exception):
        generation.build_landing_zone_run(spark, root, prefix=prefix, n=50, seed=3, run_time=t1)


def test_seed_documents_pairs_tax_ids(spark):
    target = tempfile.mkdtemp(prefix="docs-")
    out = generation.seed_documents_run(spark, data_dir("odd"), target=target, n=40, seed=2,
                                        run_time=dt.datetime(2026, 12, 2))
    from larder.functions import text
    stamps = {r.t for r in out.select(text.object_id_time(F.col("_id")).alias("t")).distinct().collect()}
    assert stamps == {dt.datetime(2026, 12, 2)}
    users = {r._pos: r.cpf for r in out.filter("collection = 'users'").collect()}
    pays = {r._pos: r.cpf for r in out.filter("collection = 'payments'").collect()}
    assert users == pays and len(users) == 40
    generation.seed_documents_run(spark, data_dir("odd"), target=target, n=40, seed=2,
                                  run_time=dt.datetime(2026, 12, 3))
    assert spark.read.parquet(f"{target}/users").count() == 80


def test_cli_refuses_unknown_mode(spark):
    with pytest.raises(ValueError):
        cli.run(spark, "gcs", data_dir("odd"))
    with pytest.raises(SystemExit):
        cli.main(["gcs", "--root", data_dir("odd")])


def test_quote_history_appends(spark):
    root = data_dir("odd")
    history = tempfile.mkdtemp(prefix="quotes-") + "/history"
    n = api.quote_etl(spark, root, history=history).count()
    api.quote_etl(spark, root, history=history)
    assert spark.read.parquet(history).count() == 2 * n
    assert read_table(spark, root, "api_responses").count() > 0


def test_generated_landing_lines_load_cleanly(spark):
    from larder.operators import landing
    prefix = tempfile.mkdtemp(prefix="landing-rt-")
    generation.build_landing_zone_run(spark, data_dir("odd"), prefix=prefix, n=30, seed=8,
                                      run_time=dt.datetime(2026, 12, 5, 8, 30, 0, 250000))
    for system, entity in [("mssql", "users"), ("mssql", "credit_card"), ("salesforce", "merchants"),
                           ("kafka", "merchants")]:
        lines = (spark.read.text(f"{prefix}/{system}/{entity}/2026_12_05_08_30_00")
                 .select(F.input_file_name().alias("file_name"),
                         F.pmod(F.xxhash64("value"), F.lit(1 << 30)).cast("int").alias("line_no"),
                         F.lit(system).alias("system"), F.lit(entity).alias("entity"),
                         F.col("value").alias("record")))
        typed, bad = landing.split_entity(lines, system, entity)
        assert bad.count() == 0, (system, entity, bad.first())
        assert typed.count() == 30
        stamps = {r.dt_current_timestamp for r in typed.select("dt_current_timestamp").distinct().collect()}
        assert stamps == {dt.datetime(2026, 12, 5, 8, 30, 0, 250000)}


def test_keyed_fetch_picks_each_assets_price(spark):
    from larder.sources.http import keyed_fetch

    # Price bodies invented for the test.
    def transport(url, params, timeout):
        asset = url.rsplit("ids=", 1)[1]
        if asset == "dogecoin":
            return 503, "<html>503</html>", None
        return 200, json.dumps({asset: {"usd": 10.0 if asset == "ethereum" else 70000.0}}), None

    keys = spark.createDataFrame([("bitcoin",), ("ethereum",), ("dogecoin",)], "asset string")
    got = {r.asset: r.usd for r in keyed_fetch(keys, "https://prices.example/simple?ids={key}", transport).collect()}
    assert got == {"bitcoin": 70000.0, "ethereum": 10.0, "dogecoin": None}


def test_cli_relational_mode(spark, capsys):
    assert cli.main(["relational", "--root", data_dir("odd")]) == 0
    printed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(printed) == {"drivers", "restaurants"} and all(v > 0 for v in printed.values())
