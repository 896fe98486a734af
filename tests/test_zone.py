"""Loading complete landing runs: strict types, links within a run, and repeated loads."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.functions.json import parse_object
from larder.operators import zone
from larder.plans.landing import landing_zone_load
from larder.tables import read_table
from tests.conftest import data_dir

LINE = "file_name string, line_no int, system string, entity string, record string"
STAMP = "2026-09-01 10:00:00.123"


def lines_of(run: str, system: str, entity: str, *records) -> list[tuple]:
    name = f"landing/{system}/{entity}/{run}.json"
    texts = [r if isinstance(r, str) else json.dumps(r, ensure_ascii=False) for r in records]
    return [(name, n, system, entity, text) for n, text in enumerate(texts)]


def order(order_id: str, **changed) -> dict:
    linked = {"user_id": "u1", "restaurant_cnpj": "r1", "driver_license_number": "d1", "menu_id": 7, "payment_id": "p1"}
    return {"order_id": order_id, "order_date": "2026-09-01 09:00:00", "total_amount": 9.5, **linked, **changed}


@pytest.fixture(scope="module")
def run_lines() -> list[tuple]:
    """A made-up run in which o2 to o4 and one status refer to rows that can't be found."""
    run = "2026_09_01_10_00_00_a"
    status = lambda order_id, name: {"order_id": order_id, "status": name, "timestamp": STAMP}
    return [
        *lines_of(run, "mssql", "users", {"cpf": "u1", "user_id": [1, 2], "date_birth": "1990-02-28"},
                  {"cpf": "u2", "first_name": 5}, {"cpf": "u3", "date_birth": "1990-02-30"}),
        *lines_of(run, "postgres", "restaurants", {"cnpj": "r1", "average_rating": 4.5, "num_reviews": 3}, "{'cnpj': 'r2'}"),
        *lines_of(run, "postgres", "drivers", {"license_number": "d1", "vehicle_year": 2020}, {"vehicle_year": "2020"}),
        *lines_of(run, "mongodb", "menu", {"menu_id": 7, "price": 10, "availability": True}, {"menu_id": 7.5}),
        *lines_of(run, "mongodb", "payments", {"uuid": "p1", "amount": 1e1}, '{"uuid": "p2", "amount": NaN}'),
        *lines_of(run, "mongodb", "users", {"address": {"city": "Vila", "coordinates": {"lat": 1, "lng": -2.5}}},
                  {"address": {"city": 3}}, {"address": "Vila"}),
        *lines_of(run, "kafka", "orders", order("o1"), order("o2", user_id="u2", menu_id=8), order("o3", payment_id="p2"),
                  order("o4", restaurant_cnpj="r2"), order("o5", driver_license_number=None), order("o6", menu_id="7"), "{}"),
        *lines_of(run, "kafka", "status", status("o1", "Order Placed"), status("o6", "Order Placed"), status("o6", "Accepted"),
                  status(None, "Accepted"), '{"order_id": "o1"'),
        *lines_of(run, "kafka", "coupons", {"code": 1}),
    ]


def report(df) -> dict[tuple, tuple]:
    return {(r.system, r.entity): tuple(r)[3:] for r in df.collect()}


EXPECTED = {
    ("mssql", "users"): (3, 1, 2, 0), ("postgres", "restaurants"): (2, 1, 1, 0), ("postgres", "drivers"): (2, 1, 1, 0),
    ("mongodb", "menu"): (2, 1, 1, 0), ("mongodb", "payments"): (2, 1, 1, 0), ("mongodb", "users"): (3, 1, 2, 0),
    ("kafka", "orders"): (7, 6, 1, 3), ("kafka", "status"): (5, 4, 1, 2), ("kafka", "coupons"): (1, 0, 1, 0)}


def test_report_and_tables_of_a_run(spark, run_lines, tmp_path):
    lake = str(tmp_path)
    lines = spark.createDataFrame(run_lines + run_lines[:4], LINE).repartition(3)
    assert report(zone.load_runs(lines, lake)) == EXPECTED
    users = zone.dataset(spark, lake, "mssql", "users").collect()
    assert [(u.cpf, u.user_id, str(u.date_birth), u.job, u.line_no) for u in users] == [("u1", [1, 2], "1990-02-28", None, 0)]
    customer = zone.dataset(spark, lake, "mongodb", "users").first()
    assert (customer.address.city, customer.address.coordinates.lat, customer.address.state) == ("Vila", 1.0, None)
    reasons = Counter(r.reason for name in ("mssql_users", "postgres_restaurants", "mongodb_payments", "unknown")
                      for r in zone.quarantine(spark, lake, name).collect())
    assert reasons == {"type": 2, "malformed": 2, "dataset": 1}


def test_loading_again_adds_nothing_and_a_changed_run_replaces(spark, run_lines, tmp_path):
    lake, frame = str(tmp_path), lambda rows: spark.createDataFrame(rows, LINE)
    files = lambda: sorted(p for p in tmp_path.rglob("*.parquet"))
    zone.load_runs(frame(run_lines), lake)
    before = files()
    assert report(zone.load_runs(frame(run_lines[::-1]), lake)) == EXPECTED and files() == before
    other = [(name.replace("_a.json", "_b.json"), *rest) for name, *rest in run_lines[:3]]
    assert len(zone.load_runs(frame(run_lines + other), lake).collect()) == len(EXPECTED) + 1
    mended = [line for line in run_lines if line[3] != "users" or line[2] != "mssql"] + lines_of(
        "2026_09_01_10_00_00_a", "mssql", "users", {"cpf": "u1"}, {"cpf": "u2"})
    assert report(zone.load_runs(frame(mended), lake)) == EXPECTED | {("mssql", "users"): (2, 2, 0, 0), ("kafka", "orders"): (7, 6, 1, 3)}
    assert zone.dataset(spark, lake, "mssql", "users").where("run like '%_a'").count() == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_runs_add_up(spark, scale, tmp_path):
    root = data_dir(scale)
    rows = landing_zone_load(spark, root, str(tmp_path)).collect()
    distinct = read_table(spark, root, "landing_runs").select("file_name", "line_no").distinct().count()
    assert sum(r.lines for r in rows) == distinct and all(r.loaded + r.rejected == r.lines for r in rows)
    if scale == "sf0.01":
        assert sum(r.loaded for r in rows) > 0.9 * distinct
        assert {(r.system, r.entity) for r in rows} == set(zone.DATASETS)


def test_only_one_complete_object_is_read(spark):
    texts = {'{"a":1}': True, ' {"a":{}} ': True, '{"a":1} x': False, '{"a":1}{"b":2}': False, "{'a':1}": False, "[1]": False,
             "": False, '{"a":NaN}': False, '{"a":1}],[{"b":2}': False, '{"a":1}},{"b":2}': False, '{"a":1},"x":{"b":2}': False,
             '{"a":1},{"b":2}': False, "null": False, "{}": True, None: False, '{"a":true': False}
    frame = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_object(F.col("text")).isNotNull())
    assert dict(map(tuple, frame.collect())) == texts
