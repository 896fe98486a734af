"""Landing loads against a brute-force reader written with the json module:
same lines loaded, same lines quarantined with the same reason, same values."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import duckdb
import pytest

from larder.operators import landing
from larder.plans import landing as landing_plans
from larder.tables import read_table, table_path
from tests.conftest import data_dir

TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$")
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _field_ok(kind: str, v) -> bool:
    if v is None:
        return True
    if kind in ("bigint", "int"):
        limit = 2**63 if kind == "bigint" else 2**31
        return isinstance(v, int) and not isinstance(v, bool) and -limit <= v < limit
    if kind in ("double", "decimal(10,2)"):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if kind == "string":
        return isinstance(v, str)
    if kind == "date":
        if not (isinstance(v, str) and DATE.match(v)):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    if kind == "timestamp_ntz":
        return isinstance(v, str) and bool(TS.match(v))
    if kind == "array<bigint>":
        return isinstance(v, list) and all(_field_ok("bigint", x) for x in v)
    raise AssertionError(kind)


def brute_force(root: str, system: str, entity: str):
    fields = [f.split() for f in landing.ENTITY_SCHEMAS[(system, entity)].split(", ")]
    rows = duckdb.sql(f"SELECT DISTINCT file_name, line_no, record FROM '{table_path(root, 'landing_records')}' "
                      f"WHERE system = '{system}' AND entity = '{entity}'").fetchall()
    loaded, rejected = {}, {}
    for file_name, line_no, record in rows:
        try:
            obj = json.loads(record)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            rejected[(file_name, line_no)] = "malformed"
            continue
        if not all(_field_ok(kind, obj.get(name)) for name, kind in fields):
            rejected[(file_name, line_no)] = "type"
            continue
        loaded[(file_name, line_no)] = obj
    return loaded, rejected


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
@pytest.mark.parametrize("system,entity", list(landing.ENTITY_SCHEMAS))
def test_load_matches_brute_force(spark, scale, system, entity):
    root = data_dir(scale)
    lines = read_table(spark, root, "landing_records")
    typed, bad = landing.split_entity(lines, system, entity)
    exp_loaded, exp_rejected = brute_force(root, system, entity)
    got = {(r.file_name, r.line_no): r for r in typed.collect()}
    assert set(got) == set(exp_loaded)
    assert {(r.file_name, r.line_no): r.reason for r in bad.collect()} == exp_rejected
    for key, obj in exp_loaded.items():
        row = got[key]
        if obj.get("dt_current_timestamp") is not None:
            assert row.dt_current_timestamp == dt.datetime.strptime(obj["dt_current_timestamp"],
                                                                     "%Y-%m-%d %H:%M:%S.%f")
        if "last_access_time" in obj and obj["last_access_time"] is not None:
            assert row.last_access_time == dt.datetime(1970, 1, 1) + dt.timedelta(
                milliseconds=obj["last_access_time"])
        if entity == "merchants" and system == "kafka":
            expected = None if obj.get("min_order") is None else \
                decimal.Decimal(repr(float(obj["min_order"]))).quantize(decimal.Decimal("0.01"),
                                                                       rounding=decimal.ROUND_HALF_UP)
            assert row.min_order == expected
        if "user_id" in obj:
            assert row.user_id == obj["user_id"]


def test_rejects_and_mismatches(spark):
    root = data_dir("sf0.1")
    rejects = landing_plans.landing_rejects(spark, root)
    counts = {r.reason: r["count"] for r in rejects.groupBy("reason").count().collect()}
    assert set(counts) <= {"malformed", "type"}
    exp_loaded, _ = brute_force(root, "salesforce", "merchants")
    expected = {k for k, obj in exp_loaded.items()
                if obj.get("sub_category") not in landing.CRM_CATEGORIES.get(obj.get("category"), [])}
    got = {(r.file_name, r.line_no) for r in landing_plans.crm_subcategory_mismatches(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_file_summary(spark, scale):
    root = data_dir(scale)
    got = {r.file_name: r for r in landing_plans.landing_file_summary(spark, root).collect()}
    counts = duckdb.sql(f"SELECT file_name, count(*), count(DISTINCT line_no) FROM "
                        f"'{table_path(root, 'landing_records')}' GROUP BY 1").fetchall()
    assert {k: (got[k].lines, got[k].distinct_lines) for k in got} == {f: (a, b) for f, a, b in counts}
    rejected = {}
    for system, entity in landing.ENTITY_SCHEMAS:
        for key in brute_force(root, system, entity)[1]:
            rejected[key[0]] = rejected.get(key[0], 0) + 1
    assert {k: r.rejected for k, r in got.items() if r.rejected} == rejected
    assert all(len(r.run_id) == 19 for r in got.values())
