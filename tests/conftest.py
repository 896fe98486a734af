"""Shared fixtures: one local Spark session, the test-data folder and an
oracle comparison helper."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from larder.session import WORK_DIR_CONF
from larder.tables import SCHEMAS, table_path

TABLES = list(SCHEMAS)


def data_dir(scale: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="larder-test-")
    s = (SparkSession.builder.master("local[4]")
         .appName("larder-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    s.conf.set(WORK_DIR_CONF, os.path.join(work, "work"))
    yield s


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = table_path(root, t)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "quantize"):
        return float(v)
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_matches_sql(df, sql: str, root: str):
    """The DataFrame equals the SQL result over the same tables, as a multiset."""
    got_cols = df.columns
    got = [r.asDict(recursive=True) for r in df.collect()]
    con = duck(root)
    cur = con.execute(sql)
    exp_cols = [d[0] for d in cur.description]
    assert exp_cols == got_cols, (exp_cols, got_cols)
    exp = [dict(zip(exp_cols, r)) for r in cur.fetchall()]
    g, e = rows_of(got, got_cols), rows_of(exp, got_cols)
    assert len(g) == len(e), f"row counts differ: got {len(g)}, expected {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"first differing row:\n got {a}\n exp {b}"
