"""The refresh of all warehouse tables, and even ranges for reading a database table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.plans import warehouse
from larder.sources.relational import bounds_query, range_predicates
from larder.tables import read_table
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_from_json_exports(spark, scale, tmp_path):
    root = data_dir(scale)
    for table in ("user_docs", "payment_docs"):
        read_table(spark, root, table).write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(f"{tmp_path}/{table}")
    for _ in range(2):
        report = warehouse.warehouse_refresh(spark, root, f"{tmp_path}/user_docs", f"{tmp_path}/payment_docs")
        assert_matches_sql(report, warehouse.WAREHOUSE_REFRESH_SQL, root)
    users = spark.table(f"{warehouse.WAREHOUSE_DB}.users")
    expected = read_table(spark, root, "user_docs").select(warehouse.USER_PROJECTION)
    assert users.exceptAll(expected).count() == expected.exceptAll(users).count() == 0


def test_an_empty_table_is_reported(spark):
    rows = spark.createDataFrame([], "dt_current_timestamp string")
    assert [tuple(r) for r in warehouse.freshness(rows, "drivers").collect()] == [("drivers", 0, None, 0)]


def test_ranges_are_even_and_hold_every_row_once(spark):
    """Ids in a dense cluster, a few far away, some missing."""
    ids = [*range(1000), *range(10**9, 10**9 + 8), *[None] * 5]
    spark.createDataFrame([(i,) for i in ids], "id bigint").createOrReplaceTempView("clustered")
    bounds = [r[0] for r in spark.sql(bounds_query("clustered", "id", 4)).collect()]
    predicates = range_predicates("id", bounds)
    held = spark.table("clustered").select([F.expr(p).cast("int").alias(f"p{n}") for n, p in enumerate(predicates)]).collect()
    assert all(sum(v or 0 for v in row) == 1 for row in held)
    sizes = [sum(row[n] or 0 for row in held) for n in range(len(predicates))]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 6
    assert range_predicates("id", []) == range_predicates("id", [7]) == ["1 = 1 OR id IS NULL"]
