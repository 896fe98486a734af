"""Lake, warehouse and relational loads: reruns, empty inputs, path guards,
and a JDBC round trip on an in-memory Derby database."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from larder.plans import warehouse
from larder.session import job_dir
from larder.sinks.lake import refuse_overlap
from larder.sources.relational import JdbcStore
from larder.tables import DRIVERS, FOOD_ORDERS, read_table
from tests.conftest import data_dir


def test_silver_guards_and_empty_input(spark):
    base = tempfile.mkdtemp(prefix="silver-")
    src = os.path.join(base, "bronze", "t")
    spark.createDataFrame([], FOOD_ORDERS).write.parquet(src)
    with pytest.raises(ValueError):
        warehouse.rewrite(spark, src, src)
    with pytest.raises(ValueError):
        warehouse.rewrite(spark, src, os.path.join(src, "inner"))
    assert os.path.exists(src)
    out = warehouse.rewrite(spark, src, os.path.join(base, "silver", "t"), schema=FOOD_ORDERS)
    assert out.count() == 0 and out.schema == spark.createDataFrame([], FOOD_ORDERS).schema
    refuse_overlap("/a/b", "/a/bc")


@pytest.mark.parametrize("source, destination", [
    ("s3://b/x", "s3a://b/x"), ("hdfs://nn/x", "hdfs://nn:8020/x/y"), ("HDFS://NN/x", "hdfs://nn/x"), ("/x", "file:///x"),
    ("s3://b/x", "/x")])
def test_one_folder_by_two_names_overlaps(source, destination):
    for a, b in ((source, destination), (destination, source)):
        with pytest.raises(ValueError):
            refuse_overlap(a, b)
    refuse_overlap("s3://b/x", "s3a://c/x")
    refuse_overlap("hdfs://nn/x", "s3://nn/x")


def test_silver_batch_step(spark):
    root = data_dir("odd")
    step = warehouse.batch_step(lambda pdf: pdf.assign(total_amount=pdf["total_amount"] * 2), FOOD_ORDERS)
    out = warehouse.rewrite(spark, f"{root}/food_orders.parquet", job_dir(spark, "silver_step"), step, FOOD_ORDERS)
    src = read_table(spark, root, "food_orders")
    assert out.count() == src.count()
    assert out.agg(F.sum("total_amount")).first()[0] == pytest.approx(2 * src.agg(F.sum("total_amount")).first()[0])


def test_managed_table_twice(spark):
    root = data_dir("odd")
    a = warehouse.managed_table_roundtrip(spark, root).count()
    b = warehouse.managed_table_roundtrip(spark, root).count()
    assert a == b == read_table(spark, root, "menu_items").count()


def test_merge_replay_inserts_nothing(spark):
    root = data_dir("odd")
    lake = tempfile.mkdtemp(prefix="lake-") + "/orders"
    feed = read_table(spark, root, "food_orders")
    first = warehouse.merge_orders(spark, feed, lake)
    assert warehouse.merge_orders(spark, feed, lake) == 0
    assert spark.read.parquet(lake).count() == first


def test_refresh_from_jdbc_source(spark):
    root = data_dir("odd")
    url = "jdbc:derby:memory:larder_source;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    store = JdbcStore(spark, url, props, ping_sql="SELECT 1 AS ok FROM SYSIBM.SYSDUMMY1")
    drivers = read_table(spark, root, "drivers")
    store.recreate("drivers_src", DRIVERS)
    store.append(drivers, "drivers_src")
    out = warehouse.refresh(spark, warehouse.relational_source(spark, root, "drivers_src", warehouse.Database(url, props)),
                            "drivers_jdbc", warehouse.driver_projection())
    assert out.table.count() == drivers.count()
    expected = warehouse.driver_preview(spark, drivers, drivers.count() + 1)
    assert sorted(map(tuple, out.table.collect())) == sorted(map(tuple, expected.collect()))


def test_driver_preview_is_a_sub_multiset(spark):
    import collections
    root = data_dir("odd")
    preview = [tuple(r) for r in warehouse.driver_preview_load(spark, root).collect()]
    source = collections.Counter(tuple(r) for r in
                                 warehouse.driver_preview(spark, read_table(spark, root, "drivers"), 10**9).collect())
    assert len(preview) == min(10, sum(source.values()))
    for row, n in collections.Counter(preview).items():
        assert source[row] >= n
