"""Row operators: first row per key, insert-if-absent, positional attach,
foreign-key sampling, dense ordinals and the batch audit."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from larder.operators import rows


def test_keep_first_in_order(spark):
    df = spark.createDataFrame([(0, 1, "a"), (1, 2, "b"), (2, 1, "c")], "o int, k int, v string")
    got = sorted((r.k, r.v) for r in rows.keep_first(df, ["k"], ["o"]).collect())
    assert got == [(1, "a"), (2, "b")]


def test_insert_if_absent_twice(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    incoming = spark.createDataFrame([(1, "new"), (2, "b")], "k int, v string")
    first = rows.insert_if_absent(incoming, target, ["k"])
    merged = target.unionByName(first)
    assert sorted(map(tuple, merged.collect())) == [(1, "old"), (2, "b")]
    assert rows.insert_if_absent(incoming, merged, ["k"]).count() == 0


def test_positional_attach(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "pos bigint")
    four = spark.createDataFrame([(i, f"v{i}") for i in range(4)], "p bigint, v string")
    got = sorted(map(tuple, rows.positional_attach(df, "pos", four, "p", "v", "out").collect()))
    assert got == [(0, "v0"), (1, "v1"), (2, "v2")]
    two = spark.createDataFrame([(i, f"v{i}") for i in range(2)], "p bigint, v string")
    with pytest.raises(Exception, match="fewer supplied values"):
        rows.positional_attach(df, "pos", two, "p", "v", "out").collect()


def test_dense_ordinal_is_contiguous(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("x"))
    got = rows.dense_ordinal(df, ["x"], "n").collect()
    assert sorted(r.n for r in got) == list(range(1000))
    assert all(r.n == r.x for r in got)


def test_sample_foreign_key(spark):
    children = spark.range(0, 6000).withColumnRenamed("id", "cid")
    # Parent value "a" sits on two rows, so it is drawn twice as often as "b" or "c".
    parent = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "v string")
    out = rows.sample_foreign_key(children, "cid", parent, "v", "fk", seed=3, tag="t")
    counts = collections.Counter(r.fk for r in out.collect())
    assert set(counts) == {"a", "b", "c"}
    assert sum(counts.values()) == 6000
    assert 2600 < counts["a"] < 3400 and 1200 < counts["b"] < 1800
    again = rows.sample_foreign_key(children.repartition(3), "cid", parent, "v", "fk", seed=3, tag="t")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    empty = spark.createDataFrame([(None,)], "v string")
    with pytest.raises(ValueError):
        rows.sample_foreign_key(children, "cid", empty, "v", "fk", seed=3, tag="t")


def test_batch_audit(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    r = rows.batch_audit(df).first()
    assert (r.row_count, r.columns, r.is_empty, r.sample) == (2, ["a", "b"], False, None)
    r = rows.batch_audit(df, sample=True).first()
    assert r.sample == '{"a":1,"b":"x"}'
    r = rows.batch_audit(df.limit(0), sample=True).first()
    assert (r.row_count, r.is_empty, r.sample) == (0, True, None)


def test_hot_parent_value_spreads(spark):
    # One invented parent value sits on a third of the parent rows.
    parent = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("v"))
    # Keep adaptive execution from merging the small test partitions into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = rows.dense_ordinal(parent.withColumn("_tie", F.monotonically_increasing_id()),
                                      ["v", "_tie"], "n")
        per_task = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in per_task) < 0.3 * 30000
    children = spark.range(0, 9000).withColumnRenamed("id", "cid")
    out = rows.sample_foreign_key(children, "cid", parent, "v", "fk", seed=5, tag="hot")
    share = out.filter("fk = 'hot'").count() / 9000
    assert 0.30 < share < 0.37


def test_sample_foreign_keys_together(spark):
    children = spark.range(0, 6000).withColumnRenamed("id", "cid")
    # Two invented parents: text values with a repeat, and numbers.
    a = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "v string")
    b = spark.createDataFrame([(10,), (20,)], "n bigint")
    out = rows.sample_foreign_keys(children, "cid", {"x": (a, "v"), "y": (b, "n")}, seed=4, tag="t")
    got = out.collect()
    assert len(got) == 6000 and out.schema["y"].dataType.simpleString() == "bigint"
    xs = collections.Counter(r.x for r in got)
    ys = collections.Counter(r.y for r in got)
    assert set(xs) == {"a", "b", "c"} and 2600 < xs["a"] < 3400
    assert set(ys) == {10, 20} and 2700 < ys[10] < 3300
    again = rows.sample_foreign_keys(children.repartition(5), "cid", {"x": (a, "v"), "y": (b, "n")}, seed=4, tag="t")
    assert sorted(map(tuple, got)) == sorted(map(tuple, again.collect()))
    empty = spark.createDataFrame([(None,)], "v string")
    with pytest.raises(ValueError):
        rows.sample_foreign_keys(children, "cid", {"x": (a, "v"), "z": (empty, "v")}, seed=4, tag="t")
