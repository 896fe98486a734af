"""Tables that a stream keeps current, one row per key."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from larder.streaming import keyed

SCHEMA = "key string, n bigint, last bigint"


def merge(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"), F.max("last").alias("last"))


def test_segments_hold_every_batch_once():
    held = {n: range((n & (n - 1)) + 1, n + 1) for n in range(1, 70)}
    for last in range(70):
        segments = keyed.covering(last)
        assert sorted(b for n in segments for b in held[n]) == list(range(1, last + 1))
        assert len(segments) <= last.bit_length()


def test_table_is_current_after_every_batch(spark):
    path, rng, expected = tempfile.mkdtemp(prefix="keyed-") + "/t", random.Random(2), {}
    assert keyed.read_table(spark, path, SCHEMA, merge).count() == 0
    for batch_id in range(6):
        rows = [] if batch_id == 2 else [(rng.choice("abcdé"), 1, rng.randrange(100)) for _ in range(4)] + [(None, 1, batch_id)]
        for key, n, last in rows:
            known = expected.get(key, (0, 0))
            expected[key] = known[0] + n, max(known[1], last)
        for _ in range(1 + (batch_id in (1, 3))):  # a batch replayed after a stop
            keyed.add_batch(spark.createDataFrame(rows, SCHEMA), batch_id, path, SCHEMA, merge)
        table = keyed.read_table(spark, path, SCHEMA, merge)
        assert {r.key: (r.n, r.last) for r in table.collect()} == expected
        assert len({f.split("upto=")[1].split("/")[0] for f in table.inputFiles()}) <= 2
