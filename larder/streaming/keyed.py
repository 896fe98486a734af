"""Tables with one row per key that a stream keeps current.

Each micro-batch adds a segment.  Segment ``n`` merges as many batches, up to and including the
``n``-th, as the largest power of two that divides ``n``, so after ``n`` batches the table is read
from at most log2(n) + 1 segments, and no row is rewritten more often than that.  A segment
depends on earlier ones only: a batch replayed after a stop replaces its own with the same rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SEGMENT = "upto"


def covering(last: int, after: int = 0) -> list[int]:
    """The segments that together hold the batches from ``after`` + 1 to ``last``, newest first."""
    segments = []
    while last > after:
        segments.append(last)
        last &= last - 1
    return segments


def _read(spark: SparkSession, path: str, schema: str, segments: list[int]) -> DataFrame:
    return spark.read.schema(schema).parquet(*(f"{path}/{SEGMENT}={n}" for n in segments))


def add_batch(rows: DataFrame, batch_id: int, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge a micro-batch, numbered from 0, into the table at ``path``.

    ``rows`` and the result of ``merge`` have the table's ``schema``; ``merge`` leaves one row per
    key, whatever the order in which rows are merged.
    """
    last = batch_id + 1
    earlier = covering(last - 1, last & (last - 1))
    if earlier:
        rows = rows.unionByName(_read(rows.sparkSession, path, schema, earlier))
    merge(rows).write.mode("overwrite").parquet(f"{path}/{SEGMENT}={last}")


def read_table(spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table after its newest batch: one row per key, and none before the first batch."""
    try:
        files = spark.read.schema(schema).parquet(path).inputFiles()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    last = max(int(re.search(rf"/{SEGMENT}=(\d+)/", file)[1]) for file in files)
    return merge(_read(spark, path, schema, covering(last)))
