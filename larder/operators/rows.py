"""Row-level building blocks: first row per key, insert-if-absent, audits,
validation reasons, dense ordinals and foreign-key sampling.

Skew: any key may hold a large share of all rows (a hot restaurant, a
monitoring order).  First-row-per-key uses ``row_number() == 1``, which Spark
plans as a partial ``WindowGroupLimit`` before the shuffle, so a hot key sends
at most one row per input partition across the network.  Aggregates rely on
map-side partial aggregation for the same reason.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from larder.session import cut_lineage

log = logging.getLogger(__name__)

ColumnLike = str | Column


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """The first whole row per key under ``order`` (ties: any one of them)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_per_key_agg(df: DataFrame, key: str, order: Sequence[str],
                      value_cols: Sequence[str]) -> DataFrame:
    """``key`` plus ``value_cols`` of the first row per key, as one aggregate.

    ``min_by`` over a struct is a declarative aggregate with map-side partial
    aggregation: a hot key never gathers all its rows in one task.
    """
    best = F.min_by(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(key).agg(best.alias("_b")).select(key, *[F.col(f"_b.{c}").alias(c) for c in value_cols])


def insert_if_absent(incoming: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not yet in ``target`` (existing rows win)."""
    return incoming.join(target.select(*keys).distinct(), list(keys), "left_anti")


def failing_columns(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the column names whose failure condition holds, in the given order."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.array_compact(F.array(*flagged))


def too_long(col: str, limit: int) -> Column:
    """True when the text is longer than ``limit`` characters (nulls pass)."""
    return F.char_length(F.col(col)) > F.lit(limit)


def audited(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row count that is gathered while ``df`` is written, not by a
    second pass; read it with ``observation.get`` after the write."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def report_audit(name: str, columns: Sequence[str], obs: Observation) -> dict:
    rows = obs.get.get("rows", 0)
    if rows == 0:
        log.warning("%s: the extract is empty", name)
    log.info("%s: %d rows; columns %s", name, rows, list(columns))
    return {"table": name, "rows": rows, "columns": list(columns), "is_empty": rows == 0}


def batch_audit(df: DataFrame, sample: bool = False) -> DataFrame:
    """One row: row_count, columns, is_empty and an optional JSON sample row.

    Sampling is off by default because rows hold personal data.
    """
    cols = df.columns
    sample_col = F.any_value(F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]))) if sample \
        else F.lit(None).cast("string")
    out = df.agg(F.count(F.lit(1)).alias("row_count"), sample_col.alias("sample"))
    return out.select(
        "row_count",
        F.array(*[F.lit(c) for c in cols]).cast("array<string>").alias("columns"),
        (F.col("row_count") == 0).alias("is_empty"),
        "sample",
    )


def dense_ordinal(df: DataFrame, order: Sequence[ColumnLike], name: str = "ordinal") -> DataFrame:
    """Number rows 0..n-1 in ``order`` without moving them to one partition.

    Rows are range-partitioned and sorted, numbered within their partition,
    and shifted by the row counts of the partitions before them.  The counts
    table has one row per partition, so broadcasting it is bounded by the
    partition count, not the data.  The numbered input is checkpointed so a
    recomputation cannot renumber it.
    """
    ordered = df.repartitionByRange(*_cols(order)).sortWithinPartitions(*_cols(order))
    tagged = cut_lineage(ordered.withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local)
            .drop("_pid", "_mid", "_off"))


def sample_foreign_key(children: DataFrame, child_key: str, parent: DataFrame, parent_col: str,
                       out_col: str, seed: int, tag: str, parent_ordinal: str | None = None) -> DataFrame:
    """Give each child row a value of ``parent_col`` drawn uniformly over parent
    rows, with replacement, independently per child row.

    Parent rows with a null value are never drawn; an empty parent is an
    error.  A parent value repeated on many rows is drawn in proportion and
    does not concentrate the numbering in one task.  Each parent row gets a
    dense ordinal, each child draws an ordinal from (seed, tag, child key) and
    the two meet in an equi-join, so the draw is independent of partitioning
    and no key list reaches the driver.
    """
    # Rows holding the same value are interchangeable, so a per-row tiebreak
    # may order them arbitrarily; it lets range partitioning split a value
    # that holds a large share of the parent rows across tasks.
    if parent_ordinal is not None:
        # The parent already numbers its rows 0..n-1 and has no null values
        # (a generated table), so its own numbering is used as is.
        numbered = parent.select(F.col(parent_ordinal).alias("_ord"), F.col(parent_col).alias("_v"))
    else:
        values = (parent.select(F.col(parent_col).alias("_v")).filter(F.col("_v").isNotNull())
                  .withColumn("_tie", F.monotonically_increasing_id()))
        numbered = dense_ordinal(values, ["_v", "_tie"], "_ord").drop("_tie")
    total = numbered.count()
    if total == 0:
        raise ValueError(f"parent column {parent_col!r} has no non-null values to draw from")
    pick = F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(tag), F.col(child_key)), F.lit(total))
    drawn = children.withColumn("_ord", pick)
    return drawn.join(numbered, "_ord", "left").withColumnRenamed("_v", out_col).drop("_ord")


def sample_foreign_keys(children: DataFrame, child_key: str,
                        parents: dict[str, tuple[DataFrame, str]], seed: int, tag: str) -> DataFrame:
    """``sample_foreign_key`` for several key columns at once.

    All parents' non-null values are numbered in one pass, as one table keyed
    by (column, value); the per-column ranges are a handful of rows.  Each
    child draws one ordinal per column inside its column's range, all draws
    meet the numbered values in a single equi-join, and one aggregation on
    the child's columns folds them back into one row per child.  Values are
    carried as text and cast back to each parent column's type.
    """
    outs = list(parents)
    types = {out: df.schema[col].dataType for out, (df, col) in parents.items()}
    values = None
    for out, (df, col) in parents.items():
        v = df.select(F.lit(out).alias("_col"), F.col(col).cast("string").alias("_v")).filter(F.col("_v").isNotNull())
        values = v if values is None else values.unionByName(v)
    values = values.withColumn("_tie", F.monotonically_increasing_id())
    numbered = dense_ordinal(values, ["_col", "_v", "_tie"], "_ord").drop("_tie")
    ranges = {r["_col"]: (r["start"], r["n"]) for r in
              numbered.groupBy("_col").agg(F.min("_ord").alias("start"), F.count(F.lit(1)).alias("n")).collect()}
    empty = [out for out in outs if out not in ranges]
    if empty:
        raise ValueError(f"parent columns with no non-null values to draw from: {empty}")
    draws = F.array(*[
        F.struct(F.lit(out).alias("_col"),
                 (F.lit(ranges[out][0]) + F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(f"{tag}.{out}"),
                                                            F.col(child_key)), F.lit(ranges[out][1])))
                 .alias("_ord"))
        for out in outs])
    keys = children.columns
    drawn = children.select(*keys, F.inline(draws))
    matched = drawn.join(numbered.select("_ord", "_v"), "_ord")
    folded = matched.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_col") == out, F.col("_v"))).cast(types[out]).alias(out) for out in outs])
    return folded


def positional_attach(df: DataFrame, position: str, values: DataFrame, value_position: str,
                      value_col: str, out_col: str) -> DataFrame:
    """Give row i the i-th supplied value; surplus values are ignored and a
    missing value is an error raised inside the job."""
    v = values.select(F.col(value_position).alias("_pos"), F.col(value_col).alias("_val"))
    joined = df.join(v, df[position] == v["_pos"], "left")
    checked = F.when(F.col("_pos").isNull(),
                     F.raise_error(F.lit("fewer supplied values than rows"))).otherwise(F.col("_val"))
    return joined.withColumn(out_col, checked).drop("_pos", "_val")
