"""A Merkle manifest of a table: one digest vouches for every row, and a short proof for one row.

Rows are leaves of one tree per group; the groups' roots are the leaves of a last tree.  On
every level each node meets its siblings in an equi-join on their computed positions, and the
node in the first slot of a run gives the parent.  Proofs then travel down from parent to
child, so no join key holds more than one run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import cut_lineage

_PATH = "array<struct<left:string,right:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values: each is its length in UTF-8, a colon and its text, a null is a dash."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings on the way up lead to."""
    return F.aggregate(path, leaf, lambda below, at: F.sha2(F.concat(at.left, below, at.right), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on the way up, left to right on every level."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at.left, at.right)), ""), 256)


def _meet_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (tree, position, size, digest and more) with the joined digests of the siblings on either side."""
    position = F.col("position")
    if fanout == 2:
        targets = F.array(position.bitwiseXOR(F.lit(1).cast("bigint")))
    else:
        first = position - position % fanout
        targets = F.array_except(F.sequence(first, first + fanout - 1), F.array(position))
    shifted = nodes.select("tree", F.explode(targets).alias("position"), F.struct("position", "digest").alias("sibling"))
    met = (nodes.join(shifted, ["tree", "position"], "left").groupBy(nodes.columns)
           .agg(F.array_sort(F.collect_list("sibling")).alias("siblings")))
    side = lambda test: F.array_join(F.transform(F.filter("siblings", test), lambda s: s.digest), "")
    return met.select(*nodes.columns, side(lambda s: s.position < position).alias("left"),
                      side(lambda s: s.position > position).alias("right"))


def _climb(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The levels of all trees, each node with its siblings, and the trees that end on each level."""
    size = leaves.agg(F.max("size")).first()[0] or 0
    levels, ends = [], [leaves.where("size = 1")]
    nodes = leaves.where("size > 1")
    while size > 1:
        level = cut_lineage(_meet_siblings(nodes, fanout))
        parents = level.where(F.col("position") % fanout == 0).select(
            "tree", F.expr(f"position div {fanout}").alias("position"),
            F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"))
        levels.append(level)
        ends.append(parents.where("size = 1"))
        nodes, size = parents.where("size > 1"), -(-size // fanout)
    return levels, ends


def _descend(levels: list[DataFrame], ends: list[DataFrame], crowns: DataFrame, fanout: int) -> DataFrame:
    """The leaves' rows with ``path``, ``subroot`` and ``root``; ``crowns`` holds these for each tree's end."""
    columns, above = ["tree", "position", "path", "subroot", "root"], ends[-1].join(crowns, "tree")
    for level, end in zip(reversed(levels), reversed(ends[:-1])):
        columns = [*columns[:5], *(c for c in level.columns if c == "row")]
        up = above.select("tree", F.col("position").alias("parent"), F.col("path").alias("rest"), "subroot", "root")
        below = level.withColumn("parent", F.expr(f"position div {fanout}")).join(up, ["tree", "parent"])
        path = F.concat(F.array(F.struct("left", "right")), "rest")
        above = below.withColumn("path", path).select(columns).unionByName(end.join(crowns, "tree").select(columns))
    return above.select("row", "path", "subroot", "root")


def _plant(rows: DataFrame) -> DataFrame:
    """Number the rows (order: ``group``, ``key``, ``digest``) within their group without gathering a group.

    Rows are sorted over range partitions; a group's rows are counted per partition and
    shifted by its counts in the partitions before.
    """
    order = [F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("digest"), F.asc("tie")]
    tied = cut_lineage(rows).withColumn("tie", F.monotonically_increasing_id())
    placed = cut_lineage(tied.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
                         .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))
    group = Window.partitionBy("group")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("part", "group").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .select(F.col("part").alias("in_part"), F.col("group").alias("in_group"), "first",
                     F.min("first").over(group).alias("tree"), F.sum("n").over(group).alias("size"),
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    own = (F.col("part") == F.col("in_part")) & F.col("group").eqNullSafe(F.col("in_group"))
    return placed.join(parts, own).select(
        "tree", (F.col("before") + F.col("place") - F.col("first")).alias("position"), "size", "digest", "row")


def prove(rows: DataFrame, digest: str, group: str, key: str, fanout: int = 8) -> DataFrame:
    """``rows`` with the root of their group's tree, the root over all groups and each row's proof.

    ``digest`` names the column with the rows' own digests.  A group's leaves ascend by ``key``
    (nulls first, then by digest); while several nodes remain, every ``fanout`` consecutive
    ones become the SHA-256 of their joined digests.  The groups' roots, ordered by ``group``
    (null first), likewise give the root over all.  Added columns: ``subroot``, ``root`` and
    ``path``, the siblings from the leaf up (see ``fold``).  Repeated rows are leaves of their
    own, and an empty table gives no rows.
    """
    leaves = cut_lineage(_plant(rows.select(F.col(group).alias("group"), F.col(key).alias("key"),
                                            F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row"))))
    levels, ends = _climb(leaves, fanout)
    subroots = reduce(DataFrame.unionByName, (end.select("tree", "digest") for end in ends))
    top = _plant(subroots.select(F.lit(0).alias("group"), F.col("tree").alias("key"), "digest",
                                 F.struct("tree", "digest").alias("row")))
    top_levels, top_ends = _climb(cut_lineage(top), fanout)
    summit = top_ends[-1].select("tree", F.array().cast(_PATH).alias("path"), F.lit(None).alias("subroot"),
                                 F.col("digest").alias("root"))
    crowns = cut_lineage(_descend(top_levels, top_ends, summit, fanout)
                         .select("row.tree", "path", F.col("row.digest").alias("subroot"), "root"))
    return _descend(levels, ends, crowns, fanout).select("row.*", "subroot", "root", "path")
