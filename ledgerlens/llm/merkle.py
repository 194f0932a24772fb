"""A Merkle tree over a table: one digest vouches for all rows, and each row can prove its place.

Every row is a leaf. The leaves of a group, in order of their key, form a tree;
the roots of the groups form one more tree on top. A node stands in the row of
its first leaf, so at each level the siblings of a node lie at fixed distances
of rows: ``lag`` and ``lead`` fetch them, masked by the node's slot among its
siblings and by the number of those there are. The row of the first child
hashes the parent.

A window never spans a whole group. It holds a block of ``LEVELS`` levels; the
nodes on top of all blocks are the rows of the next round. On the way back
down each block learns its path to the root, so rows of a large group are
spread like those of a small one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import written

#: Children of a node, and levels that one window covers.
FANOUT = 2
LEVELS = 6
#: What stands before and after a node among its siblings, from the leaf to the root.
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined."""
    return F.sha2(F.concat(*parts), 256)


def leaf(columns: Sequence[str], changed: dict[str, Column] | None = None) -> Column:
    """Digest of a row's columns. Each value stands behind its length in bytes, so
    no two rows read alike; null is ``-``. ``changed`` gives other values for some columns."""
    def field(name: str) -> Column:
        value = (changed or {}).get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(field, columns))


def fold(node: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, node, lambda below, side: digest(side["before"], below, side["after"]))


def siblings(path: Column) -> Column:
    """The digests along a path, level by level and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda side: F.concat(side["before"], side["after"])), "")


def in_trees(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Adds where each row stands: ``tree`` (numbers that order the groups, null first),
    ``place`` in the tree from 0, and its ``size``.

    Rows are written in ranges of the whole order. Only the counts of each
    group in each range are then needed to number all rows.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    rows = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumns({"_at": F.monotonically_increasing_id(), "_range": F.spark_partition_id()}), name)
    every = Window.partitionBy("_name")
    counts = rows.groupBy(F.col(group).alias("_name"), F.col("_range").alias("_part")) \
        .agg(F.count("*").alias("_n"), F.min("_at").alias("_first")) \
        .select("_name", "_part", F.min("_first").over(every).alias("tree"), F.sum("_n").over(every).alias("size"),
                (F.sum("_n").over(every.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return rows.join(counts, F.col(group).eqNullSafe(F.col("_name")) & (F.col("_range") == F.col("_part"))) \
        .withColumn("place", F.col("_at") + F.col("_shift")).drop("_name", "_part", "_range", "_at", "_shift")


def climb(rows: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Build ``levels`` levels above ``node`` in blocks of neighbouring places.

    Adds ``block`` and ``path``, the siblings within the block, to every row.
    ``top`` is the node above the block, in its first row and null elsewhere.
    """
    rows = rows.withColumn("block", F.floor(F.col("place") / fanout ** levels)).withColumn("_node0", F.col("node"))
    block = Window.partitionBy("tree", "block").orderBy("place")
    for level in range(levels):
        step, node = fanout ** level, f"_node{level}"
        at, nodes = F.floor(F.col("place") / step), F.ceil(F.col("size") / step)
        slot, stands = at % fanout, F.col("place") % step == 0
        run = F.least(F.lit(fanout), nodes - at + slot)
        before = [F.when(slot >= k, F.lag(node, k * step).over(block)) for k in range(fanout - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead(node, k * step).over(block)) for k in range(1, fanout)]
        joined = [F.concat(*[F.coalesce(x, F.lit("")) for x in side]) for side in (before, after)]
        side = F.struct(joined[0].alias("before"), joined[1].alias("after"))
        # A root has no siblings and no parent; it is handed up as it is.
        rows = rows.withColumn(f"_side{level}", F.when(stands & (nodes > 1), side))
        parent = F.coalesce(digest(F.col(node), F.col(f"_side{level}.after")), F.col(node))
        rows = rows.withColumn(f"_node{level + 1}", F.when(F.col("place") % (step * fanout) == 0, parent))
    rows = rows.withColumn("path", F.array().cast(PATH))
    for level in reversed(range(levels)):
        step, side = fanout ** level, F.col(f"_side{level}")
        slot = F.floor(F.col("place") / step) % fanout
        above = reduce(lambda other, k: F.when(slot == k, F.lag("path", k * step).over(block)).otherwise(other),
                       range(1, fanout), F.col("path"))
        rows = rows.withColumn("_above", above).withColumn("path", F.when(
            F.col("place") % step == 0, F.concat(F.when(side.isNull(), F.array().cast(PATH)).otherwise(F.array(side)), "_above")))
    return rows.withColumn("top", F.col(f"_node{levels}")).drop(
        "_above", *[f"_node{i}" for i in range(levels + 1)], *[f"_side{i}" for i in range(levels)])


def raise_trees(rows: DataFrame, fanout: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees over rows ``tree, place, size, node``: the rows of each round, and the roots
    ``tree, node``, one per tree."""
    rounds = []
    while True:
        rows = written(climb(rows, fanout, levels), "merkle_nodes")
        rounds.append(rows)
        tops = rows.where(F.col("top").isNotNull())
        if (tops.agg(F.max("size")).first()[0] or 0) <= fanout ** levels:
            return rounds, tops.select("tree", F.col("top").alias("node"))
        rows = tops.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / fanout ** levels).alias("size"),
                           F.col("top").alias("node"))


def hand_down(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The rows of the first round with their whole ``path`` and the other columns of ``roots``.

    ``roots`` has one row per ``tree``, with the ``path`` that goes on from there."""
    carried = [c for c in roots.columns if c not in ("tree", "path")]
    above = roots.withColumn("block", F.lit(0))
    for rows in reversed(rounds):
        above = above.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), F.col("path").alias("_rest"), *carried)
        rows = rows.join(above, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_block"))) \
            .withColumn("path", F.concat("path", "_rest")).drop("_tree", "_block", "_rest")
        above = rows.select("tree", F.col("place").alias("block"), "path", *carried)
    return rows


def build_manifest(table: DataFrame, columns: Sequence[str], group: str, key: str, carry: dict[str, Column] | None = None,
                   fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """One row per row of ``table``: ``key``, ``leaf``, ``subroot`` (the root of its group), ``root``
    (of the whole table), ``path`` from the leaf to that root, and the columns in ``carry``.

    Groups stand in order of their names. Rows without a group form one of their own, the first. Rows
    with equal keys stand in order of their leaves, those without a key first. An empty table has an
    empty manifest.
    """
    carry = {"key": F.col(key)} | (carry or {})
    leaves = table.select(F.col(group).alias("_group"), F.col(key).alias("_key"), leaf(columns).alias("node"),
                          F.struct(*[c.alias(n) for n, c in carry.items()]).alias("_carry"))
    rounds, subroots = raise_trees(in_trees(leaves, "_group", ["_key", "node"], "merkle_leaves"), fanout, levels)
    groups = subroots.select(F.lit(0).alias("_all"), F.col("tree").alias("_group"), "node")
    group_rounds, roots = raise_trees(in_trees(groups, "_all", ["_group"], "merkle_groups"), fanout, levels)
    roots = roots.select("tree", F.col("node").alias("root"), F.array().cast(PATH).alias("path"))
    subroots = hand_down(group_rounds, roots).select(F.col("_group").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    return hand_down(rounds, subroots).select("_carry.*", F.col("node").alias("leaf"), "subroot", "root", "path")
