"""SimHash fingerprints and groups of documents whose fingerprints nearly agree.

Two fingerprints that differ in at most ``radius`` bits agree fully on at least
two of ``radius + 2`` blocks of bits. So fingerprints are sharded by every pair
of blocks, and each shard gets a BK-tree: a child hangs below its parent by
their Hamming distance, and a search follows only the edges within the radius.
A shard returns one link from each member to the first fingerprint it is
connected to there, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.llm.components import connected_components, join_labels, with_group_value
from ledgerlens.llm.texts import map_texts, shingle_hashes, slices, written

SHINGLE = 3
RADIUS = 3
#: A larger shard is dealt out in parts of about this size, and every two parts meet in one tree.
SHARD = 8192
#: Points that the searches of one block may meet at a level of their trees.
SEARCHED = 1 << 20


def simhash(text: bytes, words: int = SHINGLE) -> int:
    """64 bits, each set if more than half of the shingle hashes have it set."""
    hashes = shingle_hashes(text.lower(), words)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


class BkTrees:
    """One BK-tree for each shard: a child hangs below its parent by their Hamming distance.

    ``points`` are unsigned fingerprints, distinct within a shard, and ``starts`` the place of each shard's
    first one, its root. All trees grow level by level at once. An edge is the number ``parent * 65 +
    distance``, and edges are kept in order, so those within a radius lie next to each other.
    """

    def __init__(self, points: np.ndarray, starts: np.ndarray):
        self.points, self.sizes = points, np.diff(np.append(starts, len(points)))
        self.root = np.repeat(starts, self.sizes)
        edges, children = [], []
        members, below = np.arange(len(points)), self.root
        while len(members):
            first = np.diff(below, prepend=-1) != 0
            heads = members[first]
            edges.append(below[first])
            children.append(heads)
            parent = np.repeat(heads, np.diff(np.append(np.flatnonzero(first), len(members))))[~first]
            members = members[~first]
            below = parent * 65 + np.bitwise_count(points[members] ^ points[parent])
            order = np.argsort(below, kind="stable")
            members, below = members[order], below[order]
        # The first level holds the roots, which hang below nothing.
        edge, child = (np.concatenate([np.empty(0, np.int64), *level[1:]]) for level in (edges, children))
        order = np.argsort(edge)
        self.edge, self.child = edge[order], child[order]

    def near(self, wanted: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Searches each wanted point in its shard's tree: pairs of places at most ``radius`` bits apart, level by level."""
        node = self.root[wanted]
        while len(wanted):
            far = np.bitwise_count(self.points[wanted] ^ self.points[node]).astype(np.int64)
            close = far <= radius
            yield wanted[close], node[close]
            first = np.searchsorted(self.edge, node * 65 + np.maximum(far - radius, 0))
            count = np.searchsorted(self.edge, node * 65 + np.minimum(far + radius, 64), "right") - first
            wanted = np.repeat(wanted, count)
            node = self.child[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(wanted))]


def shard_links(points: np.ndarray, starts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A link from each fingerprint to the first one of its shard that it is connected to there, as places."""
    trees, label = BkTrees(points.view(np.uint64), starts), np.arange(len(points))
    # Searches go in blocks, so that what they meet at one level stays small.
    block = np.cumsum(np.repeat(trees.sizes, trees.sizes)) // SEARCHED
    for wanted in np.split(np.arange(len(points)), np.flatnonzero(np.diff(block)) + 1):
        for a, b in trees.near(wanted, radius):
            label = join_labels(label, a, b)
    linked = np.flatnonzero(label != np.arange(len(points)))
    return linked, label[linked]


def block_keys(fingerprint: Column, radius: int) -> Column:
    """One shard key for each pair of blocks: the pair's number and the bits of both."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*[F.struct(F.lit(k).alias("pair"), blocks[i].alias("one"), blocks[j].alias("two"))
                     for k, (i, j) in enumerate(combinations(range(radius + 2), 2))])


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS, shard: int = SHARD) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    keyed = fingerprints.select("fingerprint").distinct() \
        .select("fingerprint", F.explode(block_keys(F.col("fingerprint"), radius)).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > shard) \
        .select("key", F.ceil(F.col("count") / shard).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    mine, other = F.pmod(F.xxhash64("fingerprint"), parts).cast("int"), F.col("other")
    dealt = keyed.join(large, "key", "left").withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))) \
        .select(F.xxhash64("key", F.least(mine, other), F.greatest(mine, other)).alias("shard"), "fingerprint")

    def run(batches):
        left = np.empty((0, 2), np.int64)
        for rows in with_end(batches):
            here = left if rows is None else np.concatenate([left, rows])
            starts = np.flatnonzero(np.diff(here[:, 0], prepend=here[:1, 0] - 1)) if len(here) else np.empty(0, int)
            if rows is not None:  # the last shard may go on in the next batch
                left = here[starts[-1]:] if len(starts) else here
                here, starts = here[:len(here) - len(left)], starts[:-1]
            if len(here):
                points = np.ascontiguousarray(here[:, 1])
                yield pa.RecordBatch.from_arrays([pa.array(points[side]) for side in shard_links(points, starts, radius)],
                                                 ["a", "b"])

    return dealt.repartition("shard").sortWithinPartitions("shard", "fingerprint").mapInArrow(run, "a long, b long")


def with_end(batches):
    """Each batch as an array of (shard, fingerprint) rows, then None."""
    for batch in batches:
        if batch.num_rows:
            yield np.column_stack([c.to_numpy() for c in batch.columns])
    yield None


def near_duplicates(docs: DataFrame, words: int = SHINGLE, radius: int = RADIUS, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id, group`` of every row.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``radius`` bits apart. Null and empty texts have fingerprint zero and are
    linked like any other. Repeated rows stay; null ids never label a group
    unless it has no other. ``group`` is the smallest fingerprint of the group.
    """
    def work(batch):
        prints = pa.array([simhash(t, words) for t in batch.column("utf8").to_pylist()], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    prints = written(map_texts(docs, {"doc_id": F.col(doc_id)}, work, f"doc_id {kind}, fingerprint long", text), "simhash")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(prints, radius), "simhash_groups")
    labelled = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    labels = with_group_value(labelled, "component", F.min, "first", "fingerprint", "component_id")
    # Written, so that the join below meets two plain tables and can split a fingerprint that very many rows share.
    labels = written(labels.select("fingerprint", "component_id", F.col("component").alias("group")), "simhash_labels")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id", "group")


def keep_first(docs: DataFrame, words: int = SHINGLE, radius: int = RADIUS, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, with all its columns."""
    found = near_duplicates(docs, words, radius, doc_id, text)
    kept = written(found.groupBy("component_id", "group").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", "fingerprint")).alias("first"))
        .select(F.col("first.doc_id").alias("_id"), F.col("first.fingerprint").alias("_print")), "simhash_kept")
    names = docs.columns

    def run(batches):
        for batch in slices(batches, text):
            texts = pc.fill_null(batch.column(text).cast(pa.binary()), b"").to_pylist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([simhash(t, words) for t in texts], pa.int64())],
                                             [*names, "_fingerprint"])

    rows = docs.mapInArrow(run, StructType([*docs.schema, StructField("_fingerprint", LongType())]))
    same = rows[doc_id].eqNullSafe(kept["_id"]) & (rows["_fingerprint"] == kept["_print"])
    # Rows repeated with one id and one text are one document.
    return rows.join(kept, same).dropDuplicates([doc_id, "_fingerprint"]).select(*names)
