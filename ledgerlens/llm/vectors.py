"""Exact similarity join of embedding vectors by cosine.

On unit vectors a cosine of at least ``c`` is a distance of at most
``r = sqrt(2 - 2c)``. Each vector belongs to the cell of its nearest pivot. By
the triangle inequality, its partners can only live in cells whose pivot is at
most ``2r`` farther away than its own, so it visits those and no others, and
every cell joins on its own. A crowded cell is dealt out as a grid of equal
blocks. Equal vectors are joined once, with their number. Vectors of different
lengths have no cosine, so each length has pivots and cells of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components, join_labels
from ledgerlens.llm.texts import written

COSINE = 0.9
PIVOTS = 16
#: Vectors on either side of a block when the table holds no more than these.
BLOCK = 4096
#: Bytes of vectors on either side of a block, at most.
BLOCK_BYTES = 64 << 20
#: Pairs that a block compares at once.
COMPARED = 1 << 22


def usable(vector: str) -> str:
    """Whether a vector has finite components only, not all zero."""
    return (f"coalesce(forall({vector}, x -> x is not null and not isnan(x) and "
            f"abs(x) < double('inf')) and exists({vector}, x -> x <> 0), false)")


def unit(batch: pa.RecordBatch, column: str) -> np.ndarray:
    rows = np.stack(batch.column(column).to_numpy(zero_copy_only=False)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def block_side(rows: int, vector_bytes: int) -> int:
    """How many vectors stand on either side of a block in a table of ``rows``.

    A vector is copied once for each block of its stripe. The side grows with the square root of the
    rows, and so do the copies, until a side holds ``BLOCK_BYTES``.
    """
    return max(1, min(max(BLOCK, math.isqrt(rows * BLOCK)), BLOCK_BYTES // vector_bytes))


def close_pairs(home: np.ndarray, visitors: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of home vectors and visitors that are close, in parts."""
    step = max(1, COMPARED // len(visitors))
    for start in range(0, len(home), step):
        i, j = np.nonzero(home[start:start + step] @ visitors.T >= cosine)
        yield i + start, j


def link_vectors(vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id",
                 embedding: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    ``n_links`` counts other rows with a cosine of at least ``cosine``, copies
    included. ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the row that carries it. Vectors that are null or zero or have
    null or non-finite components link with nothing, nor do rows without an id, and no
    vector links with one of another length.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    good = F.expr(usable("vector")) & F.col("vec_id").isNotNull()
    classes = written(rows.where(good).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                      "vector_classes")
    placed = written(place(classes, choose_pivots(classes), cosine), "vectors_placed")
    found = written(join_cells(placed, cosine), "vector_links")

    groups = connected_components(found.selectExpr("id a", "low b"), "vector_groups") \
        .withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    labelled = written(classes.join(links, "id", "left").join(groups, "id", "left").select(
        F.col("vector").alias("_vector"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector_labels")
    return rows.join(labelled, good & (F.col("vector") == F.col("_vector")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def choose_pivots(classes: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Per length of vectors the number of its first cell, and up to ``PIVOTS`` vectors at random."""
    hashed = classes.select("vector", F.size("vector").alias("size"), F.xxhash64("id").alias("hash"))
    chosen = hashed.groupBy("size", F.pmod("hash", F.lit(PIVOTS))).agg(F.min("hash").alias("hash")).select("size", "hash")
    by_size: dict[int, list] = {}
    for row in hashed.join(F.broadcast(chosen), ["size", "hash"]).orderBy("size", "hash").collect():
        by_size.setdefault(row["size"], []).append(row["vector"])
    firsts = accumulate(map(len, by_size.values()), initial=0)
    return {size: (first, np.array(found)) for first, (size, found) in zip(firsts, by_size.items())}


def place(classes: DataFrame, pivots: dict[int, tuple[int, np.ndarray]], cosine: float) -> DataFrame:
    """Unit vectors with their own cell and the cells they have to visit."""
    reach = 2 * math.sqrt(2 - 2 * cosine) + 1e-9

    def run(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector"))
            for size in pc.unique(sizes).to_pylist():
                yield placed(batch.filter(pc.equal(sizes, size)), *pivots[size])

    def placed(batch: pa.RecordBatch, first: int, points: np.ndarray) -> pa.RecordBatch:
        points = points / np.abs(points).max(axis=1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        here = unit(batch, "vector")
        far = np.sqrt(np.maximum(0, 2 - 2 * here @ points.T))
        home = far.argmin(axis=1)
        # Two cells meet in the lower one.
        visits = (far <= far.min(axis=1, keepdims=True) + reach) & (np.arange(len(points)) <= home[:, None])
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("copies"), pa.array([v.tobytes() for v in here], pa.binary()),
             pa.array((first + home).astype(np.int32)),
             pa.array([(first + np.flatnonzero(v)).tolist() for v in visits], pa.list_(pa.int32()))],
            ["id", "copies", "unit", "home", "visits"])

    kind = classes.schema["id"].dataType.simpleString()
    return classes.mapInArrow(run, f"id {kind}, copies long, unit binary, home int, visits array<int>")


def join_cells(placed: DataFrame, cosine: float) -> DataFrame:
    """Per block and vector: ``n`` links found there, and ``low``, the smallest id it is connected to."""
    counts = placed.select("home", F.octet_length("unit").alias("bytes"), F.explode("visits").alias("cell")).groupBy("cell") \
        .agg(F.count("*").alias("visitors"), F.sum((F.col("home") == F.col("cell")).cast("int")).alias("members"),
             F.max("bytes").alias("bytes")).collect()
    total = sum(r["members"] for r in counts)
    sides = [block_side(total, r["bytes"]) for r in counts]
    stripes = [(r["cell"], (-(-r["members"] // side) or 1, -(-r["visitors"] // side))) for r, side in zip(counts, sides)]
    of = F.broadcast(placed.sparkSession.createDataFrame(stripes, "cell int, of struct<members:int,visitors:int>"))

    def stripe(count):
        return F.pmod(F.xxhash64("id"), count).cast("int")

    def every(count):
        return F.explode(F.sequence(F.lit(0), count - 1))

    members = placed.withColumn("cell", F.col("home")).join(of, "cell").select(
        "cell", stripe(F.col("of.members")).alias("a"), every(F.col("of.visitors")).alias("b"),
        F.lit(True).alias("member"), F.lit(True).alias("own"), "id", "copies", "unit")
    visitors = placed.withColumn("cell", F.explode("visits")).join(of, "cell").select(
        "cell", every(F.col("of.members")).alias("a"), stripe(F.col("of.visitors")).alias("b"),
        F.lit(False).alias("member"), (F.col("home") == F.col("cell")).alias("own"), "id", "copies", "unit")

    def join(table: pa.Table) -> pa.Table:
        member = table.column("member").to_numpy()
        home, visit = table.filter(pa.array(member)), table.filter(pa.array(~member))
        x, y = (np.frombuffer(b"".join(t.column("unit").to_pylist())).reshape(t.num_rows, -1) for t in (home, visit))
        if not len(x) or not len(y):
            return empty
        ids, other = (t.column("id").to_numpy() for t in (home, visit))
        copies, other_copies = (t.column("copies").to_numpy() for t in (home, visit))
        everyone, places = np.unique(np.concatenate([ids, other]), return_inverse=True)
        place, other_place = np.split(places, [len(ids)])
        # Two vectors of one cell meet twice, once from either side; others meet once and count for both.
        foreign = ~visit.column("own").to_numpy()
        n, label, linked = np.zeros(len(everyone)), np.arange(len(everyone)), np.zeros(len(everyone), bool)
        for i, j in close_pairs(x, y, cosine):
            apart = ids[i] != other[j]
            i, j = i[apart], j[apart]
            n += np.bincount(place[i], other_copies[j], len(everyone))
            n += np.bincount(other_place[j], copies[i] * foreign[j], len(everyone))
            label = join_labels(label, place[i], other_place[j])
            linked[place[i]] = linked[other_place[j]] = True
        return pa.table({"id": everyone[linked], "n": n[linked].astype(np.int64), "low": everyone[label[linked]]})

    empty = pa.table({k: pa.array([], pa.int64()) for k in ("id", "n", "low")})
    return members.unionByName(visitors).groupBy("cell", "a", "b").applyInArrow(join, "id long, n long, low long")
