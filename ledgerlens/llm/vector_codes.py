"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is in whole numbers, so codes do not depend on how rows are
spread. Each round assigns every part and then moves each entry to the mean of
its parts. Most parts keep their entry, and bounds show it without measuring:
a part remembers its few closest entries in order, an upper bound on the
distance to the first, lower bounds on the distances of all behind each place
in that order, and so one outer bound for the entries it does not remember.
Entries that moved loosen the bounds. Where the bounds leave a doubt, the
entries in question are measured exactly. How many entries a part remembers
shrinks to what the rounds turn out to need.

The bounds travel with the vectors in a table written once per round; a round's
table is removed as soon as the next one is there.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import written
from ledgerlens.session import job_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are multiplied by this and rounded down; beyond ±``LARGEST`` they count as that, which
#: keeps squared distances within 64 bits.
SCALE = 4096
LARGEST = 1 << 26
#: Vectors handled at a time in a task.
ROWS = 4096


@dataclass
class Bounds:
    """What is known of some vectors' parts. ``near`` ranks the closest entries, the assigned one first.
    ``lower[.., j]`` holds for every entry that ranks behind place j, remembered or not."""

    near: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    def keep(self, most: int) -> Bounds:
        return Bounds(self.near[..., :most], self.upper, self.lower[..., :most])


def down(x: np.ndarray) -> np.ndarray:
    """Single precision, rounded towards minus infinity."""
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def up(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between vectors in the last dimension."""
    return ((parts - entries) ** 2).sum(axis=-1)


def measure(parts: np.ndarray, book: np.ndarray, most: int) -> Bounds:
    """Bounds of parts of one position from their distances to all entries."""
    far = np.stack([squares(parts, entry) for entry in book], axis=1)
    order = np.argsort(far, axis=1, kind="stable")
    roots = np.sqrt(np.take_along_axis(far, order, 1))
    behind = np.hstack([roots[:, 1:], np.full((len(parts), 1), np.inf)])
    return Bounds(order[:, :most].astype(np.uint8), up(roots[:, 0]), down(behind[:, :most]))


def reassign(parts: np.ndarray, book: np.ndarray, old: Bounds, moved: np.ndarray) -> tuple[Bounds, np.ndarray]:
    """Nearest entries of parts of one position after the entries moved by at most ``moved``.

    Also returns how many remembered entries each part had to look at, one more than there
    are where all entries were measured.
    """
    near, most = old.near.copy(), old.near.shape[1]
    upper = up(old.upper + moved[near[:, 0]])
    steps = np.hstack([moved[near[:, 1:]], np.full((len(near), 1), moved.max())])
    lower = np.minimum.accumulate(down(old.lower - steps)[:, ::-1], axis=1)[:, ::-1]
    looked = np.zeros(len(near), np.int64)
    doubt = np.flatnonzero(upper >= lower[:, 0])
    if len(doubt):
        upper[doubt] = up(np.sqrt(squares(parts[doubt], book[near[doubt, 0]])))
        clear = upper[doubt, None] < lower[doubt]
        looked[doubt] = np.where(clear.any(axis=1), clear.argmax(axis=1), most) + 1
    for depth in range(2, most + 1):
        at = np.flatnonzero(looked == depth)
        if len(at):
            far = squares(parts[at, None], book[near[at, :depth]])
            order = np.lexsort((near[at, :depth], far), axis=1)
            roots = np.sqrt(np.take_along_axis(far, order, 1))
            near[at, :depth] = np.take_along_axis(near[at, :depth], order, 1)
            upper[at] = up(roots[:, 0])
            lower[at, :depth - 1] = np.minimum(down(roots[:, 1:]), lower[at, depth - 1:depth])
    at = np.flatnonzero(looked > most)
    if len(at):
        fresh = measure(parts[at], book, most)
        near[at], upper[at], lower[at] = fresh.near, fresh.upper, fresh.lower
    return Bounds(near, upper, lower), looked


@dataclass
class Codebook:
    """``entries`` by part, entry and component; ``moved`` bounds how far each went in the last round.
    Parts remember ``most`` entries."""

    entries: np.ndarray
    moved: np.ndarray
    most: int

    def next(self, sums: np.ndarray, looks: np.ndarray) -> Codebook:
        """Each entry at the mean of its parts, rounded down. ``sums`` holds a count and the sums of the
        components per entry; an entry without parts stays. ``looks`` counts parts by how far they had to look."""
        sums = sums.reshape(*self.entries.shape[:2], -1)
        count = sums[..., :1]
        new = np.where(count > 0, sums[..., 1:] // np.maximum(count, 1), self.entries)
        moved = np.sqrt(squares(new, self.entries).astype(float)) * (1 + 1e-12)
        # As many as leave one part in a hundred to be measured against all entries, of those that were in doubt.
        enough = int(np.searchsorted(np.cumsum(looks), 0.99 * looks.sum()))
        most = min(self.most, max(enough, self.entries.shape[1] // 8, 1)) if looks.any() else self.most
        return Codebook(new, moved, most)

    def sha256(self) -> str:
        """Digest of all components by part, entry and place, as decimal numbers."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def assignments(batches, books: dict[int, Codebook]):
    """Rows of one vector length at a time, with their length, parts, new bounds by part, and how far each part looked."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            rows = batch.slice(start, ROWS)
            lengths = rows.column("vector").value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths[lengths >= 0]).tolist():
                some, book = rows.filter(pa.array(lengths == length)), books[length]
                n = some.num_rows
                parts = some.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, PARTS, -1)
                if "near" not in rows.schema.names:
                    yield some, length, parts, [measure(parts[:, p], book.entries[p], book.most) for p in range(PARTS)], []
                    continue
                near, upper, lower = (np.frombuffer(b"".join(some.column(c).to_pylist()), kind).reshape(n, PARTS, -1)
                                      for c, kind in (("near", np.uint8), ("upper", np.float32), ("lower", np.float32)))
                found = [reassign(parts[:, p], book.entries[p], Bounds(near[:, p], upper[:, p, 0], lower[:, p]).keep(book.most),
                                  book.moved[p]) for p in range(PARTS)]
                yield some, length, parts, [f[0] for f in found], [f[1] for f in found]


#: What a round writes besides the row and its vector: its bounds, and what the next codebook is made from.
WRITTEN = {"near": pa.binary(), "upper": pa.binary(), "lower": pa.binary(), "length": pa.int32(),
           "sums": pa.list_(pa.int64()), "looks": pa.list_(pa.int64())}


def record(n: int, row: pa.Array, vector: pa.Array, **found: pa.Array) -> pa.RecordBatch:
    rest = [found.get(c, pa.nulls(n, kind)) for c, kind in WRITTEN.items()]
    return pa.RecordBatch.from_arrays([row, vector, *rest], ["row", "vector", *WRITTEN])


def bounds_of(books: dict[int, Codebook]):
    """The work of a round: every row with its new bounds, then one row per vector length with the
    sums over the task's parts."""
    def run(batches):
        sums = {n: np.zeros((PARTS, b.entries.shape[1], n // PARTS + 1), np.int64) for n, b in books.items()}
        looks, kinds = {n: np.zeros(ENTRIES + 2, np.int64) for n in books}, None
        for rows, length, parts, bounds, looked in assignments(batches, books):
            kinds = rows.column("row").type, rows.column("vector").type
            for p, b in enumerate(bounds):
                chosen = (b.near[:, :1] == np.arange(sums[length].shape[1])).astype(float)
                sums[length][p] += (chosen.T @ np.hstack([np.ones((len(parts), 1)), parts[:, p]])).astype(np.int64)
            for x in looked:
                looks[length] += np.bincount(x[x > 1], minlength=ENTRIES + 2)
            packed = {c: pa.array([v.tobytes() for v in np.stack([getattr(b, c) for b in bounds], axis=1)], pa.binary())
                      for c in ("near", "upper", "lower")}
            yield record(len(parts), rows.column("row"), rows.column("vector"), **packed)
        for n in books if kinds else ():
            yield record(1, *(pa.nulls(1, kind) for kind in kinds), length=pa.array([n], pa.int32()), **{
                name: pa.array([x[n].ravel().tolist()], WRITTEN[name]) for name, x in (("sums", sums), ("looks", looks))})
    return run


def codes_of(books: dict[int, Codebook]):
    """The last assignment: ``row, code, error, codebooks_sha256``."""
    digests = {n: b.sha256() for n, b in books.items()}

    def run(batches):
        for rows, length, parts, bounds, _ in assignments(batches, books):
            chosen = np.stack([b.near[:, 0] for b in bounds], axis=1)
            error = sum(squares(parts[:, p], books[length].entries[p][chosen[:, p]]) for p in range(PARTS))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.array([c.tobytes().hex() for c in chosen]), pa.array(error, pa.int64()),
                 pa.array([digests[length]] * len(parts), pa.string())], ["row", "code", "error", "codebooks_sha256"])
    return run


def first_codebook(rows: DataFrame, length: int) -> Codebook:
    """The parts of the vectors with the smallest ids. Of rows with the same id the smallest vector counts."""
    same = rows.where(F.size("vector") == length).select(F.col("row.key").alias("key"), "vector")
    ids = same.select(F.col("key").alias("_key")).distinct().orderBy(F.col("_key").asc_nulls_last()).limit(ENTRIES)
    found = same.join(F.broadcast(ids), F.col("key").eqNullSafe(F.col("_key"))).groupBy("key").agg(F.min("vector").alias("vector")) \
        .orderBy(F.col("key").asc_nulls_last()).collect()
    entries = np.array([r.vector for r in found], np.int64).reshape(len(found), PARTS, -1).swapaxes(0, 1)
    return Codebook(entries, np.zeros(entries.shape[:2]), max(1, ENTRIES // 4))


def remove(spark, path: str) -> None:
    """Delete a folder that this run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def encode_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", carry: tuple[str, ...] = (),
                   rounds: int = ROUNDS) -> DataFrame:
    """``row`` (a struct of ``key`` and the columns in ``carry``), ``code`` (two hex digits per part),
    ``error`` (the squared distance to what the code stands for) and ``codebooks_sha256``.

    Vectors that are null, hold a null, NaN or infinite component, or can't be cut into equal
    parts are left out. Each length of vectors has codebooks of its own. Codebooks start from the
    vectors with the smallest keys, fewer than ``ENTRIES`` if there are not as many.
    """
    spark = table.sparkSession
    whole = F.transform(F.col(vector), lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))) & (F.size(vector) % PARTS == 0)
    rows = table.where(F.col(vector).isNotNull() & usable).select(
        F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]).alias("row"), whole.alias("vector"))
    books = {n: first_codebook(rows, n) for n in sorted(r[0] for r in rows.select(F.size("vector")).distinct().collect())}
    row = f"row {rows.schema['row'].dataType.simpleString()}"
    schema = f"{row}, vector array<int>, near binary, upper binary, lower binary, length int, sums array<long>, looks array<long>"
    path = None
    for _ in range(rounds if books else 0):
        before, path = path, job_dir(spark, "llm_vector_codes")
        rows.mapInArrow(bounds_of(books), schema).write.option("compression", "zstd").parquet(path)
        if before:
            remove(spark, before)
        state = spark.read.schema(schema).parquet(path)
        books = {n: b.next(total(state, n, "sums"), total(state, n, "looks")) for n, b in books.items()}
        rows = state.where("vector is not null").select("row", "vector", "near", "upper", "lower")
    coded = written(rows.mapInArrow(codes_of(books), f"{row}, code string, error long, codebooks_sha256 string"), "codes")
    if path:
        remove(spark, path)
    return coded.select(F.col("row.key").alias(key), *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry)],
                        "code", "error", "codebooks_sha256")


def total(state: DataFrame, length: int, column: str) -> np.ndarray:
    """Sums of the tasks' lists, place by place. Their size is that of a codebook."""
    found = state.where(F.col("length") == length).select(F.posexplode(column)).groupBy("pos").agg(F.sum("col")).orderBy("pos")
    return np.array([r[1] for r in found.collect()], np.int64)
