"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the ``size`` smallest hashes of a text's distinct shingles.
Sketches of parts merge into the sketch of the whole, and two sketches give
estimates of resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import shingle_hashes, slices, utf8

SHINGLE = 5
SIZE = 128
SPACE = float(1 << 64)
#: Words that are hashed at once; longer texts are sketched in parts and merged.
PART_WORDS = 1 << 18


def merge(*sketches: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of the union of the sketched texts."""
    return np.unique(np.concatenate(sketches))[:size] if sketches else np.empty(0, np.uint64)


def sketch(text: bytes, words: int = SHINGLE, size: int = SIZE) -> np.ndarray:
    """Sketch of a UTF-8 text. The text counts as if ``words - 1`` empty words stood
    before it, so the shortest texts have whole shingles too; an empty text has none."""
    parts = text.lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    parts = [b"\0"] * (words - 1) + parts
    step = PART_WORDS - words + 1
    return merge(*[np.unique(shingle_hashes(b" ".join(parts[i:i + PART_WORDS]), words))[:size]
                   for i in range(0, len(parts) - words + 1, step)], size=size)


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * SPACE / float(a[-1])


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated shared part of all shingles of both texts. Two empty texts are alike."""
    union = merge(a, b, size=size)
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated part of the shingles of ``a`` that ``b`` has as well."""
    if not len(a):
        return 1.0
    union = distinct_shingles(merge(a, b, size=size), size)
    return min(1.0, resemblance(a, b, size) * union / distinct_shingles(a, size))


def to_text(a: np.ndarray) -> str:
    return a.astype(">u8").tobytes().hex()


def from_text(a: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(a), ">u8").astype(np.uint64)


def fingerprint_documents(docs: DataFrame, words: int = SHINGLE, size: int = SIZE, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, n_shingles`` of every row; null texts count as empty."""
    def run(batches):
        for batch in slices(batches, "utf8"):
            found = [sketch(t, words, size) for t in batch.column("utf8").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(to_text, found), pa.string()),
                 pa.array([distinct_shingles(f, size) for f in found])], ["doc_id", "fingerprint", "n_shingles"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), utf8(text).alias("utf8")).mapInArrow(
        run, f"doc_id {kind}, fingerprint string, n_shingles double")


def with_next(docs: DataFrame, run, schema: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Run ``run`` over ``doc_id, utf8, extra`` rows so that each document is followed by the next by id.

    The ids are cut into ranges. Each range also gets the first row of the
    next one as an ``extra`` row (the last range gets the first of all), so
    ranges need nothing from each other and a text is shuffled once.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), utf8(text).alias("utf8"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    starts = rows.select("doc_id").where("doc_id is not null").repartitionByRange(ranges, "doc_id") \
        .groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("start")).collect()
    starts = np.array(sorted(r["start"] for r in starts) or [0], np.int64)

    @F.pandas_udf("array<int>")
    def ranges_of(ids):
        import pandas as pd
        numbers = ids.fillna(int(starts[0])).to_numpy(np.int64)
        at = np.searchsorted(starts, numbers, side="right") - 1
        return pd.Series([[a, (a - 1) % len(starts)] if n == starts[a] else [a] for a, n in zip(at.tolist(), numbers)])

    dealt = rows.withColumn("_ranges", ranges_of("doc_id")).select(
        "doc_id", "utf8", F.posexplode("_ranges").alias("extra", "_range"))
    return dealt.repartition("_range").sortWithinPartitions("_range", "extra", F.col("doc_id").asc_nulls_first(), "utf8") \
        .mapInArrow(run, schema)


def compare_with_edits(docs: DataFrame, words: int = SHINGLE, size: int = SIZE, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """How far fingerprints follow an edit: each text's later half is replaced by the start of the next text.

    Per row: ``n_chars``, the ``edited`` text's digest, both fingerprints, and
    the resemblance to the edited and to the next text. A lone document is
    its own next one; of rows with one id, the next is the next by text.
    """
    import hashlib

    def compare(this, following):
        (key, mine, a), (_, other, b) = this, following
        half = len(mine) // 2
        edited = (mine[:len(mine) - half] + other[:half]).encode()
        c = sketch(edited, words, size)
        return (key, len(mine), hashlib.sha256(edited).hexdigest(), to_text(a), to_text(c),
                resemblance(a, c, size), resemblance(a, b, size))

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches):
        held, at = None, None
        for batch in slices(batches, "utf8"):
            out = []
            for key, data, extra, place in zip(*(c.to_pylist() for c in batch.columns)):
                if extra and (held is None or at != place):
                    continue
                row = key, data.decode("utf-8", "replace"), sketch(data, words, size)
                if held is not None and at == place:
                    out.append(compare(held, row))
                held, at = (None, None) if extra else (row, place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, KINDS)], names)

    return with_next(docs, run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                "edited_fingerprint string, near_edited double, near_next double", doc_id, text)


KINDS = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
