"""Helpers that the text operators share: words, shingles and written tables.

Texts travel to Python as UTF-8 bytes. ``bytes.lower`` and ``bytes.split``
touch ASCII only, so a word is a maximal run of bytes other than space and
the control characters 9 to 13, and only A-Z are lowered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import job_dir

#: Rows are handed on in slices of at most this many bytes of text (or one row).
SLICE_BYTES = 8 << 20


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as an empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"").cast("binary"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the files, so a lost executor repeats no work
    before this point and one result can feed several steps.
    """
    spark = df.sparkSession
    path = job_dir(spark, f"llm_{name}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds at most ``most`` bytes,
    or one row, so that what is built from a batch stays small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes.astype(np.int64)), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def map_texts(docs: DataFrame, columns: dict[str, Column], work: Callable, schema: str,
              text: str = "text") -> DataFrame:
    """Run ``work(batch) -> dict of columns`` over slices of ``columns`` and the text.

    ``columns`` are renamed copies, so other columns of ``docs`` never clash.
    The text arrives as the binary column ``utf8``.
    """
    def run(batches):
        for batch in slices(batches, "utf8"):
            yield work(batch)

    return docs.select(*(c.alias(k) for k, c in columns.items()), utf8(text).alias("utf8")).mapInArrow(run, schema)


def shingle_hashes(text: bytes, words: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``words`` words joined by single spaces, repeats
    included. A shorter text has one shingle, all its words; an empty one none."""
    parts = text.split()
    if not parts:
        return np.empty(0, np.uint64)
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    found = [digest(joined[a:b - 1], seed) for a, b in zip(starts, ends[min(words, len(parts)) - 1:])]
    return np.array(found, np.uint64)
