"""What the text classifiers share: a labelled sample, and scoring of whole tables.

A classifier is fitted on at most a stated number of labelled rows. Scoring
covers every row, a slice of texts at a time, with the fitted weights sent to
the executors once; their size is fixed by the number of hash buckets.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import map_texts, slices, utf8


def fit_on_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, fit: Callable, train: Column | None = None,
                  doc_id: str = "doc_id", text: str = "text"):
    """``fit(texts, labels)`` on about ``most`` labelled rows at random, or on all if there are fewer.

    The fit runs in one task on an executor, whose input is bounded by
    ``most``; only the model comes back. ``train`` restricts the labels that
    may be used. Rows without a label are left out.
    """
    known = labels.where(F.col(label).isNotNull() & (F.lit(True) if train is None else train)) \
        .select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).dropDuplicates(["_id"])
    share = most / max(1, known.count())
    dealt = F.pmod(F.xxhash64(F.lit("sample"), "_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    rows = docs.join(F.broadcast(known.where(dealt)), F.col(doc_id) == F.col("_id")) \
        .select("_id", utf8(text).alias("_text"), "_label").repartition(1)

    def run(batches):
        kept = sorted((i, t, y) for b in batches for i, t, y in zip(*(c.to_pylist() for c in b.columns)))
        model = fit([t for _, t, _ in kept], np.array([y for *_, y in kept], np.float64))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = rows.mapInArrow(run, "model binary").first()
    return pickle.loads(found[0]) if found else fit([], np.empty(0))


def score_table(docs: DataFrame, score: Callable[[list[bytes]], np.ndarray], doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``doc_id, score`` of every row, null texts as empty ones."""
    def work(batch):
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(batch.column("utf8").to_pylist()))],
                                          ["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_texts(docs, {"doc_id": F.col(doc_id)}, work, f"doc_id {kind}, score double", text)


def keep_rows(docs: DataFrame, keep: Callable[[list[bytes]], np.ndarray], text: str = "text") -> DataFrame:
    """The rows whose text ``keep`` accepts, with all their columns."""
    def run(batches):
        for batch in slices(batches, text):
            texts = pc.fill_null(batch.column(text).cast(pa.binary()), b"").to_pylist()
            yield batch.filter(pa.array(np.asarray(keep(texts), bool)))

    return docs.mapInArrow(run, docs.schema)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
