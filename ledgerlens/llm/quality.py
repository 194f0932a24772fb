"""Text quality by a factorisation machine.

Its features are hashed words, statistics of a text's structure in bands, and
optional metadata. Besides its own weight each feature has a short vector, and
the weight of a pair of features is the product of their vectors. The sum over
all pairs is half of the square of the sum minus the sum of the squares, so a
text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import eq

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scoring import fit_on_sample, keep_rows, score_table, sigmoid
from ledgerlens.llm.texts import utf8

#: Most labelled rows that the model is fitted on.
SAMPLE = 8_000
BUCKETS = 1 << 16
RANK = 8
BANDS = 8
EPOCHS = 12
BATCH = 64
RATE = 0.1
#: Words whose bucket a process remembers.
REMEMBERED = 300_000
#: Closes a metadata value; no UTF-8 text holds this byte.
END = b"\xff"
#: A text is good enough from this score on.
KEEP = 0.3

UPPER, LOWER, DIGITS = (slice(*map(ord, ends)) for ends in ("A[", "a{", "0:"))
_BUCKETS: dict[bytes, int] = {}


def bucket(word: bytes) -> int:
    found = _BUCKETS.get(word)
    if found is None:
        if len(_BUCKETS) > REMEMBERED:
            _BUCKETS.clear()
        found = _BUCKETS[word] = xxhash.xxh32_intdigest(word) % BUCKETS
    return found


def structure(text: bytes, words: list[bytes]) -> list[float]:
    """Shares that tell prose from lists, noise and repetition; zeros for an empty text."""
    signs = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, count = max(1, len(text)), max(1, len(words))
    upper, lower, digits = signs[UPPER].sum(), signs[LOWER].sum(), signs[DIGITS].sum()
    marks = signs[33:127].sum() - upper - lower - digits
    bare = sum(map(bytes.isalpha, words))
    return [np.log1p(len(words)), upper / max(1, upper + lower), digits / size, marks / size, signs[128:].sum() / size,
            signs[10] / size, sum(map(len, words)) / count, len(set(words)) / count,
            sum(map(eq, words, words[1:])) / count, bare / count, sum(len(w) == 1 for w in words) / count,
            signs[33:127].max() / max(1, marks + upper + lower + digits)]


@dataclass
class FactorisationMachine:
    """``edges`` are the borders of the bands of each statistic; ``weights`` and ``vectors`` belong to
    the word buckets and then to the bands."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...] = ()

    def features(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Indices and values. The words together weigh as much as one band, and so does each metadata value."""
        *fields, text = text.split(END, len(self.metadata))
        named = [bucket(END + name.encode() + b"=" + value) for name, value in zip(self.metadata, fields)]
        words = text.split()
        ids = list(map(bucket, map(bytes.lower, words)))
        bands = [BUCKETS + i * (BANDS + 1) + int(np.searchsorted(e, s)) for i, (e, s)
                 in enumerate(zip(self.edges, structure(text, words)))]
        values = np.ones(len(ids) + len(bands) + len(named))
        values[:len(ids)] /= max(1, len(ids))
        return np.array(ids + bands + named), values

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality."""
        if not texts:
            return np.empty(0)
        return sigmoid(self.raw(*pack([self.features(t) for t in texts]))[0])

    def raw(self, ids, values, starts):
        parts = self.vectors[ids] * values[:, None]
        sums = np.add.reduceat(parts, starts)
        squares = np.add.reduceat(parts * parts, starts).sum(axis=1)
        linear = np.add.reduceat(self.weights[ids] * values, starts)
        return self.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - squares), parts, sums


def pack(rows):
    ids, values = (np.concatenate(x) for x in zip(*rows))
    return ids, values, np.cumsum([0, *(len(i) for i, _ in rows[:-1])])


def with_metadata(columns: Sequence[str]) -> Column:
    """The text behind the values of some columns, each closed by ``END``; null counts as empty."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary") for c in columns]
    return F.concat(*[x for part in parts for x in (part, F.lit(END))], utf8("text"))


def fit(texts: list[bytes], good: np.ndarray, seed: int = 7, metadata: tuple[str, ...] = ()) -> FactorisationMachine:
    """Fit by stochastic gradients with a step size per weight. Without texts every score is the same.
    The values of ``metadata`` stand before each text."""
    bare = [t.split(END, len(metadata))[-1] for t in texts]
    stats = np.array([structure(t, t.split()) for t in bare] or [[0.0] * 12])
    edges = np.quantile(stats, np.linspace(0, 1, BANDS + 1)[1:-1], axis=0).T
    random, size = np.random.default_rng(seed), BUCKETS + stats.shape[1] * (BANDS + 1)
    share = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
    model = FactorisationMachine(edges, float(np.log(share / (1 - share))), np.zeros(size),
                                 random.normal(0, 0.05, (size, RANK)), metadata)
    rows = [model.features(t) for t in texts]
    seen_w, seen_v = np.full(size, 1e-6), np.full((size, RANK), 1e-6)
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for some in np.array_split(order, max(1, len(order) // BATCH)) if len(order) else []:
            ids, values, starts = pack([rows[i] for i in some])
            out, parts, sums = model.raw(ids, values, starts)
            counts = np.diff(np.append(starts, len(ids)))
            slope = np.repeat(sigmoid(out) - good[some], counts)[:, None] * values[:, None]
            steps = np.hstack([slope, slope * (np.repeat(sums, counts, axis=0) - parts)])
            touched, at = np.unique(ids, return_inverse=True)
            total = np.stack([np.bincount(at, s, len(touched)) for s in steps.T], axis=1) / len(some)
            seen_w[touched] += total[:, 0] ** 2
            seen_v[touched] += total[:, 1:] ** 2
            model.weights[touched] -= RATE * total[:, 0] / np.sqrt(seen_w[touched])
            model.vectors[touched] -= RATE / 4 * total[:, 1:] / np.sqrt(seen_v[touched])
    _BUCKETS.clear()
    return model


def train(docs: DataFrame, labels: DataFrame, rows: Column | None = None, label: str = "quality",
          sample: int = SAMPLE, metadata: Sequence[str] = ()) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled rows; the columns named in ``metadata`` count besides the text."""
    return fit_on_sample(docs.withColumn("text", with_metadata(metadata)), labels, label, sample,
                         partial(fit, metadata=tuple(metadata)), rows)


def shared_score(docs: DataFrame, model):
    """The model's ``score`` with its weights broadcast."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    return lambda texts: held.value.score(texts)


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] | None = None) -> DataFrame:
    """``doc_id, score`` of every row: the higher, the likelier its quality is good. ``metadata`` names the
    columns that hold the model's metadata, if they are called otherwise than in training."""
    columns = model.metadata if metadata is None else metadata
    return score_table(docs.withColumn("text", with_metadata(columns)), shared_score(docs, model))


def keep_good(docs: DataFrame, model: FactorisationMachine, least: float = KEEP) -> DataFrame:
    """The rows that score ``least`` or more, with all columns. Null and empty texts are scored as texts without words."""
    score = shared_score(docs, model)
    marked = docs.withColumn("_with_metadata", with_metadata(model.metadata)) if model.metadata else docs
    return keep_rows(marked, lambda texts: score(texts) >= least,
                     "_with_metadata" if model.metadata else "text").drop("_with_metadata")
