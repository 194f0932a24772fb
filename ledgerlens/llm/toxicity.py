"""Toxic spans and document scores by a linear-chain conditional random field.

Every word is clean or toxic. Its own score comes from hashed features (the
word and its first letters, so inflected forms share weight), and neighbours
are tied by transition weights. Forward and backward passes give each word's
marginal probability; the marginals make the document's score, and words above
a half are the offending spans.

Labels exist for documents only. A word counts as labelled toxic if it stands
in a toxic document and the word, or its beginning, occurs in toxic documents
far more often than chance allows; the other words are labelled clean.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.quality import shared_score
from ledgerlens.llm.scoring import fit_on_sample, keep_rows, score_table, sigmoid
from ledgerlens.llm.texts import map_texts, shingle_hashes

#: Most labelled rows that the model is fitted on.
SAMPLE = 12_000
BUCKETS = 1 << 18
#: Lengths in bytes of the beginnings that are features of a word.
BEGINNINGS = (4, 5, 6, 7)
#: Words are handled in pieces of this length, the last of a text shorter. In tagging, messages pass
#: from piece to piece, so a text counts as one chain; in fitting, each piece is a chain.
CHAIN = 64
#: In fitting, one in so many of the pieces without a toxic word is used; they are alike.
CLEAN_PIECES = 8
STEPS = 60
#: Counters for features while toxic ones are sought, and words whose score a worker remembers.
COUNTERS = 1 << 24
REMEMBERED = 300_000
#: A document is toxic from this score on.
REJECT = 0.3
MARKS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))


def word_features(word: bytes) -> list[bytes]:
    """The word in lower case without outer punctuation, and its beginnings."""
    word = word.lower().strip(MARKS)
    return [b"=" + word, *{word[:n] for n in BEGINNINGS if len(word) >= n}] if word else []


def buckets(word: bytes) -> list[int]:
    return [xxhash.xxh32_intdigest(f) % BUCKETS for f in word_features(word)]


def chains(scores: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word scores of several texts as rows of ``CHAIN``, padded with clean words, and where each word went."""
    rows = -(-counts // CHAIN)
    starts = np.repeat(np.cumsum(np.append(0, rows[:-1])) * CHAIN - np.cumsum(np.append(0, counts[:-1])), counts)
    at = np.arange(len(scores)) + starts
    table = np.full(max(1, rows.sum()) * CHAIN, -50.0)
    table[at] = scores
    return table.reshape(-1, CHAIN), at


@dataclass
class ConditionalRandomField:
    """Log-odds of toxic against clean: per feature, for the first word, and for each step between states."""

    weights: np.ndarray
    start: float = -3.0
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    calibration: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0, 0.0)
    known: dict[bytes, float] = field(default_factory=dict)

    def word_score(self, word: bytes) -> float:
        score = self.known.get(word)
        if score is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            score = self.known[word] = float(self.weights[buckets(word)].sum()) + self.start
        return score

    def passes(self, table: np.ndarray, before: np.ndarray | float = 0.0,
               after: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward log sums per chain, word and state, and each chain's total.

        ``before`` and ``after`` are the messages from what precedes and follows each chain, per state.
        """
        n, length = table.shape
        forward, backward = np.zeros((length, 2, n)), np.zeros((length, 2, n))
        forward[0], backward[-1] = before, after
        forward[0, 1] += table[:, 0]
        for t in range(1, length):
            for state in (0, 1):
                forward[t, state] = np.logaddexp(forward[t - 1, 0] + self.steps[0, state],
                                                 forward[t - 1, 1] + self.steps[1, state])
            forward[t, 1] += table[:, t]
        for t in range(length - 2, -1, -1):
            after = backward[t + 1, 1] + table[:, t + 1]
            for state in (0, 1):
                backward[t, state] = np.logaddexp(self.steps[state, 0] + backward[t + 1, 0], self.steps[state, 1] + after)
        return forward, backward, np.logaddexp(*(forward[-1] + backward[-1]))

    def transfer(self, table: np.ndarray) -> np.ndarray:
        """Log sums over all ways through each chain, per state of its first and of its last word."""
        odds, steps = np.exp(np.minimum(table.T, 80)), np.exp(self.steps)
        ways, scale = np.zeros((2, 2, len(table))), np.zeros(len(table))
        ways[0, 0], ways[1, 1] = 1, odds[0]
        for t in range(1, len(odds)):
            ways = np.stack([ways[:, 0] * steps[0, 0] + ways[:, 1] * steps[1, 0],
                             (ways[:, 0] * steps[0, 1] + ways[:, 1] * steps[1, 1]) * odds[t]], axis=1)
            if t % 4 == 0:
                most = ways.max(axis=(0, 1))
                ways /= most
                scale += np.log(most)
        return np.log(np.maximum(ways, 1e-300)) + scale

    def messages(self, table: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What reaches each piece from the words before and after it in its text; ``pieces`` counts those
        of each text. Every text ends as if a clean word followed, as the padding does."""
        before, after = np.zeros((2, len(table))), np.repeat(self.steps[:, :1], len(table), axis=1)
        ends = np.cumsum(pieces)
        firsts, ends = (ends - pieces)[pieces > 1], ends[pieces > 1]
        long = np.repeat(pieces > 1, pieces)
        ways = np.zeros((2, 2, len(table)))
        ways[:, :, long] = self.transfer(table[long])
        at = firsts
        while len(at):
            last = np.logaddexp(*(before[:, None, at] + ways[:, :, at]))
            before[:, at + 1] = np.logaddexp(*(last[:, None] + self.steps[:, :, None]))
            more = at + 2 < ends
            at, ends = at[more] + 1, ends[more]
        at = np.cumsum(pieces)[pieces > 1] - 1
        while len(at):
            first = np.logaddexp(*(ways[:, :, at] + after[None, :, at]).swapaxes(0, 1))
            after[:, at - 1] = np.logaddexp(*(self.steps[:, :, None] + first[None]).swapaxes(0, 1))
            more = at - 1 > firsts
            at, firsts = at[more] - 1, firsts[more]
        return before, after

    def marginals(self, table: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        forward, backward, total = self.passes(table, before, after)
        return np.exp(np.minimum(0, forward[:, 1] + backward[:, 1] - total)).T

    def tag(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, text after text, and the number of words of each."""
        words = [t.split() for t in texts]
        counts = np.array([len(w) for w in words], int)
        scores = np.fromiter((s for w in words for s in map(self.word_score, w)), float, counts.sum())
        table, at = chains(scores, counts)
        before, after = self.messages(table, -(-counts // CHAIN)) if len(scores) else (np.zeros((2, len(table))),) * 2
        out = np.empty(len(table) * CHAIN)
        for i in range(0, len(table), 4096):
            some = slice(i, i + 4096)
            out[i * CHAIN:(i + 4096) * CHAIN] = self.marginals(table[some], before[:, some], after[:, some]).ravel()
        return out[at], counts

    def summary(self, texts: list[bytes]) -> np.ndarray:
        """Per text: the expected number of toxic words and the number of all, as logarithms, the
        highest marginal, and whether more than one toxic word is expected."""
        found, counts = self.tag(texts)
        ends = np.cumsum(counts)
        sums = np.append(0, np.cumsum(found))
        top = np.zeros(len(texts))
        if len(found):
            full = counts > 0
            top[full] = np.maximum.reduceat(found, (ends - counts)[full])
        toxic = np.maximum(0, sums[ends] - sums[ends - counts])
        return np.stack([np.log(toxic + 0.01), top, np.clip(toxic - 1, 0, 2), np.log1p(counts) * top], axis=1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that a text is toxic; an empty text scores like one without toxic words."""
        if not texts:
            return np.empty(0)
        base, *slopes = self.calibration
        return sigmoid(base + self.summary(texts) @ np.array(slopes))

    def __getstate__(self):
        return self.__dict__ | {"known": {}}


def counters(words) -> np.ndarray:
    """The counters of the features of some words, each once."""
    return np.array(list({xxhash.xxh32_intdigest(f) % COUNTERS for w in words for f in word_features(w)}), np.int64)


def toxic_features(texts: list[bytes], toxic: np.ndarray) -> np.ndarray:
    """Features met in toxic documents so much more often than in all that chance is ruled out.

    Copies would count one choice of words many times, so of texts whose
    shingles share the smallest hash, as near copies do, one counts. Returns a flag
    for each counter.
    """
    inside, everywhere, met = np.zeros(COUNTERS, np.int32), np.zeros(COUNTERS, np.int32), set()
    for text, label in zip(texts, toxic):
        lowest = min(shingle_hashes(text, 3), default=0)
        if lowest in met:
            continue
        met.add(lowest)
        found = counters(set(text.split()))
        everywhere[found] += 1
        if label:
            inside[found] += 1
    flags, doubt = 2 * inside > everywhere, np.log(np.count_nonzero(everywhere) + 1) + 2
    likely = np.flatnonzero(flags)
    n = inside[likely]
    flags[likely] = n * np.log(n / everywhere[likely] / toxic.mean()) > doubt
    return flags


def fit(texts: list[bytes], toxic: np.ndarray, clean: int | None = None, seed: int = 7) -> ConditionalRandomField:
    """Fit the field on labelled words, then the figures of its documents on the documents' labels.

    All toxic texts teach the words, and ``clean`` of the others at random: as many as
    there are toxic ones if not given, 200 at least.
    """
    model = ConditionalRandomField(np.zeros(BUCKETS))
    if not len(texts) or toxic.min() == toxic.max():
        share = float(toxic.mean()) if len(toxic) else 0.0
        model.calibration = (6.0 * (2 * share - 1), 0.0, 0.0, 0.0, 0.0)
        return model
    marked = toxic_features(texts, toxic)
    others = np.random.default_rng(seed).permutation(np.flatnonzero(toxic == 0))
    others = others[:max(200, int(toxic.sum())) if clean is None else clean]
    chosen = np.sort(np.concatenate([np.flatnonzero(toxic == 1), others]))
    words = [w for i in chosen for w in texts[i].split()]
    counts = np.array([len(texts[i].split()) for i in chosen])
    kinds: dict[bytes, int] = {}
    ids = np.array([kinds.setdefault(w, len(kinds)) for w in words])
    features = [buckets(w) for w in kinds]
    owner, flat = np.repeat(np.arange(len(kinds)), list(map(len, features))), np.array([b for f in features for b in f])
    bad = np.array([marked[counters([w])].any() for w in kinds])
    del words, features, kinds
    labels = bad[ids] & (np.repeat(toxic[chosen], counts) == 1)
    table, at = chains(np.zeros(len(ids)), counts)
    truth = np.zeros(table.size)
    truth[at] = labels
    truth = truth.reshape(table.shape)
    chosen = np.flatnonzero(truth.any(axis=1) | (np.arange(len(truth)) % CLEAN_PIECES == 0))
    spot = np.full(table.size, -1)
    spot[at] = ids
    spot, truth = spot.reshape(table.shape)[chosen], truth[chosen]
    real = spot >= 0
    seen, seen_steps = np.full(BUCKETS, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(STEPS):
        scores = np.bincount(owner, model.weights[flat], len(bad)) + model.start
        table = np.where(real, scores[spot], -50.0)
        forward, backward, total = model.passes(table)
        here = np.exp(np.minimum(0, forward[:, 1] + backward[:, 1] - total)).T
        slope = np.bincount(spot[real], (here - truth)[real], len(bad))
        step = np.bincount(flat, slope[owner], BUCKETS) + 0.01 * model.weights
        seen += step ** 2
        model.weights -= 1.0 * step / np.sqrt(seen)
        # Expected minus labelled steps between states, clean to clean as the reference.
        pair = np.zeros((2, 2))
        for a, b in ((0, 1), (1, 0), (1, 1)):
            odds = forward[:-1, a] + model.steps[a, b] + backward[1:, b] + (table.T[1:] if b else 0) - total
            is_pair = (truth[:, :-1] == a) & (truth[:, 1:] == b)
            pair[a, b] = ((np.exp(np.minimum(0, odds)).T - is_pair) * real[:, 1:]).sum()
        seen_steps += pair ** 2
        model.steps = np.clip(model.steps - 0.3 * pair / np.sqrt(seen_steps), -5, 5)
    calibrate(model, texts, toxic)
    model.known.clear()
    return model


def calibrate(model: ConditionalRandomField, texts: list[bytes], toxic: np.ndarray) -> None:
    """Logistic regression of the documents' labels on their figures, by Newton's method."""
    x = np.concatenate([model.summary(texts[i:i + 500]) for i in range(0, len(texts), 500)])
    beta = np.zeros(x.shape[1] + 1)
    x = np.column_stack([np.ones(len(x)), x])
    for _ in range(25):
        p = sigmoid(x @ beta)
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), x.T @ (p - toxic) + 0.1 * beta)
    model.calibration = tuple(beta.tolist())


def train(docs: DataFrame, labels: DataFrame, rows: Column | None = None, label: str = "toxic",
          sample: int = SAMPLE, clean: int | None = None) -> ConditionalRandomField:
    """Fit on at most ``sample`` labelled rows; ``clean`` is explained at ``fit``."""
    return fit_on_sample(docs, labels, label, sample, partial(fit, clean=clean), rows)


def score_toxicity(docs: DataFrame, model: ConditionalRandomField) -> DataFrame:
    """``doc_id, score`` of every row: the higher, the likelier it is toxic."""
    return score_table(docs, shared_score(docs, model))


def toxic_spans(docs: DataFrame, model: ConditionalRandomField, least: float = 0.5) -> DataFrame:
    """``doc_id, spans`` of every row: byte offsets ``(start, end, probability)`` of its toxic words."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch):
        texts = batch.column("utf8").to_pylist()
        found, counts = held.value.tag(texts)
        out, first = [], 0
        for text, count in zip(texts, counts):
            here, at, spans = found[first:first + count], 0, []
            for word, p in zip(text.split(), here):
                at = text.index(word, at)
                if p >= least:
                    spans.append({"start": at, "end": at + len(word), "probability": float(p)})
                at += len(word)
            out.append(spans)
            first += count
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, {"doc_id": F.col("doc_id")}, work,
                     f"doc_id {kind}, spans array<struct<start:bigint,end:bigint,probability:double>>")


def drop_toxic(docs: DataFrame, model: ConditionalRandomField, reject: float = REJECT) -> DataFrame:
    """The rows that score below ``reject``, with all columns. Null and empty texts count as texts without toxic words."""
    score = shared_score(docs, model)
    return keep_rows(docs, lambda texts: score(texts) < reject)
