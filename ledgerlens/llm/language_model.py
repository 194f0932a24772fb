"""Scores documents with a backoff language model learnt from the whole corpus.

The model is a weighted automaton. Each known word is a state; a word pair that
was seen is an arc with its log-probability, and a pair that was not follows
the state's failure arc, at a price, to the state of no history, from where
every word has an arc. A text is read once from left to right.

No machine holds the whole model. Documents are coded in chunks; each chunk
sends its distinct words and pairs, as hashes, to the shards that count them,
and gets back the counts over the corpus of just these. So each chunk builds
the part of the automaton that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import slices, utf8, written

#: Added to every word's count, so that unseen words have a probability.
ADDED = 0.1
#: How many imagined words from the unigram model a state starts with.
PRIOR = 1000.0
CHUNK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 21
#: The token after the last word, which is also the history of the first word.
END = b"\n"
WORDS, PAIRS = 1, 2


def packed(a: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(a.tobytes())


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def code_chunks(docs: DataFrame, learn: Column, doc_id: str, text: str) -> DataFrame:
    """Documents coded in chunks, a row each: their ids, lengths and whether to
    learn from them, their tokens as numbers into the chunk's words, and the words' hashes."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def chunk(number, ids, lengths, learns, codes, words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId() << 32 | number]), pa.array([pa.concat_arrays(ids).to_pylist()],
             pa.list_(ids[0].type)), pa.array([lengths], pa.list_(pa.int64())), pa.array([learns], pa.list_(pa.bool_())),
             pa.array([packed(np.concatenate(codes))]), pa.array([packed(hashes)])],
            ["chunk", "ids", "lengths", "learns", "codes", "words"])

    def run(batches: Iterator[pa.RecordBatch]):
        number, held = 0, None
        for batch in slices(batches, "utf8"):
            ids, lengths, learns, codes, words = held or ([], [], [], [], {END: 0})
            ids.append(batch.column("id"))
            learns += batch.column("learn").to_pylist()
            for data in batch.column("utf8").to_pylist():
                tokens = data.lower().split()
                tokens.append(END)
                for word in set(tokens).difference(words):
                    words[word] = len(words)
                codes.append(np.fromiter(map(words.__getitem__, tokens), np.uint32, len(tokens)))
                lengths.append(len(tokens))
            held = ids, lengths, learns, codes, words
            if sum(lengths) >= CHUNK_TOKENS:
                yield chunk(number, *held)
                number, held = number + 1, None
        if held:
            yield chunk(number, *held)

    return docs.select(F.col(doc_id).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), utf8(text).alias("utf8")) \
        .mapInArrow(run, f"chunk long, ids array<{kind}>, lengths array<long>, learns array<boolean>, codes binary, words binary")


def ngrams(codes: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For words and for pairs: the sorted distinct hashes, and each token's place among them."""
    hashes = words[codes]
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[np.cumsum(lengths) - lengths] = words[0]
    pairs = (before ^ before >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes
    pairs = (pairs ^ pairs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(words)
    places = np.empty(len(words), np.int64)
    places[order] = np.arange(len(words))
    return {WORDS: (words[order], places[codes]), PAIRS: np.unique(pairs, return_inverse=True)}


def read_chunk(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array(row["lengths"])
    return unpacked(row["codes"], "u4"), unpacked(row["words"], "u8"), lengths, np.repeat(row["learns"], lengths)


def count_ngrams(chunks: DataFrame, shards: int) -> DataFrame:
    """For every chunk, order and shard: the corpus counts of the chunk's n-grams there, in
    the order of their hashes. A row without a chunk gives the number of distinct ones."""
    bits = np.uint64(64 - (shards.bit_length() - 1))

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                *coded, learn = read_chunk(row)
                for order, (keys, places) in ngrams(*coded).items():
                    counts = np.bincount(places[learn], minlength=len(keys)).astype(np.uint32)
                    shard = keys >> bits if shards > 1 else np.zeros(len(keys), np.uint64)
                    # Only shards that the chunk has n-grams for, so its work does not grow with their number.
                    starts = np.flatnonzero(np.append(True, np.diff(shard) > 0)) if len(keys) else np.empty(0, int)
                    parts = list(zip(shard[starts].tolist(), starts, np.append(starts[1:], len(keys))))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([order] * len(parts), pa.int32()), pa.array([s for s, _, _ in parts], pa.int32()),
                         pa.array([row["chunk"]] * len(parts), pa.int64()),
                         pa.array([keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
                         pa.array([packed(counts[a:b]) for _, a, b in parts], pa.binary())],
                        ["order", "shard", "chunk", "keys", "counts"])

    def count(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([unpacked(c, "u4") for c in table.column("counts").to_pylist()])
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(places, counts, len(distinct)).astype(np.uint64)
        answers = np.split(totals[places], np.cumsum([len(k) for k in keys])[:-1])
        n, first = table.num_rows + 1, table.slice(0, 1)
        return pa.table({"chunk": pa.chunked_array([pa.array([None], pa.int64()), *table.column("chunk").chunks]),
                         "order": pa.array(first.column("order").to_pylist() * n, pa.int32()),
                         "shard": pa.array(first.column("shard").to_pylist() * n, pa.int32()),
                         "counts": pa.array([None, *map(packed, answers)], pa.binary()),
                         "known": pa.array([int((totals > 0).sum())] + [None] * (n - 1), pa.int64())})

    sent = chunks.select("chunk", "lengths", "learns", "codes", "words").mapInArrow(
        send, "order int, shard int, chunk long, keys binary, counts binary")
    return sent.groupBy("order", "shard").applyInArrow(
        count, "chunk long, order int, shard int, counts binary, known long")


class BackoffAutomaton:
    """States are words by number; state ``start`` is the history of a text's first word."""

    def __init__(self, arcs: dict[int, float], failure: list[float], word: list[float], start: int = 0):
        self.arcs, self.failure, self.word, self.start = arcs, failure, word, start

    def score(self, tokens: list[int]) -> float:
        """Log10-probability of the tokens, read from left to right."""
        arcs, failure, word, size = self.arcs.get, self.failure, self.word, len(self.word)
        total, state = 0.0, self.start
        for token in tokens:
            arc = arcs(state * size + token)
            total += failure[state] + word[token] if arc is None else arc
            state = token
        return total


def build_automaton(codes, words, lengths, counts: dict[int, np.ndarray], tokens: int, known: int, prior: float):
    """The part of the model that a chunk can reach, its words' counts, and their base log-probabilities."""
    (keys, _), (_, places) = ngrams(codes, words, lengths).values()
    seen = counts[WORDS][np.searchsorted(keys, words)].astype(float)
    share = (seen + ADDED) / (tokens + ADDED * (known + 1))
    _, first = np.unique(places, return_index=True)
    before = np.append(0, codes[:-1]).astype(np.int64)
    before[np.cumsum(lengths) - lengths] = 0
    history, word, pairs = before[first], codes[first].astype(np.int64), counts[PAIRS].astype(float)
    arcs = pairs > 0
    history, word, pairs = history[arcs], word[arcs], pairs[arcs]
    weight = np.log10((pairs + prior * share[word]) / (seen[history] + prior))
    base = np.log10(share)
    return BackoffAutomaton(dict(zip((history * len(words) + word).tolist(), weight.tolist())),
                            np.log10(prior / (seen + prior)).tolist(), base.tolist()), seen, base


def score_documents(docs: DataFrame, learn: Column, prior: float = PRIOR, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    The counts come from the rows that ``learn`` marks, all of them. ``score``
    is the automaton's log10-probability of the words and the end;
    ``base_score`` that of the words by themselves. Null texts count as empty:
    they have the end alone.
    """
    chunks = written(code_chunks(docs, learn, doc_id, text), "coded_texts")
    sizes = chunks.select(F.explode(F.arrays_zip("lengths", "learns")).alias("d")).agg(
        F.sum("d.lengths"), F.sum(F.when(F.col("d.learns"), F.col("d.lengths")))).first()
    total, tokens = (int(n or 0) for n in sizes)
    shards = 1 << max(0, (total // SHARD_TOKENS).bit_length())
    answers = written(count_ngrams(chunks, shards), "ngram_counts")
    known = int(answers.where((F.col("order") == WORDS) & F.col("chunk").isNull()).agg(F.sum("known")).first()[0] or 0)
    kind = chunks.schema["ids"].dataType.elementType.simpleString()

    def run(coded: pa.Table, replies: pa.Table) -> pa.Table:
        row = coded.to_pylist()[0]
        codes, words, lengths, _ = read_chunk(row)
        replies = replies.sort_by([("order", "ascending"), ("shard", "ascending")]).to_pylist()
        counts = {o: np.concatenate([unpacked(r["counts"], "u8") for r in replies if r["order"] == o]) for o in (WORDS, PAIRS)}
        automaton, seen, base = build_automaton(codes, words, lengths, counts, tokens, known, prior)
        starts = np.cumsum(lengths) - lengths
        return pa.table({
            "doc_id": pa.array(row["ids"], coded.column("ids").type.value_type), "n_tokens": lengths,
            "n_known": np.add.reduceat((seen > 0)[codes].astype(np.int64), starts),
            "train_tokens": np.full(len(lengths), tokens), "base_score": np.add.reduceat(base[codes], starts),
            "score": [automaton.score(codes[a:a + n].tolist()) for a, n in zip(starts, lengths)]})

    return chunks.groupBy("chunk").cogroup(answers.where("chunk is not null").drop("known").groupBy("chunk")).applyInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
