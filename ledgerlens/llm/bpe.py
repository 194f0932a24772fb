"""Byte-level BPE encoding and decoding of whole documents.

The vocabulary comes from a ``tokenizers`` JSON file. A word keeps its parts
and the merge rank of each adjacent pair in two short contiguous lists: the
lowest rank is found by scanning, its boundary is deleted, and only the two
neighbouring ranks are looked up again. Scanning beats a queue for the short
words that make up nearly all text; a word longer than ``SHORT_WORD`` bytes
(an unbroken run of letters, say) goes through a heap with the same result.
"""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.llm.texts import map_texts

SHORT_WORD = 256
#: Encoded segments that a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000
NO_PAIR = 1 << 40

#: How byte-level BPE splits text into words: English contractions, then
#: letters, digits or other signs with an optional space before, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space before a run of other characters. Every segment starts and ends
#: at a word border, so segments can be encoded, and remembered, one by one.
#: The separators 28 to 31 are white space to Python but not to the word pattern.
SEGMENTS = r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+"
#: White space before a space, or at the end: here a space does not start a segment by itself.
SPACED = r"[^\S\x1c-\x1f](?: |\Z)"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable
    Latin-1 signs stand for themselves, other bytes take letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE vocabulary."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        self.pieces = [b""] * self.size
        for token, i in vocab.items():
            if all(c in letters for c in token):
                self.pieces[i] = bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.words = regex.compile(WORDS)
        self.segments = re.compile(SEGMENTS)
        self.splits = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None
        self.spaced = re.compile(SPACED)
        self.known: dict[str, bytes] = {}

    def encode_word(self, word: bytes) -> list[int]:
        if len(word) > SHORT_WORD:
            return self.encode_long_word(word)
        parts, rank_of = [self.first[b] for b in word], self.ranks.get
        ranks = [rank_of(a << 32 | b, NO_PAIR) for a, b in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) != NO_PAIR:
            i = ranks.index(low)
            parts[i] = self.merged[low]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 32 | parts[i], NO_PAIR)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] << 32 | parts[i + 1], NO_PAIR)
        return parts

    def encode_long_word(self, word: bytes) -> list[int]:
        """The same merges from a heap of pairs, for words too long to scan."""
        parts = [self.first[b] for b in word]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if (r := self.ranks.get(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and \
                        (r := self.ranks.get(parts[left] << 32 | parts[right])) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [p for p in parts if p >= 0]

    def encode_segment(self, segment: str) -> list[int]:
        return [i for word in self.words.findall(segment) for i in self.encode_word(word.encode())]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text. Special tokens written out in the text are recognised."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        out: list[bytes] = []
        for part in self.splits.split(text) if self.splits else [text]:
            if part in self.special:
                out.append(np.uint32(self.special[part]).tobytes())
            elif part:
                self.encode_part(part, out)
        return np.frombuffer(b"".join(out), np.uint32)

    def encode_part(self, text: str, out: list[bytes]) -> None:
        known = self.known
        if self.spaced.search(text):
            segments = self.segments.findall(text)
        else:  # single spaces alone: each starts a segment
            first, *rest = text.split(" ")
            segments = [first, *map(" ".__add__, rest)]
        found = list(map(known.get, segments))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    segment = segments[i]
                    found[i] = np.array(self.encode_segment(segment), np.uint32).tobytes()
                    if len(segment) < 64:
                        known[segment] = found[i]
        out += found

    def decode(self, ids) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


_CODECS: dict[int, BytePairCodec] = {}


class SharedCodec:
    """A vocabulary file sent to the executors once; each worker builds its codec once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as f:
            self.spec = spark.sparkContext.broadcast(f.read())
        self.key = hash(self.spec.value)

    def get(self) -> BytePairCodec:
        if self.key not in _CODECS:
            _CODECS[self.key] = BytePairCodec(self.spec.value)
        return _CODECS[self.key]

    def __getstate__(self):
        return {"spec": self.spec, "key": self.key}


def encode_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every row, repeated rows included.

    A null or empty text gives an empty array. Each document is encoded whole.
    """
    codec = SharedCodec(docs.sparkSession, tokenizer_file)

    def work(batch):
        encode = codec.get().encode
        ids = [encode(t.decode("utf-8", "replace")) for t in batch.column("utf8").to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate(ids).astype(np.int32)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, flat)],
                                          ["doc_id", "token_ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_texts(docs, {"doc_id": F.col(doc_id)}, work, f"doc_id {kind}, token_ids array<int>", text)


def decode_documents(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``text`` to a table with ``token_ids``; null ids give an empty text."""
    codec = SharedCodec(tokens.sparkSession, tokenizer_file)

    def run(batches):
        decode = codec.get().decode
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lists = part.column("token_ids")
                ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
                texts = [decode(ids[a:b].tolist() if known else ()) for a, b, known
                         in zip(ends, ends[1:], lists.is_valid().to_numpy(zero_copy_only=False))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "text"])

    kept = tokens.drop("text")
    return kept.mapInArrow(run, StructType([*kept.schema, StructField("text", StringType())]))
