"""Packs tokenised documents into fixed windows with a controlled source mixture.

Deficit round robin over one queue per source: in every round, which lasts
one window, a source earns its share of the window in tokens and sends pieces
from the head of its queue as long as its credit covers them; what it lacks or
has left is carried into the next round. Long documents queue as pieces of at
most ``turn`` tokens, so no source can fill a window alone.

With the queue positions known, the round of each piece follows directly:
it is sent once the credit earned so far reaches its own position in the
queue. So the schedule needs no loop. It takes running sums over hashed blocks
of each queue and over blocks of rounds, and deficits pass between partitions
by way of the sums of the blocks before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import WORDS, SharedCodec
from ledgerlens.llm.texts import map_texts, written

WINDOW = 2048
TURN = 256
END_OF_TEXT = 1
#: Hashed blocks of a queue, and rounds in a block: running sums are taken per block.
QUEUE_BLOCKS = 4096
ROUND_BLOCK = 4096

_ENCODERS: dict[int, tuple] = {}


def library_encoder(shared: SharedCodec) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The same vocabulary in the compiled encoder of ``tiktoken``, and the ids of its ranks.
    Ranks count the bytes first, then the merges in order, then special tokens."""
    if shared.key not in _ENCODERS:
        codec = shared.get()
        ids = np.array([*codec.first, *codec.merged], np.uint32)
        special = {text: len(ids) + k for k, text in enumerate(codec.special)}
        _ENCODERS[shared.key] = tiktoken.Encoding(
            "shared", pat_str=WORDS, mergeable_ranks={codec.pieces[i]: rank for rank, i in enumerate(ids)},
            special_tokens=special), np.append(ids, [*codec.special.values()]).astype(np.uint32)
    return _ENCODERS[shared.key]


def tokenize(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
             source: str = "source", end_token: int = END_OF_TEXT) -> DataFrame:
    """``row_id, doc_id, source, n_tokens, ids`` of every row, written once.

    ``ids`` holds little-endian unsigned integers, of two bytes if the
    vocabulary allows it and of four otherwise, ending with ``end_token``.
    """
    codec = SharedCodec(docs.sparkSession, tokenizer_file)
    width = "<u2" if codec.get().size <= 1 << 16 else "<u4"

    def work(batch):
        library, ids_of = library_encoder(codec)
        ids = [np.append(ids_of[library.encode_to_numpy(t.decode("utf-8", "replace"), allowed_special="all")],
                         end_token).astype(width)
               for t in batch.column("utf8").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array(map(len, ids), pa.int64()),
             pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "source", "n_tokens", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    tokens = map_texts(docs, {"doc_id": F.col(doc_id), "source": F.col(source).cast("string")}, work,
                       f"doc_id {kind}, source string, n_tokens long, ids binary", text)
    return written(tokens.withColumn("row_id", F.monotonically_increasing_id()), "tokens")


def running_start(rows: DataFrame, keys: list[str], block: str, order: list[str], size: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``size`` over all earlier rows of the same ``keys``,
    by ``block`` and then ``order``, from sums per block and within the block."""
    sums = rows.groupBy(*keys, block).agg(F.sum(size).alias("_block_sum"))
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(k).alias(f"_{k}") for k in [*keys, block]],
                       F.coalesce(F.sum("_block_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, block]]
    joined = rows.join(sums, same).drop(*[f"_{k}" for k in [*keys, block]])
    return joined.withColumn(out, F.col("_before") + F.coalesce(F.sum(size).over(within), F.lit(0))).drop("_before")


def schedule(sizes: DataFrame, weights: dict[str, float] | None = None, window: int = WINDOW,
             turn: int = TURN) -> DataFrame:
    """Where each piece of each row goes: ``row_id, start, length, sequence_id, offset``.

    ``sizes`` has ``row_id, source, n_tokens``. ``weights`` gives the target
    token share of each source; without it, or for sources it does not name,
    the share in the data counts, so all queues end together. A null source is
    a queue of its own. Every window but the last is full.
    """
    totals = sizes.groupBy("source").agg(F.sum("n_tokens").cast("double").alias("_tokens"))
    share = F.col("_tokens") / F.sum("_tokens").over(Window.partitionBy(F.lit(0)))
    totals = totals.withColumn("_share", share)
    if weights:
        named = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
        totals = totals.withColumn("_share", F.coalesce(named[F.col("source")], F.col("_share")))
    # A source may start up to one piece in credit, so that small sources do not all wait for the last round.
    phase = F.pmod(F.xxhash64(F.lit("phase"), "source"), F.lit(1 << 20)) / (1 << 20)
    totals = totals.select(F.col("source").alias("_source"), (F.col("_share") * window).alias("_quantum"),
                           phase.alias("_phase"))

    queued = running_start(sizes.withColumn("_hash", F.xxhash64("row_id"))
                           .withColumn("_queue_block", F.pmod("_hash", F.lit(QUEUE_BLOCKS))),
                           ["source"], "_queue_block", ["_hash", "row_id"], "n_tokens", "_queued")
    pieces = (
        queued.join(totals, F.col("source").eqNullSafe(F.col("_source")))
        .select("row_id", "source", "n_tokens", "_queued", "_quantum", "_phase",
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(turn).cast("long"))).alias("start"))
        .withColumn("length", F.least(F.lit(turn).cast("long"), F.col("n_tokens") - F.col("start")))
        .withColumn("_position", F.col("_queued") + F.col("start"))
        .withColumn("_round", F.floor((F.col("_position") + F.col("_phase") * F.col("length")) / F.col("_quantum")))
        .select("row_id", "start", "length", "source", "_position", "_round",
                F.floor(F.col("_round") / ROUND_BLOCK).alias("_round_block"))
    )
    # Sums per round first, so that the running sum over rounds sees one row for each.
    rounds = running_start(pieces.groupBy("_round_block", "_round").agg(F.sum("length").alias("_round_sum")),
                           [], "_round_block", ["_round"], "_round_sum", "_round_start") \
        .select(F.col("_round").alias("_r"), "_round_start")
    inside = Window.partitionBy("_round").orderBy("source", "_position").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        pieces.withColumn("_inside", F.coalesce(F.sum("length").over(inside), F.lit(0)))
        .join(rounds, F.col("_round") == F.col("_r"))
        .withColumn("_at", F.col("_round_start") + F.col("_inside"))
    )
    # A piece that crosses the end of a window is cut there.
    first, last = F.floor(F.col("_at") / window), F.floor((F.col("_at") + F.col("length") - 1) / window)
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("_at"), F.col("sequence_id") * window)
    end = F.least(F.col("_at") + F.col("length"), (F.col("sequence_id") + 1) * window)
    return cut.select("row_id", (F.col("start") + begin - F.col("_at")).alias("start"), (end - begin).alias("length"),
                      "sequence_id", (begin - F.col("sequence_id") * window).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, weights: dict[str, float] | None = None,
                   window: int = WINDOW, turn: int = TURN, **columns) -> DataFrame:
    """Pack every row into windows of ``window`` tokens, one result row per piece.

    Returns ``doc_id, source, start, length, doc_tokens, sequence_id, offset,
    ids`` with ``ids`` the piece's tokens as little-endian unsigned 32-bit
    integers. A null or empty text still has its end token. Rows with equal
    ids or texts are packed separately; an empty table gives no pieces.
    """
    tokens = tokenize(docs, tokenizer_file, **columns)
    places = schedule(tokens.select("row_id", "source", "n_tokens"), weights, window, turn)
    places = places.groupBy("row_id").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("places"))
    narrow = SharedCodec(docs.sparkSession, tokenizer_file).get().size <= 1 << 16

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                counts = pc.list_value_length(part.column("places")).to_numpy(zero_copy_only=False)
                rows = pa.array(np.repeat(np.arange(part.num_rows), counts))
                spots = part.column("places").flatten()
                ids = [np.frombuffer(i, "<u2" if narrow else "<u4").astype("<u4") for i in part.column("ids").to_pylist()]
                begin, length = (spots.field(k).to_numpy() for k in (0, 1))
                cut = [ids[r][b:b + n].tobytes() for r, b, n in zip(rows.to_pylist(), begin, length)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), part.column("source").take(rows), spots.field(0), spots.field(1),
                     part.column("n_tokens").take(rows), spots.field(2), spots.field(3), pa.array(cut, pa.binary())],
                    ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.join(places, "row_id").mapInArrow(
        run, f"doc_id {kind}, source string, start long, length long, doc_tokens long, sequence_id long, "
             "offset long, ids binary")
