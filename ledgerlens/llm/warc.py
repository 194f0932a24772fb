"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends
with a seek table, a skippable frame that holds the sizes of all frames, so
any Zstandard reader can read the whole and a seeking reader a single frame.
The record index is made by reading the bundles back: it names the file,
the frame and the place in the frame of every record.

Bundles are written by Spark's text writer, one bundle per file, so they work
on every storage Spark can write to, and a repeated task leaves no half file.
The writer ends each row with a separator; that is the last byte of the seek
table here, as ISO-8859-1 keeps it one byte.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import slices, utf8, written
from ledgerlens.session import job_dir

#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 16 << 20
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
         "file string, frame int, frame_offset long")


def record(page_id, url: str | None, payload: bytes, digest: str, size: int, refers_to, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the payload's length, and no payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(body)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that ends a bundle: compressed and plain size of each frame."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)


def frame_places(bundle: bytes) -> list[tuple[int, int]]:
    """Start and length of each frame of a bundle, from its seek table."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE:
        raise ValueError("the file does not end with a seek table")
    at, places = 0, []
    for packed, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count:-9]):
        places.append((at, packed))
        at += packed
    return places


def parse_records(frame: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and body of each record in a decompressed frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        lines = frame[at:end].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        yield at, fields, frame[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def bundles(records: Iterator[bytes]) -> Iterator[bytes]:
    """Records packed into frames, and frames into bundles with a seek table."""
    packer, frames, sizes, waiting, held = zstandard.ZstdCompressor(level=3), [], [], [], 0
    for item in with_end(records):
        if item is not None:
            waiting.append(item)
            held += len(item)
        if waiting and (item is None or held >= FRAME_BYTES):
            frames.append(packer.compress(b"".join(waiting)))
            sizes.append((len(frames[-1]), held))
            waiting, held = [], 0
        if frames and (item is None or sum(s for s, _ in sizes) >= BUNDLE_BYTES):
            yield b"".join(frames) + seek_table(sizes)
            frames, sizes = [], []


def with_end(items: Iterator) -> Iterator:
    yield from items
    yield None


def write_archives(pages: DataFrame, path: str | None = None, date: str = "1970-01-01T00:00:00Z",
                   page_id: str = "page_id", url: str = "url", payload: str = "html") -> str:
    """Write a record for each row and return the folder of the bundles.

    Of rows with equal payloads of at least ``REVISIT_BYTES`` the one with the
    largest id is stored and the others refer to it; rows repeated with that
    id are all stored. A null payload is empty, a null url is left out.
    ``date`` is the time of capture that the records carry.
    """
    spark, path = pages.sparkSession, path or job_dir(pages.sparkSession, "warc")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        utf8(payload).alias("utf8")) \
        .withColumns({"digest": F.sha1("utf8"), "size": F.octet_length("utf8").cast("long")})
    # Written first, so that the join splits a payload that very many pages share.
    shared = written(rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                     .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
                     .select(F.col("digest").alias("_digest"), "original"), "warc_originals")
    rows = rows.join(shared, F.col("digest") == F.col("_digest"), "left") \
        .withColumn("refers_to", F.when(F.coalesce(F.col("page_id") != F.col("original"), F.lit(True)), F.col("original"))) \
        .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("utf8")).alias("utf8"), "digest", "size",
                "refers_to")

    def run(batches):
        records = (record(i, u, p, d, n, r, date) for b in slices(batches, "utf8")
                   for i, u, p, d, n, r in zip(*(c.to_pylist() for c in b.columns)))
        for bundle in bundles(records):
            yield pa.RecordBatch.from_arrays([pa.array([bundle[:-1]], pa.binary())], ["bundle"])

    rows.mapInArrow(run, "bundle binary").select(F.col("bundle").cast("string").alias("value")).write \
        .option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", chr(SEEKABLE >> 24)).text(path)
    return path


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The record index of all bundles in ``path``. Stored payloads are checked against their digests."""
    def number(field: str | None):
        text = field[len("<urn:page:"):-1] if field else ""
        return int(text) if text else None

    def read(name: str, bundle: bytes):
        reader = zstandard.ZstdDecompressor()
        for frame, (at, size) in enumerate(frame_places(bundle)):
            for offset, fields, body in parse_records(reader.decompress(bundle[at:at + size])):
                http, payload = body.split(b"\r\n\r\n", 1)
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                yield (number(fields["WARC-Record-ID"]), int(http.rsplit(b": ", 1)[1]), digest, fields["WARC-Type"],
                       number(fields.get("WARC-Refers-To")), name, frame, offset)

    def run(batches):
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64()]
        names = [f.split()[0] for f in INDEX.split(", ")]
        for batch in slices(batches, "content"):
            for name, bundle in zip(*(c.to_pylist() for c in batch.columns)):
                if found := list(read(name, bundle)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path)
    return files.select("path", "content").mapInArrow(run, INDEX)
