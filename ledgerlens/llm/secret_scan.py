"""Finds secrets in whole texts, also below layers of encoding.

A text is scanned, then its encoded runs are replaced by what they stand for,
and the new text joins the worklist. Escapes (URL and Unicode) and base64, with
compressed data inside it, are undone separately: a secret may show only while
one of them still stands, and base64 may be whole only without its escapes. The
worklist ends when no layer has anything new to unwrap. Each layer remembers
where its replaced runs lay, so spans are reported as places in the original text.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import map_texts, slices

#: Kinds of secrets in the order in which spans at one place are listed:
#: the pattern, the group whose length counts, and the least length.
KINDS = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
#: Runs that may stand for other text are groups: escaped bytes, escaped characters, either of them, and base64,
#: which never starts inside an escape.
#: An escaped escape sign may be escaped again and again; of three levels or more, one step undoes half.
URL = re.compile(r"(%(?:25){3,}(?=[0-9A-Fa-f]{2})|(?:%[0-9A-Fa-f]{2})+)")
UNICODE = re.compile(r"(\\(?:u005[Cc]){3,}(?=u[0-9A-Fa-f]{4})|(?:\\u[0-9A-Fa-f]{4})+)")
NESTED = re.compile(r"%(?:25){3,}|\\(?:u005[Cc]){3,}")
ESCAPES = re.compile(f"{URL.pattern}|{UNICODE.pattern}")
BASE64 = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|([A-Za-z0-9+/_-]{19,}={0,2})")
#: Base64 that goes on over line breaks, at any width.
WRAPPED = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|"
                     r"(?:(?<![A-Za-z0-9+/_-])|(?<=%[0-9A-Fa-f]{2})|(?<=\\u[0-9A-Fa-f]{4}))"
                     r"([A-Za-z0-9+/_-]++(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++)+={0,2})")
#: The shortest secret, ``token=`` and eight characters, has so many characters in base64, without padding.
LEAST = 19
#: ASCII characters in UTF-16, of either byte order.
WIDE = re.compile(rb"(?:[\x01-\x7f]\x00){4,}|(?:\x00[\x01-\x7f]){4,}")
#: Compressed layers are read in pieces of at least so many bytes.
PIECE = 1 << 20
#: Places that no secret and no encoded run crosses, in this text or below its layers: signs that neither can hold, blank
#: lines, and a blank before two words that are too short to be a value or base64.
BREAK = re.compile(rb"[!#$&()*,;<>?@\[\]^`{|}~]\0?|\0\0+|\n[ \t]*\r?\n|(?<=[^\s]) (?=[A-Za-z]{1,7}\s[A-Za-z]{1,7} )")
#: What stands for the secrets of a kind that lie inside a compressed layer.
STAND_INS = {"assign": "token=" + "x" * 8, "access": "AKIA" + "X" * 12, "hex": "0" * 32}

Span = tuple[int, int, str]
#: Encoded runs as (start, end, what they stand for).
Runs = list[tuple[int, int, str]]


def scan(text: str) -> list[Span]:
    """Leftmost matches per kind that do not overlap, without those that are too short."""
    found = []
    for kind, pattern in PATTERNS.items():
        _, group, least = KINDS[kind]
        found += [(*m.span(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


#: The same matches as in KINDS; where only the length decides, the pattern asks for it and so skips faster.
PATTERNS = {"assign": re.compile(KINDS["assign"][0]), "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
            "hex": re.compile(r"[0-9a-f]{32,}")}


def is_packed(data: bytes) -> bool:
    """Whether data starts like gzip, zlib or Zstandard."""
    return data[:2] == b"\x1f\x8b" or data[:4] == b"\x28\xb5\x2f\xfd" \
        or data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0


def unpacked(data: bytes) -> Iterator[bytes]:
    """Compressed data piece by piece, one member or frame after the other. Data that turns out to be
    broken, and what follows the last member, comes as it is."""
    try:
        if data[:1] == b"\x28":
            reader = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True)
            while out := reader.read(PIECE):
                yield out
            return
        while is_packed(data):
            packed, rest = zlib.decompressobj(47), data
            while not packed.eof:
                out, rest = packed.decompress(rest, PIECE), packed.unconsumed_tail
                if not out and not rest:
                    return
                yield out
            data = packed.unused_data
    except (zlib.error, zstandard.ZstdError):
        pass
    yield data


def last_break(part: bytes) -> int:
    """The end of the last break, 0 without one. Most lie near the end of the part."""
    for start in (max(0, len(part) - 4096), 0):
        if ends := [m.end() for m in BREAK.finditer(part, start)]:
            return ends[-1]
    return 0


def cut(parts: Iterable[bytes]) -> Iterator[bytes]:
    """The same bytes in pieces that end at a break, so that what is found in each is all that the whole holds.
    A piece goes on for as long as there is no break."""
    held, size = [], 0
    for part in parts:
        end = last_break(part) if size + len(part) >= PIECE else 0
        if end:
            yield b"".join([*held, part[:end]])
            held, size, part = [], 0, part[end:]
        held.append(part)
        size += len(part)
    yield b"".join(held)


def unpack(data: bytes) -> str:
    """The text of data, out of all compressed layers around it.

    The text around a layer can only go on in its first and last piece. Those between them are not held: for the
    secrets found there, one of each kind stands in the text, because any of them marks the whole run that holds the layer.
    """
    met = set()
    while is_packed(data) and data not in met:
        met.add(data)
        pieces = cut(unpacked(data))
        first = next(pieces)
        if not is_packed(first):
            return "\n\n".join([as_text(first), *rest(pieces)])
        data = b"".join([first, *pieces])
    return as_text(data)


def rest(pieces: Iterator[bytes]) -> list[str]:
    """A secret for each kind that the pieces before the last one hold, and the last piece. Equal pieces are scanned once."""
    found, met, last = set(), set(), next(pieces, None)
    if last is None:
        return []
    for piece in pieces:
        key = xxhash.xxh3_128_digest(last)
        if key not in met and len(found) < len(KINDS):
            met.add(key)
            found.update(kind for _, _, kind in find_secrets(as_text(last))[1])
        last = piece
    return [*(STAND_INS[kind] for kind in KINDS if kind in found), as_text(last)]


def as_text(data: bytes) -> str:
    """Bytes as text, whatever they hold. ASCII letters in UTF-16 count as such, so names and secrets stay readable."""
    return WIDE.sub(lambda run: run[0].replace(b"\0", b""), data).decode("utf-8", "replace")


def plain(run: str) -> str:
    """What an encoded run stands for."""
    if NESTED.fullmatch(run):
        level = 2 if run[0] == "%" else 5
        return run[:1 + len(run) // level // 2 * level]
    if run[0] == "%":
        return unpack(bytes.fromhex(run.replace("%", "")))
    if run[0] == "\\":
        return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1:  # one sign alone holds no byte
        body = body[:-1]
    return unpack(base64.b64decode(body + "=" * (-len(body) % 4)))


def is_text(new: str) -> bool:
    return "\ufffd" not in new and all(c.isprintable() or c in "\t\r\n" for c in new)


def single(text: str, encoded: re.Pattern) -> Runs:
    """The runs of one encoding, each within its line."""
    return [(*run.span(), plain(run[0])) for run in encoded.finditer(text) if run.lastindex]


def wrapped(text: str) -> tuple[Runs, Runs]:
    """Base64 over several lines, read in two ways: all lines as one, as when a name before
    it shortens the first line, and each block of equally long lines with a shorter last
    one, as when words stand on the lines around it."""
    whole, blocks = [], []
    for run in WRAPPED.finditer(text):
        if not run.lastindex:
            continue
        lines = [(run.start() + m.start(), run.start() + m.end()) for m in re.finditer(r"\S+", run[0])]
        if sum(end - start for start, end in lines) < LEAST:
            continue
        parts, width = [], 0
        for start, end in lines:
            size = end - start
            if not parts or size > width or parts[-1][-1][1] - parts[-1][-1][0] < width:
                parts.append([])
                width = size
            parts[-1].append((start, end))
        for out, groups in ((whole, [lines]), (blocks, parts)):
            for group in groups:
                body = "".join(text[start:end] for start, end in group)
                if len(body) >= LEAST:
                    out.append((group[0][0], group[-1][1], plain(body)))
    return whole, blocks


def readings(text: str, escapes: re.Pattern) -> Iterator[Runs]:
    """Sets of runs, each to be replaced together."""
    yield single(text, escapes)
    runs = single(text, BASE64)
    yield runs
    # Long names look like base64 too; they stay where only what turns into clean text is replaced.
    yield [run for run in runs if is_text(run[2])]
    if "\n" in text:
        yield from wrapped(text)


def unwrap(text: str, found: Runs) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text with the found runs replaced, and the replaced runs as
    (start, end) here and (start, end) in the text before."""
    out, runs, done, size = [], [], 0, 0
    for start, end, new in found:
        size += start - done
        out += [text[done:start], new]
        runs.append((size, size + len(new), start, end))
        size, done = size + len(new), end
    return "".join([*out, text[done:]]), runs


def place_before(start: int, end: int, runs: list[tuple[int, int, int, int]]) -> tuple[int, int]:
    """A span of an unwrapped text as a span of the text before; a replaced run counts whole."""
    def last(at):
        return runs[i - 1] if (i := bisect_right(runs, at, key=lambda r: r[0])) else (0, 0, 0, 0)

    run = last(start)
    first = run[2] if start < run[1] else run[3] + start - run[1]
    run = last(end - 1)
    return first, run[3] if end <= run[1] else run[3] + end - run[1]


def place_in_text(span: Span, way: tuple | None) -> Span:
    """A span of a layer as a span of the original text; ``way`` holds the replaced runs, last layer first."""
    start, end, kind = span
    while way:
        runs, way = way
        start, end = place_before(start, end, runs)
    return start, end, kind


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Spans ``(start, end, kind)`` found in the text itself, and all with those of deeper layers."""
    order = list(KINDS).index
    base = sorted(scan(text), key=lambda s: (s[0], order(s[2])))
    found, scanned = set(base), {text}
    for escapes in (ESCAPES, URL, UNICODE):
        todo, seen = [(text, None)], {text}
        while todo:
            layer, way = todo.pop()
            for runs in readings(layer, escapes):
                new, runs = unwrap(layer, runs)
                if not runs or new in seen:
                    continue
                seen.add(new)
                todo.append((new, (runs, way)))
                if new not in scanned:
                    scanned.add(new)
                    found.update(place_in_text(span, (runs, way)) for span in scan(new))
        # Only where both kinds of escapes occur can undoing one of them show anything else.
        if not all(any(map(kind.search, seen)) for kind in (URL, UNICODE)):
            break
    return base, sorted(found, key=lambda s: (s[0], order(s[2]), s[1]))


def scan_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans, base_spans`` of every row: arrays of ``(kind, start, end)`` in
    code points, the end not included. Null texts count as empty and have no spans."""
    def work(batch):
        found = [find_secrets(t.decode("utf-8", "replace")) for t in batch.column("utf8").to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        spans = [pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in f[i]] for f in found], kind) for i in (1, 0)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *spans], ["doc_id", "spans", "base_spans"])

    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    kind = docs.schema[doc_id].dataType.simpleString()
    return map_texts(docs, {"doc_id": F.col(doc_id)}, work, f"doc_id {kind}, spans {span}, base_spans {span}", text)


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every found span, overlapping ones as one, replaced by ``mark``."""
    out, done = [], 0
    for start, end, _ in find_secrets(text)[1]:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_documents(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """All rows with their secrets replaced; ``length``, if there, follows a changed text. Null and empty texts stay as they are."""
    def run(batches):
        for batch in slices(batches, text):
            old = batch.column(text).to_pylist()
            new = [t and redact(t) for t in old]
            batch = batch.set_column(batch.schema.get_field_index(text), text, pa.array(new, batch.column(text).type))
            if length in batch.schema.names:
                sizes = [n if a == b else len(b) for a, b, n in zip(old, new, batch.column(length).to_pylist())]
                batch = batch.set_column(batch.schema.get_field_index(length), length,
                                         pa.array(sizes, batch.column(length).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)
