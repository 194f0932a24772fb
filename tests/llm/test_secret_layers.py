"""Secrets below hostile and unusual layers. All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import random
import re
import time
from itertools import pairwise

import zstandard

from ledgerlens.llm import secret_scan

SECRET = b"token=hunter2hunter2"


def hidden(data: bytes) -> str:
    return f"a {base64.b64encode(data).decode()} b"


def test_every_member_and_frame_is_read():
    zstd = zstandard.ZstdCompressor()
    for pack in (gzip.compress, zstd.compress):
        for data in (pack(b"x") + pack(SECRET), pack(pack(SECRET)), pack(b"x" * 5_000_000) + pack(SECRET), pack(b"x") + b" " + SECRET):
            assert secret_scan.redact(hidden(data)) == "a [secret] b"
        assert secret_scan.redact("a " + "".join(f"%{c:02x}" for c in pack(SECRET)) + " b") == "a [secret] b"


def test_layers_of_any_size_are_scanned_to_their_end():
    filler = b"lorem ipsum\n" * 20_000_000
    for end in (b"", SECRET):
        text = hidden(zstandard.ZstdCompressor().compress(filler + end))
        assert (secret_scan.redact(text) == "a [secret] b") == bool(end)
    # A secret that lies across the border of two pieces.
    for shift in range(0, 24, 5):
        text = b"\n" * (secret_scan.PIECE - shift) + SECRET + b"\n" * 3_000_000
        assert secret_scan.redact(hidden(gzip.compress(text))) == "a [secret] b"


def test_a_layer_gives_the_same_whatever_its_size():
    """Secrets that go on outside the layer, in long encoded runs and below further compression; all made up for the test."""
    random.seed(2)
    noise = random.randbytes(1_500_000)
    run = base64.b64encode(b"lorem, ipsum; " * 80_000 + SECRET + b" dolor")
    for filler in (b"", b"lorem ipsum, dolor\n" * 200_000):
        value = base64.b64encode(gzip.compress(filler + b"(token")).decode()
        assert secret_scan.redact(f"a {value}%3Dhunter2hunter2 b") == "a [secret] b"
        assert secret_scan.redact(hidden(gzip.compress(filler + b" " + run + b" " + filler))) == "a [secret] b"
        packed = gzip.compress((noise if filler else b"") + b"\n\n" + SECRET)
        assert secret_scan.redact(hidden(gzip.compress(packed))) == "a [secret] b"
        text = hidden(gzip.compress(filler + b"nothing here"))
        assert secret_scan.redact(text) == text


def test_deeply_nested_escapes_take_little_time():
    began = time.perf_counter()
    for run in ("%" + "25" * 50_000 + "3D", "\\" + "u005c" * 20_000 + "u003d"):
        assert secret_scan.redact(f"x token{run}hunter2hunter2 y") == "x [secret] y"
    assert time.perf_counter() - began < 10


def test_plain_spans_equal_those_of_the_patterns():
    random.seed(1)
    bits = ["password", "Secret", "API_KEY", "apikey", "token", "=", ": ", "'", '"', " ", "AKIA", "ABCDEFGHIJ12", "deadbeef" * 4, "0f", "x-y.z/w=",
            "é", "\n", "AKIAKIA", "tokentoken"]
    plain = {"assign": (re.compile(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
                                   r"""[aA][pP][iI]_?[kK][eE][yY]))["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
             "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16), "hex": (re.compile("[0-9a-f]+"), 0, 32)}
    for _ in range(3000):
        text = "".join(random.choices(bits, k=random.randrange(14)))
        expected = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, group, least)) in enumerate(plain.items())
                    for m in pattern.finditer(text) if len(m[group]) >= least]
        base, spans = secret_scan.find_secrets(text)
        assert base == [(start, end, kind) for start, _, end, kind in sorted(expected)]
        assert set(base) <= set(spans) and all(a[0] <= b[0] for a, b in pairwise(spans))
