"""The vector join against brute force, and archives written and read back."""

from __future__ import annotations

import hashlib

import numpy as np
import zstandard

from ledgerlens.llm import vectors, warc


def test_links_equal_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + random.normal(size=8) * 0.25 * (i % 3)).tolist()) for i in range(240)]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], []]
    table = spark.createDataFrame([*rows, *((1000 + i, v) for i, v in enumerate(odd))], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vectors.link_vectors(table).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    close = x @ x.T >= 0.9
    label = np.arange(len(x))
    for _ in range(20):
        label = np.array([label[row].min() for row in close])
    for i in range(240):
        assert (found[i].n_links, found[i].component_id) == (close[i].sum() - 1, label[i])
        assert found[i].kept == (label[i] == i)
    for i in range(len(odd)):
        assert (found[1000 + i].n_links, found[1000 + i].component_id, found[1000 + i].kept) == (0, 1000 + i, True)
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_blocks_of_any_size_find_the_same_links(spark, monkeypatch):
    random = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(random.normal(size=(400, 4)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    whole = sorted(map(tuple, vectors.link_vectors(table).collect()))
    monkeypatch.setattr(vectors, "BLOCK", 2)
    assert vectors.block_side(400, 32) == 28
    assert sorted(map(tuple, vectors.link_vectors(table).collect())) == whole
    assert sum(n for _, n, _, _ in whole) > 400


def test_copies_grow_with_the_square_root_of_the_rows():
    def copies(rows):
        return rows / vectors.block_side(rows, 64 * 8)

    assert copies(1_000_000) / copies(10_000) < 11
    assert vectors.block_side(10 ** 12, 64 * 8) * 64 * 8 <= vectors.BLOCK_BYTES


def test_every_length_of_vectors_has_its_links(spark):
    random = np.random.default_rng(4)
    vectors_of = {size: random.normal(size=(6, size)) for size in (3, 8, 5)}
    rows = [(100 * size + i, vectors_of[size][i % 6].tolist()) for size in vectors_of for i in range(size * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vectors.link_vectors(table, cosine=0.999999).collect()}
    for key, _ in rows:
        size, i = divmod(key, 100)
        assert (found[key].n_links, found[key].component_id, found[key].kept) == (size - 1, 100 * size + i % 6, i < 6)


def test_rows_without_an_id_link_with_nothing(spark):
    rows = [(None, [1.0, 2.0]), (None, [1.0, 2.0]), (5, [1.0, 2.0]), (3, [2.0, 4.0]), (None, [9.0, -1.0])]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(None, 0, None, True)] * 3 + [(5, 1, 3, False), (3, 1, 3, True)]))


def test_pages_come_back_from_the_archives(spark, tmp_path):
    same = "<p>" + "é" * 800
    pages = [(1, "http://a/ b", same), (2, None, same), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "x" * 600_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    path = warc.write_archives(table, str(tmp_path / "archives"))
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    for page, _, html in pages:
        data, row = (html or "").encode(), found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 2) if page == 1 else ("response", None))
    for file in (tmp_path / "archives").glob("*.txt"):
        data = file.read_bytes()
        plain = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
        at, size = warc.frame_places(data)[-1]
        assert plain.startswith(b"WARC/1.1") and plain.endswith(zstandard.decompress(data[at:at + size]))
