"""Text operators on small rows, against brute force, libraries and round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, fingerprints, language_model, packing, quality, secret_scan, simhash, toxicity


SCHEMA = "doc_id long, text string, source string, fingerprint string, component_id int"
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, copies, a repeated row, and columns named like results."""
    texts = [None, "", " \n", "one", prose(1), prose(1), prose(2), prose(3, 5000), "a<|endoftext|>b  c\n\n", "é́　x" * 9]
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA).repartition(3)


def test_bpe_equals_the_library_and_decodes_back(docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    tokens = bpe.encode_documents(docs, vocabulary)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = bpe.decode_documents(tokens, vocabulary).collect()
    assert len(found) == 11
    for row in found:
        assert row.token_ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.text == texts[row.doc_id]


def test_long_words_merge_alike(vocabulary):
    with open(vocabulary) as f:
        codec = bpe.BytePairCodec(f.read())
    for word in (b"ab" * 100, b"a" * 255, bytes(range(250))):
        assert codec.encode_word(word) == codec.encode_long_word(word)


def test_packing_places_every_token_once_and_fills_windows(docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    pieces = packing.pack_documents(docs, vocabulary, window=64, turn=16).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for i, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        mine = sorted((p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if p.doc_id == i)
        copies = 2 if i == 6 else 1
        assert sorted(t for _, part in mine for t in part) == sorted(ids * copies)
    windows = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert set([n for k, n in windows.items() if k < max(windows)]) == {64}


def test_sources_keep_their_share_at_any_point(spark):
    sizes = spark.createDataFrame([(i, "big" if i % 4 else "small", 100) for i in range(400)],
                                  "row_id long, source string, n_tokens long")
    rows = packing.schedule(sizes, window=512, turn=32).join(sizes, "row_id").collect()
    for end in (8, 20, 40):
        part = [r for r in rows if r.sequence_id < end]
        small = sum(r.length for r in part if r.source == "small")
        assert abs(small - 0.25 * end * 512) <= 3 * 32


def test_simhash_groups_equal_brute_force(docs, spark):
    near = spark.createDataFrame([(100 + i, prose(9, 400) + f" end{i}", None, None, None) for i in range(30)], SCHEMA)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs.unionByName(near)).collect()}
    ids = sorted(found)
    prints = np.array([found[i].fingerprint for i in ids], np.int64).view(np.uint64)
    close, label = np.bitwise_count(prints[:, None] ^ prints) <= 3, np.arange(len(ids))
    for _ in ids:
        label = np.array([label[row].min() for row in close])
    assert [found[i].component_id for i in ids] == [ids[k] for k in label]
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({found[i].component_id for i in ids if i < 100})


def test_large_shards_are_split_without_losing_links(spark):
    prints = spark.createDataFrame([((1 << k) - 1,) for k in range(50)], "fingerprint long")
    links = simhash.fingerprint_links(prints, shard=4).collect()
    group = {(1 << k) - 1: k for k in range(50)}
    for _ in range(60):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert set(group.values()) == {0}


def test_tree_searches_find_every_pair_within_the_radius():
    """Shards of several sizes, with pairs that differ in the highest bit."""
    random = np.random.default_rng(5)
    shards = []
    for size in (1, 2, 700, 3):
        points = random.integers(0, 1 << 64, size, np.uint64)
        flipped = np.uint64(1) << random.integers(0, 64, size, np.uint64)
        shards.append(np.unique(np.concatenate([points, points ^ flipped, points ^ np.uint64(1 << 63)])))
    points, starts = np.concatenate(shards), np.cumsum([0, *map(len, shards[:-1])])
    shard = np.repeat(np.arange(4), list(map(len, shards)))
    trees = simhash.BkTrees(points, starts)
    found = {(int(a), int(b)) for pair in trees.near(np.arange(len(points)), 3) for a, b in zip(*pair)}
    close = (np.bitwise_count(points[:, None] ^ points) <= 3) & (shard[:, None] == shard)
    assert found == set(map(tuple, np.argwhere(close).tolist()))
    assert len(trees.child) == len(points) - len(starts)

    ends, first = simhash.shard_links(points.view(np.int64), starts, 3)
    label = np.arange(len(points))
    for _ in range(6):
        label = np.array([label[row].min() for row in close])
    expected = {i: k for i, k in enumerate(label.tolist()) if i != k}
    assert dict(zip(ends.tolist(), first.tolist())) == expected


def test_fingerprints_apart_in_the_highest_bit_are_linked(spark):
    prints = spark.createDataFrame([(1 - (1 << 63),), (3,)], "fingerprint long")
    assert {tuple(sorted(r)) for r in simhash.fingerprint_links(prints).collect()} == {(1 - (1 << 63), 3)}


def test_fingerprints_estimate_likeness_and_merge():
    a, b = [f"a{i}" for i in range(3000)], [f"b{i}" for i in range(3000)]
    whole, half = " ".join(a).encode(), " ".join(a[:1500] + b[:1500]).encode()
    x, y = fingerprints.sketch(whole), fingerprints.sketch(half)
    assert abs(fingerprints.resemblance(x, y) - 1 / 3) < 0.15
    assert abs(fingerprints.containment(x, y) - 1 / 2) < 0.2
    assert abs(fingerprints.distinct_shingles(x) / 3000 - 1) < 0.3
    assert fingerprints.resemblance(x, x) == 1 and len(fingerprints.sketch(b" ")) == 0
    assert (fingerprints.from_text(fingerprints.to_text(x)) == x).all()


def test_edits_use_the_next_document(docs):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()))
    found = sorted(fingerprints.compare_with_edits(docs).collect(), key=lambda r: r.doc_id)
    for i, (row, (key, text)) in enumerate(zip(found, rows)):
        half, after = len(text) // 2, rows[(i + 1) % len(rows)][1]
        edited = text[:len(text) - half] + after[:half]
        assert (row.doc_id, row.n_chars, row.edited_sha256) == (key, len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_secrets_below_layers_are_mapped_back():
    # All credentials here are made up for the test.
    plain = 'password = "hunter2hunter2"'
    packed = base64.b64encode(zlib.compress(f"note {plain}".encode())).decode()
    twice = base64.b64encode(packed.encode()).decode()
    for hidden in (packed, twice, plain.replace("=", "%3D"), "\\u0074oken=abcdefgh12"):
        base, spans = secret_scan.find_secrets(f"before {hidden} after")
        assert base == [] and len(spans) == 1
        assert 7 <= spans[0][0] < spans[0][1] <= 7 + len(hidden)
    assert secret_scan.find_secrets("token: secret: abcdefgh")[0] == []
    assert secret_scan.redact(f"x {plain} y") == 'x [secret]" y'
    assert secret_scan.find_secrets("")[1] == []


def test_secrets_under_mixed_encodings():
    # All credentials here are made up for the test.
    half = "password%3DbXkgc2VjcmV0IHdvcmRzIQ=="
    assert secret_scan.redact(f"a {half} b") == "a [secret] b"
    noise = " ".join(hashlib.sha256(bytes([i])).hexdigest()[:9] for i in range(90))
    packed = base64.b64encode(zlib.compress(f"{noise} token=hunter2hunter2".encode())).decode()
    quoted = quote(packed, safe="")
    assert "%2B" in quoted and "%2F" in quoted
    assert secret_scan.redact(f"a {quoted} b") == "a [secret] b"
    # Undoing the escape first would join the path and the base64 behind it.
    path = "x%2F" + base64.b64encode(b"token=hunter2hunter2").decode()
    assert secret_scan.redact(path) == "x%2F[secret]"


def test_secrets_in_wrapped_and_short_base64():
    # All credentials here are made up for the test.
    assert secret_scan.redact(base64.b64encode(b"token=12345678").decode()) == "[secret]"
    noise = " ".join(hashlib.sha256(bytes([i])).hexdigest()[:9] for i in range(20))
    plain = f"{noise} token=hunter2hunter2 {noise}".encode()
    for data in (plain, zlib.compress(plain)):
        body = base64.b64encode(data).decode()
        for width in (10, 64, 76):
            for end in ("\n", "\r\n", "\n  "):
                lines = end.join(body[i:i + width] for i in range(0, len(body), width))
                assert secret_scan.redact(f"the key\n{lines}\nand more") in ("the key\n[secret]\nand more", "the key\n[secret] more")
        first = end.join([body[:50], *(body[i:i + 76] for i in range(50, len(body), 76))])
        assert secret_scan.redact(f"data: {first}.") == "data: [secret]."


def test_secrets_beside_odd_characters():
    # All credentials here are made up for the test.
    secret = "token=hunter2hunter2"
    odd = [f"{c} {secret} {c}".encode() for c in "\xa0\u3000\ufeff\xad\u200d\x1b\0"]
    for data in [*odd, b"\xff\xfe\x80 " + secret.encode(), *(f"Gr\xfc\xdfe \u4e2d {secret}".encode(c) for c in ("utf-16", "utf-16-le", "utf-16-be"))]:
        for hidden in (data, zlib.compress(data)):
            assert secret_scan.redact(f"a {base64.b64encode(hidden).decode()} b") == "a [secret] b"
        assert "[secret]" in secret_scan.redact("".join(f"%{b:02X}" for b in data))
    # A long name is not base64, though it looks like it.
    value = base64.b64encode(b': "hunter2hunter2"').decode()
    assert "[secret]" in secret_scan.redact(f"production_database_api_key {value}")


def test_language_model_equals_direct_counts(docs):
    learn = F.col("doc_id") != 4
    found = {r.doc_id: r for r in language_model.score_documents(docs.dropDuplicates(), learn, prior=5.0).collect()}
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), b"\n"] for r in docs.collect()}
    words, pairs = {}, {}
    for i, t in texts.items():
        if i != 4:
            for a, b in zip([b"\n", *t], t):
                words[b] = words.get(b, 0) + 1
                pairs[a, b] = pairs.get((a, b), 0) + 1
    n = sum(words.values())
    for i, t in texts.items():
        p = [(words.get(w, 0) + 0.1) / (n + 0.1 * (len(words) + 1)) for w in t]
        score = sum(np.log10((pairs.get((a, b), 0) + 5 * q) / (words.get(a, 0) + 5)) for a, b, q in zip([b"\n", *t], t, p))
        assert found[i].train_tokens == n and found[i].n_tokens == len(t)
        assert found[i].base_score == pytest.approx(np.log10(p).sum()) and found[i].score == pytest.approx(score)


def test_classifiers_learn_from_labels_and_keep_columns(spark):
    rows = [(i, prose(i) + (" vileword nasty" if i % 5 == 0 else "") if i % 4 else "x!! " * 50, "s", None, None)
            for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int("vileword" in rows[i][1])) for i in range(0, 400)],
                                   "doc_id long, quality int, toxic int")
    train = F.col("doc_id") % 3 > 0
    good = quality.train(docs, labels, train)
    bad = toxicity.train(docs, labels, train)
    held = [r for r in rows if r[0] % 3 == 0]
    texts = [r[1].encode() for r in held]
    assert ((good.score(texts) >= 0.3) == [r[0] % 4 > 0 for r in held]).mean() > 0.97
    assert ((bad.score(texts) >= 0.3) == ["vileword" in r[1] for r in held]).mean() > 0.97
    kept = toxicity.drop_toxic(quality.keep_good(docs, good), bad)
    assert kept.columns == docs.columns
    spans = {r.doc_id: r.spans for r in toxicity.toxic_spans(docs, bad).collect()}
    text = rows[5][1]
    assert any(text[s.start:s.end] == "vileword" for s in spans[5]) and spans[None] == []
    nothing = quality.train(docs, labels.limit(0))
    assert len(quality.score_quality(docs, nothing).collect()) == 401


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(none, vocabulary).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert fingerprints.compare_with_edits(none).count() == 0
    assert language_model.score_documents(none, F.lit(True)).count() == 0
    assert secret_scan.scan_documents(none).count() == 0
    assert bpe.encode_documents(none, vocabulary).count() == 0


def test_clean_texts_of_all_ids_teach_toxic_words():
    # Made-up words: the toxic one shares its beginning with clean words of the later texts only.
    random = np.random.default_rng(5)
    early, late = [f"aa{i}" for i in range(300)], [*(f"bb{i}" for i in range(300)), *["grimaldi"] * 12]
    texts = [" ".join(random.choice(early if i < 400 else late, 40)) for i in range(800)]
    toxic = np.zeros(800)
    for i in range(0, 400, 4):
        texts[i] += " grimwort"
        toxic[i] = 1
    model = toxicity.fit([t.encode() for t in texts], toxic)
    assert model.word_score(b"grimwort") > 0 > -4 > model.word_score(b"grimaldi")


def test_toxic_spans_do_not_depend_on_their_place():
    random = np.random.default_rng(6)
    words = [f"w{i}".encode() for i in range(500)]
    model = toxicity.ConditionalRandomField(np.zeros(toxicity.BUCKETS), steps=np.array([[0.0, -2.0], [-1.5, 3.0]]))
    model.known = dict(zip(words, random.normal(-1, 2, len(words)).tolist()))
    texts = [random.choice(words, n).tolist() for n in (0, 1, 63, 64, 65, 128, 200, 1000, 5)]
    found, counts = model.tag([b" ".join(t) for t in texts])
    assert counts.tolist() == list(map(len, texts))
    for text, here in zip(texts, np.split(found, np.cumsum(counts)[:-1])):
        # The text as one chain, in plain probabilities; a clean word follows it.
        odds, step = [np.array([1, np.exp(model.known[w])]) for w in text], np.exp(model.steps)
        forward, backward = [np.ones(2)], [step[:, 0]]
        for x in odds[:-1]:
            forward.append((forward[-1] * x) @ step / (forward[-1] * x).sum())
        for x in odds[:0:-1]:
            backward.append(step @ (x * backward[-1]) / (x * backward[-1]).sum())
        for p, f, x, b in zip(here, forward, odds, backward[::-1]):
            assert abs(p - (f * x * b)[1] / (f * x * b).sum()) < 1e-9


def test_quality_may_depend_on_metadata(spark):
    rows = [(i, prose(i % 7), None if i % 2 else "forum") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    model = quality.train(docs, docs.selectExpr("doc_id", "int(source is null) quality"), metadata=["source"])
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in scores) and len(scores) == 200
    kept = quality.keep_good(docs, model, 0.5)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(1, 200, 2))
