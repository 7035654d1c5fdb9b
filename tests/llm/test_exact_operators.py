"""Operators with whole-number or byte-exact results, against plain versions of their rules."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from daycast.llm import queries, repeated_strings, vector_codes, whitening

VECTORS = "vec_id long, embedding array<float>, label int, x string, code string"


def vectors(spark, count: int, size: int, seed: int = 5):
    """Made-up vectors with repeats, and rows that no code can have."""
    random = np.random.default_rng(seed)
    values = random.normal(size=(count, size)).astype(np.float32) * 0.2
    values[count // 2 :: 3] = values[0]
    rows = [(k * 3, v.tolist(), [None, 1, 2][k % 3], "x", "y") for k, v in enumerate(values)]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [1.0]]
    odd = [(1 + 3 * k, v, 1, "x", "y") for k, v in enumerate(odd)]
    return spark.createDataFrame([*rows, *odd], VECTORS), {k: v for k, v, *_ in rows}, {r[0]: r[2] for r in rows}


def plain_codes(values: dict, parts: int, entries: int, rounds: int):
    keys = sorted(values)
    rows = np.array([[int(np.floor(256 * float(c))) for c in values[k]] for k in keys]).reshape(len(keys), parts, -1)
    books = rows[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = ((rows[:, :, None] - books[None]) ** 2).sum(axis=3)
        near = distance.argmin(axis=2)
        if turn == rounds:
            return dict(zip(keys, near.tolist(), strict=True)), dict(zip(keys, distance.min(axis=2).sum(axis=1).tolist(), strict=True)), books
        for p in range(parts):
            for e in range(books.shape[1]):
                own = rows[near[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(axis=0) // len(own)


def test_codes_and_codebooks_are_those_of_plain_rounds(spark, scratch):
    frame, values, labels = vectors(spark, 300, 32)
    frame.write.parquet(f"{scratch}/embeddings.parquet")
    codes, errors, books = plain_codes(values, 16, 64, 2)
    by_label = Counter()
    for key, error in errors.items():
        by_label[labels[key]] += error
    digest = hashlib.sha256(",".join(str(c) for c in books.ravel()).encode()).hexdigest()
    expected = {k: ("".join(f"{c:02x}" for c in codes[k]), errors[k], by_label[labels[k]], digest) for k in values}
    assert {r[0]: tuple(r[1:]) for r in queries.compressed_embeddings(spark, scratch).collect()} == expected


def test_codes_of_few_and_no_vectors(spark):
    frame, values, _ = vectors(spark, 3, 6)
    coded, books = vector_codes.compress_vectors(frame, parts=3)
    assert books.shape == (3, 3, 2)
    assert {r.vec_id: r.error for r in coded.collect()} == dict.fromkeys(values, 0)
    assert vector_codes.compress_vectors(frame.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(frame, parts=4)


def test_nearest_entries_share_prefixes_and_settle_ties():
    random = np.random.default_rng(2)
    parts = np.unique(random.integers(-3, 4, (5000, 5)), axis=0)
    book = np.concatenate([random.integers(-3, 4, (20, 5)), [[0] * 5] * 2])
    distance = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    nearest, error = vector_codes.nearest_entries(parts, book)
    assert np.array_equal(nearest, distance.argmin(axis=1)) and np.array_equal(error, distance.min(axis=1))


def test_bit_planes_give_exact_products():
    x = np.random.default_rng(8).integers(-5000, 90, (1000, 7))
    x[:, 3] = 17
    sums, products = whitening.cross_products(x)
    assert np.array_equal(sums, x.sum(axis=0)) and np.array_equal(products, x.T @ x)


def test_whitened_vectors_follow_the_covariance(spark, scratch):
    frame, values, _ = vectors(spark, 400, 40)
    frame.write.parquet(f"{scratch}/embeddings.parquet")
    rows = queries.whitened_embeddings(spark, scratch).collect()
    keys = sorted(values)
    x = np.array([[int(np.floor(64 * float(c))) + 1_000_000 for c in values[k]] for k in keys])
    n, centred = len(keys), x - x.mean(axis=0)
    covariance = centred.T @ centred / n
    power, axes = np.linalg.eigh(covariance)
    power, axes = power[::-1][:32], axes[:, ::-1][:, :32]
    own = centred @ axes / np.sqrt(power)
    got = np.zeros((n, 32))
    for r in rows:
        got[keys.index(r.vec_id), r.component - 1] = r.whitened
    assert len(rows) == n * 32
    assert np.allclose(got * np.sign((got * own).sum(axis=0)), own, atol=1e-8)
    deviation = dict(zip(keys, ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist(), strict=True))
    assert all(r.n == n and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-9 for r in rows)
    assert np.allclose([r.explained for r in rows], [power[r.component - 1] / np.trace(covariance) for r in rows])


def test_whitening_of_equal_huge_and_no_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    equal = whitening.whiten(frame([(k, [0.5, 2.0]) for k in range(5)])).collect()
    assert [(r.whitened, r.deviation, r.identity_error) for r in equal] == [([], 0, 0.0)] * 5
    huge = whitening.whiten(frame([(None, [1e300, 0.0]), (2, [-1e300, 0.0]), (3, [0.0, 1.0])])).collect()
    assert len(huge) == 3 and all(len(r.whitened) == 2 and r.identity_error < 1e-9 for r in huge)
    assert whitening.whiten(frame([])).count() == 0


def plain_removal(texts: list[bytes], length: int):
    counts = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for k in range(len(text) - length + 1):
            if counts[text[k : k + length]] > 1:
                gone[k + 1 : k + 1 + length] = True
        edges = np.flatnonzero(np.diff(gone))
        yield [tuple(x) for x in edges.reshape(-1, 2).tolist()], bytes(c for c, g in zip(text, gone[1:], strict=False) if not g)


@pytest.mark.parametrize(("length", "bucket_ranges"), [(40, 1 << 14), (40, 2), (13, 3)])
def test_repeated_strings_are_those_of_a_plain_count(spark, length, bucket_ranges, monkeypatch):
    monkeypatch.setattr(repeated_strings, "_BLOCK", 512)
    random = np.random.default_rng(length)
    word = lambda n: "".join(random.choice(list("abcdefgh é"), n))
    passages = [word(k) for k in (30, 39, 40, 41, 60, 90, 200)]
    texts = [word(random.integers(0, 60)).join(random.choice(passages, 3)) + word(5) for _ in range(60)]
    texts += [passages[4][:-1] + "!", texts[0], "ab" * 300, "ab" * 19 + "a", "z" * 45, "xyz" * 11 + word(9), passages[6] * 2, "漢" * 30]
    texts += [None, "", "", word(3000), "q" * length, "v" * (length + 1)]
    rows = [(None if k % 9 == 0 else k // 2, t, "x", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, bucket string, text_hash int")
    cut = repeated_strings.remove_repeated_strings(docs, length, bucket_ranges)
    got = Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in cut.collect())
    raw = [(t or "").encode() for t in texts]
    expected = Counter(
        (r[0], len(t), tuple(spans), kept) for r, t, (spans, kept) in zip(rows, raw, plain_removal(raw, length), strict=True)
    )
    assert got == expected
    assert repeated_strings.remove_repeated_strings(docs.limit(0), length).count() == 0
