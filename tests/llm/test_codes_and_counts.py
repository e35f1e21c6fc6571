"""Whitened vectors, vector codes and token counts against plain versions."""

from __future__ import annotations

import os
from hashlib import sha256
from math import comb
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillroll.llm import token_counts, vector_codes, whitening

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    """300 vectors of 32 entries, some repeated, and odd rows that the operators leave out."""
    draw = np.random.default_rng(8)
    rows = [(int(i), (draw.standard_normal(32) * np.linspace(0.1, 0.4, 32)).tolist(), int(i) % 3 or None) for i in draw.permutation(300)]
    rows += rows[:20]
    odd = [(900, None, 1), (901, [float("nan")] * 32, 1), (902, [None] + rows[0][1][1:], 1), (903, [float("-inf")] * 32, 0), (904, [1.0] * 16, 0), (905, [], 0)]
    return spark.createDataFrame(rows + odd, VECTORS)


def usable_rows(vectors):
    return [r for r in vectors.collect() if r.vec_id < 900]


# --------------------------------------------------------------------------- whitening


def test_characteristic_polynomial_and_roots(spark):
    matrix = np.diag([5, 5, 3, 0, 2]).astype(object)
    turn = np.array([[1, 2, 0, 0, 0], [0, 1, 0, 3, 0], [0, 0, 1, 0, 0], [0, 0, 0, 1, 1], [0, 0, 0, 0, 1]], object)
    mixed = turn.T @ matrix @ turn
    for m in (matrix, mixed):
        found = whitening.characteristic_polynomial(spark, m)
        assert np.array(found, float) == pytest.approx(np.poly(m.astype(float))[::-1])
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    roots = [(root / 2**bits, times) for root, bits, times in whitening.largest_roots(polynomial, 9)]
    assert [times for _, times in roots] == [2, 1, 1] and [root for root, _ in roots] == pytest.approx([5, 3, 2])
    # (x - 1)^40 and a root that differs from another by a billionth of a billionth.
    assert [times for *_, times in whitening.largest_roots([(-1) ** (40 - k) * comb(40, k) for k in range(41)], 1)] == [40]
    near = 10**18
    assert [times for *_, times in whitening.largest_roots([near * (near + 1), -(2 * near + 1), 1], 2)] == [1, 1]


def test_products_of_wide_numbers_are_exact():
    for size in (3, 10**6, 10**9):
        rows = np.random.default_rng(size).integers(-size, size, (700, 4))
        assert (whitening.products(rows.astype(float)) == rows.astype(object).T @ rows.astype(object)).all()


def test_whitened_vectors(spark, vectors):
    rows = usable_rows(vectors)
    x = np.floor(64 * np.array([r.embedding for r in rows], float)).astype(int) + 1000
    centred = x - x.mean(axis=0)
    variance, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ directions / np.sqrt(variance))[:, ::-1][:, :10]
    found = whitening.whiten(vectors.withColumn("n", F.lit("x")), components=10, offset=1000).collect()
    key = sorted(range(len(rows)), key=lambda i: (rows[i].vec_id, rows[i].embedding))
    found.sort(key=lambda r: r.vec_id)
    got = np.array([r.whitened for r in found])
    signs = np.sign((got * expected[key]).sum(axis=0))
    assert got * signs == pytest.approx(expected[key], abs=1e-9)
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [r.deviation for r in found] == deviation[key].tolist()
    assert found[0].explained == pytest.approx((variance[::-1] / variance.sum())[:10])
    assert all(r.n == len(x) and r.identity_error < 1e-9 for r in found)


def test_equal_directions_and_few_vectors(spark):
    # Four corners of a square vary equally in two directions and not at all in the third.
    corners = spark.createDataFrame([(i, [float(i // 2), float(i % 2), 7.0], 0) for i in range(4)], VECTORS)
    found = whitening.whiten(corners).collect()
    assert all(len(r.whitened) == 2 and r.explained == [0.5, 0.5] and r.identity_error < 1e-12 for r in found) and len(found) == 4
    alone = whitening.whiten(corners.limit(1)).collect()
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in alone] == [(1, 0, [], None)]
    assert whitening.whiten(corners.limit(0)).collect() == []


# --------------------------------------------------------------------------- vector codes


def plain_codes(rows, parts: int, size: int, rounds: int):
    """Codes, errors and the codebooks' numbers, each part compared with every entry."""
    x = np.floor(256 * np.array([r.embedding for r in rows], float)).astype(int).reshape(len(rows), parts, -1)
    order = sorted(range(len(rows)), key=lambda i: (rows[i].vec_id, rows[i].embedding))
    books = x[order[:size]].copy()
    for step in range(rounds + 1):
        apart = ((x[:, None] - books) ** 2).sum(axis=3)
        places = apart.argmin(axis=1)
        if step < rounds:
            for part in range(parts):
                for place in range(len(books)):
                    own = x[places[:, part] == place, part]
                    if len(own):
                        books[place, part] = own.sum(axis=0) // len(own)
    return places, apart.min(axis=1).sum(axis=1), books.swapaxes(0, 1)


@pytest.mark.parametrize("size", [1, 40, 256])
def test_codes_equal_plain_search(spark, vectors, size):
    rows = usable_rows(vectors)
    places, errors, numbers = plain_codes(rows, 8, size, 2)
    codes, books = vector_codes.compress(vectors.withColumn("code", F.lit(1)), parts=8, size=size)
    expected = sorted((r.vec_id, bytes(place.tolist()), error) for r, place, error in zip(rows, places, errors))
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == expected
    assert books.digest() == sha256(",".join(map(str, numbers.ravel())).encode()).hexdigest()


def test_tree_finds_the_first_of_equally_near_entries():
    draw = np.random.default_rng(2)
    for spread in (2, 5, 1000):
        codebook, parts = draw.integers(-spread, spread, (150, 3)), draw.integers(-spread, spread, (2000, 3))
        apart = vector_codes.squared(parts, codebook)
        place, distance = vector_codes.nearest_entries(vector_codes.build_tree(codebook), codebook, parts)
        assert (place == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_codes_of_odd_tables(vectors):
    codes, books = vector_codes.compress(vectors.where("vec_id > 900 and vec_id < 904"))
    assert codes.collect() == [] and books is None
    with pytest.raises(ValueError):
        vector_codes.compress(vectors, parts=5)


# --------------------------------------------------------------------------- token counts


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(Path(TOKENIZER).read_text(encoding="utf-8"), token_counts.unknown_letters())


def test_every_prefix_has_the_library_count(library, counter):
    draw = np.random.default_rng(6)
    # Made-up texts from parts that merge, split or stand for themselves in unusual ways.
    parts = ["a", "aa", "b", " ", "  ", "\n", "\t", "'", "'re", "'ll", "'s", "12", "=", "==", "é", "日本", "😀", "́", " ", "\U00010940", "the", "ing", "<|", "<|endoftext|>"]
    texts = ["".join(draw.choice(parts, draw.integers(0, 10))) for _ in range(600)] + [c * 150 for c in "a= \n0é"]
    for text in texts:
        expected = [len(e.ids) for e in library.encode_batch([text[:n] for n in range(len(text) + 1)], add_special_tokens=False)]
        assert counter.prefix_counts(text).tolist() == expected, text


def test_words_are_split_as_in_the_library(library, counter):
    for code in [*range(0xD800), *range(0xE000, 0x20000)]:
        text = f"a{chr(code)}1 {chr(code)}{chr(code)}! "
        split = counter.split_unknown if counter.unknown.search(text) else counter.split
        if code % 7 == 0 or counter.unknown.search(text):
            assert [m.span() for m in split.finditer(text)] == [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)], hex(code)


def test_long_texts_are_counted_in_stretches(library, counter, monkeypatch):
    monkeypatch.setattr(token_counts, "STRETCH", 50)
    text = "the old  mill's wheel, 1234 turns \n\n a day; " * 40 + "x" * 300
    assert counter.prefix_counts(text)[-1] == len(library.encode(text, add_special_tokens=False).ids)
