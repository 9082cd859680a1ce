"""Likeness of books over made-up word counts: the same result however books are dealt into blocks."""

import random

import numpy as np
import pyarrow as pa

from tessera.operators import likeness
from tessera.operators.likeness import block_count, likely_authors, similar_books


def counts(spark, books=30):
    draw = random.Random(6)
    rows = [(b, f"w{w}", draw.randint(1, 9)) for b in range(books) for w in draw.sample(range(60), 25)]
    return spark.createDataFrame([*rows, (books, "alone", 3)], "book_id long, token string, n long")


def test_blocks_do_not_change_similar_books(spark):
    found = {tuple(r) for r in similar_books(counts(spark), 4).collect()}
    assert found == {tuple(r) for r in similar_books(counts(spark), 4, in_block=7).collect()}
    assert len(found) == 30 * 4 and all(30 not in (book, other) for book, _, other, _ in found)
    assert similar_books(counts(spark).limit(0)).count() == 0


def test_blocks_do_not_change_likely_authors(spark):
    books = spark.createDataFrame([(b, None if b % 7 == 0 else f"a{b % 5}") for b in range(28)], "book_id long, author string")
    found = {tuple(r) for r in likely_authors(counts(spark), books, 20).collect()}
    assert found == {tuple(r) for r in likely_authors(counts(spark), books, 20, in_block=3).collect()}
    assert len(found) == 31 and all(r[2] for r in found)


def test_an_author_of_one_book_is_not_its_own_proof(spark):
    books = spark.createDataFrame([(1, "only")], "book_id long, author string")
    found = {r.book_id: r.likely_author for r in likely_authors(counts(spark, 3), books, 20).collect()}
    assert found == {0: "only", 1: None, 2: "only", 3: "only"}
    assert likely_authors(counts(spark).limit(0), books).count() == 0


def test_more_books_are_not_sent_more_often():
    assert block_count(600, 3_000_000) == block_count(6000, 30_000_000) == 8
    assert block_count(1, 5) == 1
    assert block_count(400_000, 2_000_000_000) > 200


def test_rare_and_frequent_words_give_the_same_cosines(monkeypatch):
    draw = np.random.default_rng(3)
    dense = [draw.random((size, 40)) * (draw.random((size, 40)) < draw.random(40) ** 3) for size in (30, 20)]
    tables = [pa.table({"words": [np.flatnonzero(row) for row in side], "weights": [row[row > 0] for row in side]}) for side in dense]
    for product_cells in (0, 4, 1 << 20):
        monkeypatch.setattr(likeness, "PRODUCT_CELLS", product_cells)
        monkeypatch.setattr(likeness, "CELLS", 100)
        assert np.allclose(likeness.cosines(*tables), dense[0] @ dense[1].T)
