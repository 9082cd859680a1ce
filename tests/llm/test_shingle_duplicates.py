"""Near-duplicates by shingle sets against a comparison of all pairs, on made-up texts."""

import random

import numpy as np
import pytest

from tessera.llm import minhash
from tessera.llm.simhash import shingle_hashes

SCHEMA = "doc_id long, text string, component string, n string, same string, key string"


def varied(seed, copies, words=60, changes=3):
    """A text and copies of it with a few words replaced."""
    draw = random.Random(seed)
    text = [f"w{draw.randrange(500)}" for _ in range(words)]
    for _ in range(copies):
        copy = list(text)
        for _ in range(draw.randrange(changes + 1)):
            copy[draw.randrange(words)] = "new"
        yield " ".join(copy)


ODD = [None, "", " \n ", "one", "One", "two words", "a b c d e", "A b c\td e", "x\x00y é ß 中文 z", "long " * 40000, "long " * 3]
TEXTS = [*ODD, *varied(1, 60), *varied(2, 40, 12, 1), *varied(3, 40, 400, 25)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs_components(texts, percent=85):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "c", "n", "s", "k") for i, text in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("texts,shingles_of_block", [(4096, 1 << 20), (7, 600)])
def test_groups_match_the_comparison_of_all_pairs(spark, monkeypatch, texts, shingles_of_block):
    monkeypatch.setattr(minhash, "BUCKET_TEXTS", texts)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", shingles_of_block)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.shingle_duplicates(documents(spark, TEXTS)).collect()}
    expected = all_pairs_components(TEXTS)
    assert rows == {i: (len(shingles(t)), expected[i]) for i, t in enumerate(TEXTS)}
    assert len(set(expected)) > 20 and max(map(expected.count, expected)) > 10


def test_missing_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "d e f"), (5, "A B C"), (7, "a b c"), (7, "a b c")], "doc_id long, text string")
    found = sorted(map(str, minhash.shingle_duplicates(rows).select("doc_id", "component_id").collect()))
    assert found == sorted(f"Row(doc_id={d}, component_id={c})" for d, c in [(None, 5), (None, None), (5, 5), (7, 5), (7, 5)])
    assert minhash.shingle_duplicates(rows.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 7, 40, 190, 2000])
def test_sketches_agree_as_often_as_the_sets_are_similar(size):
    draw, shares = np.random.default_rng(size), []
    for _ in range(60):
        hashes = draw.integers(0, 1 << 64, size + size // 7, dtype=np.uint64)
        a, b = (np.frombuffer(minhash.sketch(np.sort(s)), np.uint8) for s in (hashes[:size], hashes))
        shares.append((a == b).mean())
    assert np.mean(shares) == pytest.approx(size / (size + size // 7), abs=0.03)
    assert (np.array(shares) * minhash.BINS > minhash.least_agreement(85)).all()
    assert len(shingle_hashes(b"a b", 5)) == 1
