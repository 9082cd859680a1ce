"""Spelling variants against a comparison of all pairs of words, on made-up words."""

import random
import re
from collections import Counter

from tessera.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_variants(texts, shortest=5, least_count=3):
    counts = Counter(w.lower() if w.isascii() else w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least_count}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            forms[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.append((word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))))
    return sorted(rows)


def made_up_words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choice("abé") for _ in range(draw.randint(4, 8))) for _ in range(n)]


def test_variants_match_the_comparison_of_all_pairs(spark):
    words = made_up_words(1, 300)
    texts = [None, "", "12 ..", "Colour colour COLOUR color color-color, Ünder ünder ünder", "x" * 3000 + " ", *["y" * k for k in (3000, 3001) for _ in range(3)]]
    texts += [" ".join(random.Random(i).choices(words, [1 / (k + 1) for k in range(len(words))], k=200)) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long")
    found = sorted(map(tuple, spelling.spelling_variants(docs).collect()))
    assert found == expected_variants(texts)
    assert sum(row[1] is not None for row in found) > 30 and any(row[1] != row[2] for row in found if row[1])
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_each_pair_of_the_automaton_comes_once():
    words = sorted(set(made_up_words(2, 400)))
    pairs = [tuple(sorted(pair)) for pair in spelling.Acceptor(words).one_edit_pairs()]
    assert sorted(pairs) == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_the_automaton_is_minimal():
    assert len(spelling.Acceptor(["abend", "lend", "lent", "send", "sent"]).states) == 9


def test_roots_follow_long_chains(spark):
    links = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(21)], "word string, form string")
    assert {r.root for r in spelling.roots(links).collect()} == {"w21"}
