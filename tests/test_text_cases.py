"""Small hand-made cases for the tokenizers, counts, bigrams and vocabulary operators."""

from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators import bigrams as B
from tessera.operators import corpus as C
from tessera.operators import vocabulary as V
from tessera.operators import words as W

from .conftest import lines_df


def tokens_of(spark, fn, text):
    return spark.createDataFrame([(text,)], "text string").select(fn(F.col("text")).alias("t")).first()["t"]


def test_content_word_count_keeps_case_and_punctuation(spark):
    counts = dict(W.content_word_count(lines_df(spark, ["The cat the cat the, dog"])).collect())
    assert counts == {"The": 1, "cat": 2, "the,": 1, "dog": 1}


def test_spectrum_and_its_law(spark):
    lines = lines_df(spark, ["The cat the cat the, dog", "and and I a dog.", ""])
    spectrum = sorted(tuple(r) for r in W.corpus_spectrum(lines).collect())
    kept = W.content_word_count(lines).agg(F.sum("n")).first()[0]
    assert sum(n * k for n, k in spectrum) == kept
    assert dict(W.content_word_count(lines).collect())["and"] == 2


def test_non_word_split_rules(spark):
    assert tokens_of(spark, lambda c: T.non_word_split(c, "drop"), " a, b.") == ["a", "b"]
    assert tokens_of(spark, lambda c: T.non_word_split(c, "jvm"), " a, b.") == ["", "a", "", "b"]
    assert tokens_of(spark, lambda c: T.non_word_split(c, "keep"), " a, b.") == ["", "a", "", "b", ""]
    assert tokens_of(spark, lambda c: T.non_word_split(c, "jvm"), "") == [""]
    assert tokens_of(spark, lambda c: T.non_word_split(c, "jvm"), "...") == []


def test_ascii_words_split_accents(spark):
    rows = W.ascii_word_rows(lines_df(spark, ["Café au_lait CAFÉ 42"])).collect()
    assert [r.token for r in rows] == ["caf", "au_lait", "caf", "42"]


def test_whitespace_and_word_punct(spark):
    assert tokens_of(spark, T.whitespace_split, "\ta  b\r\n c\f") == ["a", "b", "c"]
    assert tokens_of(spark, T.word_punct, "Dog's tail--wagged. né") == ["Dog", "'", "s", "tail", "--", "wagged", ".", "né"]


def test_sentence_words(spark):
    got = tokens_of(spark, T.sentence_words, "Red fox, red hen. Why not? Yes")
    assert got == ["red", "fox", "red", "hen.", "why", "not", "yes"]


def test_bigrams_blocked_by_full_stop(spark):
    got = [r.bigram for r in B.bigrams(lines_df(spark, ["Red fox, red hen. Why not? Yes"])).collect()]
    assert got == ["red-fox", "fox-red", "red-hen.", "why-not", "not-yes"]
    assert [r.bigram for r in B.bigrams(lines_df(spark, [" big dog,"])).collect()] == ["big-dog,"]
    assert B.bigrams(lines_df(spark, ["solo", "", "one two"])).count() == 1


def test_bigram_totals_empty(spark):
    empty = spark.createDataFrame([], "bigram string, n bigint")
    assert tuple(B.bigram_totals(empty).first()) == (0, 0)


def test_vocabulary_algebra(spark):
    a = spark.createDataFrame([(t,) for t in "a a b b".split()], "token string")
    b = spark.createDataFrame([(t,) for t in "b c".split()], "token string")
    assert sorted(r.token for r in V.subtract_tokens(a, b).collect()) == ["a", "a"]
    assert [r.token for r in V.words_only_in(a, b).collect()] == ["a"]
    assert [r.token for r in V.common_words(a, b).collect()] == ["b"]
    assert sorted(tuple(r) for r in V.exclusive_words(a, b).collect()) == [("a", True), ("c", False)]
    assert V.union_tokens(a, b).count() == 6


def test_term_rates_count_punctuation(spark):
    lines = lines_df(spark, ["We can, we CAN."])
    books = lines.select("book_id")
    rates = {r.term: (r.n_term, r.n_tokens, r.rate) for r in C.term_rates(lines, books, ["can", "may"]).collect()}
    assert rates["can"] == (2, 6, 2 / 6)
    assert rates["may"] == (0, 6, 0.0)


def test_term_rates_book_without_tokens(spark):
    lines = lines_df(spark, ["We can"])
    books = spark.createDataFrame([(1,), (2,)], "book_id bigint")
    rows = {r.book_id: r.rate for r in C.term_rates(lines, books, ["can"]).collect()}
    assert rows == {1: 0.5, 2: None}


def test_concordance_crosses_lines_and_caps(spark):
    text = ["one two Will", "", "three four will five", "six seven eight nine ten eleven will"]
    hits = C.concordance(lines_df(spark, text), "will", context=3, cap=2).orderBy("pos").collect()
    assert [(h.pos, h.left_context, h.hit, h.right_context) for h in hits] == [
        (2, "one two", "Will", "three four will"),
        (5, "Will three four", "will", "five six seven"),
    ]


def test_head_words_reading_order(spark):
    lines = lines_df(spark, ["", "A b", "c-d e", "f g h i j k l"])
    got = [r.token for r in W.head_words(lines, 10).orderBy("pos").collect()]
    assert got == ["a", "b", "c", "d", "e", "f", "g", "h", "i", "j"]


def test_global_rank_is_total_and_dense(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "token string, n bigint").repartition(3)
    ranked = [(r.rank, r.token) for r in W.rank_by_frequency(counts).orderBy("rank").collect()]
    assert ranked == [(1, "c"), (2, "a"), (3, "b"), (4, "d")]


def test_results_do_not_depend_on_partitioning(spark):
    rows = ["The cat the cat the, dog", "and and I a dog.", "", "Red fox, red hen. Why not? Yes"] * 5
    lines = lines_df(spark, rows)
    one = sorted(tuple(r) for r in W.content_word_count(lines.repartition(1)).collect())
    many = sorted(tuple(r) for r in W.content_word_count(lines.repartition(7, "line_id")).collect())
    assert one == many
    ranked_one = [tuple(r) for r in W.rank_by_frequency(W.content_word_count(lines.repartition(1))).orderBy("rank").collect()]
    ranked_many = [tuple(r) for r in W.rank_by_frequency(W.content_word_count(lines.repartition(5))).orderBy("rank").collect()]
    assert ranked_one == ranked_many
