"""Versions, exact CSV files, tree leaves and text positions on small rows made up for the tests."""

from datetime import datetime, timedelta

from tessera.operators.components import components
from tessera.operators.corpus import keywords, word_history, word_positions
from tessera.operators.history import version_history
from tessera.plans import cars
from tessera.sources.files import read_exact_csv, write_exact_csv

from .conftest import lines_df


def test_versions_go_on_across_parts_of_a_key(spark):
    start = datetime(2026, 3, 1)
    values = [None, None, "a", "b", "b", "a", "a", None] * 40
    writes = [("k", start + timedelta(seconds=i // 3), i, v) for i, v in enumerate(values)] + [("other", start, 999, None)]
    df = spark.createDataFrame(writes[::-1], "name string, at timestamp, id bigint, city string")
    found = version_history(df, "name", ["city"], "at", "id").orderBy("name", "version").collect()
    starts = [w for i, w in enumerate(writes[:-1]) if i == 0 or w[3] != writes[i - 1][3]]
    ends = [w[1] for w in starts[1:]] + [None]
    expected = [("k", i + 1, w[3], w[1], end) for i, (w, end) in enumerate(zip(starts, ends))]
    assert [tuple(r) for r in found] == expected + [("other", 1, None, start, None)]


def test_csv_files_give_every_text_back(spark, out_dir):
    texts = [None, "", " ", " a ", "a,b", '"', 'say "hi"', "\\", "\\N", "\\n", "\\\n", "\n\\", "a\r\nb", "\\\\", '\\"', "é ß 漢 😀", "NULL", "#x", "\t"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    write_exact_csv(df, f"{out_dir}/csv")
    back = read_exact_csv(spark, f"{out_dir}/csv", df.schema)
    assert [r.text for r in back.orderBy("id").collect()] == texts
    write_exact_csv(df.select("text"), f"{out_dir}/single")
    alone = read_exact_csv(spark, f"{out_dir}/single", df.select("text").schema)
    assert sorted(map(repr, (r.text for r in alone.collect()))) == sorted(map(repr, texts))


def test_long_chains_and_cycles_are_one_component(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(200)]
    links = spark.createDataFrame([*chain, ("x", "y"), ("y", "z"), ("z", "x"), ("x", "x"), ("alone", "alone")], "a string, b string")
    found = {r.node: r.component for r in components(links, "a", "b").collect()}
    assert found == {f"n{i:03}": "n000" for i in range(201)} | dict.fromkeys("xyz", "x")


def test_leaves_cover_every_displacement_once(spark, data_dir):
    leaves = cars.leaf_paths(spark, f"{data_dir}/sf0.01").orderBy("leaf").collect()
    assert [r.leaf for r in leaves] == list(range(1, len(leaves) + 1)) and 1 < len(leaves) <= 32
    assert leaves[0].lower is None and leaves[-1].upper is None
    assert [r.upper for r in leaves[:-1]] == [r.lower for r in leaves[1:]]
    summary = {r.leaf: r for r in cars.tree_leaf_summary(spark, f"{data_dir}/sf0.01").collect()}
    by_size = sorted(summary.values(), key=lambda r: r.min_displacement)
    assert [(r.n_train, round(r.prediction, 6)) for r in leaves] == [(r.n_train, round(r.prediction, 6)) for r in by_size]
    for leaf, old in zip(leaves, by_size):
        assert (leaf.lower is None or old.min_displacement > leaf.lower) and (leaf.upper is None or old.max_displacement <= leaf.upper)
    sizes = cars.horsepower_tree(spark, f"{data_dir}/sf0.01").where("split = 'train'").first()
    assert sum(r.n_train for r in leaves) == sizes.n and sizes.n_nodes == 2 * len(leaves) - 1


def test_positions_run_across_lines(spark):
    found = word_positions(lines_df(spark, ["Dog's tail.", "", "It"])).orderBy("pos").collect()
    assert [(r.pos, r.line_no, r.token) for r in found] == [(0, 1, "Dog"), (1, 1, "'"), (2, 1, "s"), (3, 1, "tail"), (4, 1, "."), (5, 3, "It")]


def test_keywords_need_other_books_of_the_language(spark):
    counts = spark.createDataFrame([(1, "sea", 9), (1, "the", 10), (2, "hill", 5), (2, "the", 10), (3, "mer", 4)], "book_id bigint, token string, n bigint")
    langs = spark.createDataFrame([(1, None), (2, None), (3, "fr")], "book_id bigint, lang string")
    found = {(r.book_id, r["rank"]): (r.token, r.n_others) for r in keywords(counts, langs).collect()}
    assert found == {(1, 1): ("sea", 0), (2, 1): ("hill", 0), (2, 2): ("the", 10)}


def test_word_history_counts_unlisted_books(spark):
    words = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, "a"), (9, "a"), (9, "b")], "book_id bigint, token string")
    books = spark.createDataFrame([(1, "Ann", None), (2, "Ann", 1900), (3, None, 1900)], "book_id bigint, author string, year int")
    found = {r.token: tuple(r)[1:] for r in word_history(words, books).collect()}
    assert found == {"a": (4, 1, 1900, 1900, 2), "b": (1, 0, None, None, None)}
