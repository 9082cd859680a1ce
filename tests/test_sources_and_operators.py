"""Sources, sinks and the smaller operators, round-tripped on hand-made rows."""

from collections import Counter
from math import log

from pyspark.sql import functions as F

from tessera.operators import bigrams as B
from tessera.operators import graph as G
from tessera.operators import tabular as TB
from tessera.operators import words as W
from tessera.sources import files as FS


def test_text_and_csv_round_trip(spark, out_dir):
    df = FS.from_rows(spark, [("a b ", 1), (" c", 2)], "k string, n int")
    FS.write_text(df, f"{out_dir}/pairs", "pair")
    assert sorted(r.value for r in spark.read.text(f"{out_dir}/pairs").collect()) == ["( c,2)", "(a b ,1)"]
    FS.write_csv(df, f"{out_dir}/csv", header=True)
    back = FS.read_csv(spark, f"{out_dir}/csv", "k string, n int")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_parquet_snapshot_keeps_types_and_registers_view(spark, out_dir):
    df = FS.from_rows(spark, [(1, 150.0), (2, 250.5)], "id bigint, price double")
    back = FS.parquet_snapshot(spark, df, f"{out_dir}/snap", F.col("price") > 200, view="snap_view")
    assert back.schema == df.schema
    assert FS.query(spark, "SELECT id FROM snap_view").first()[0] == 2
    assert FS.query(spark, "SELECT count(*) FROM t WHERE price > 100", t=df).first()[0] == 2


def test_word_filters_and_sorts(spark):
    counts = FS.from_rows(spark, [("can", 3), ("extraordinary", 1), ("may", 3)], "token string, n bigint")
    assert [r.token for r in W.keep_terms(counts, ["can", "may"]).collect()] == ["can", "may"]
    assert [r.token for r in W.long_words(counts).collect()] == ["extraordinary"]
    assert [r.token for r in W.sort_by_frequency(counts).collect()] == ["can", "may", "extraordinary"]
    assert [r.token for r in W.head_rows(counts, 1, ["token"]).collect()] == ["can"]


def test_describe_groups(spark):
    df = FS.from_rows(spark, [("x",), ("x",), ("y",)], "item string")
    r = TB.describe_groups(df, "item").first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (2, 1.5, 1, 2)


def test_add_vertices_and_edges_check_both_ends(spark):
    empty_v = spark.createDataFrame([], "node_id string, label string, props map<string,string>")
    empty_e = spark.createDataFrame([], "edge_id bigint, src string, dst string, rel_type string, props map<string,string>")
    people = FS.from_rows(spark, [("a1", "Ann "), ("a2", "Bo")], "id string, name string")
    films = FS.from_rows(spark, [("m1", '{"title": "T", "year": "1999 "}')], "id string, p string")
    v = G.add_vertices(G.add_vertices(empty_v, people, "id", "Actor", ["name"]), films, "id", "Movie", props_json="p")
    assert v.where("node_id = 'a1'").first()["props"] == {"name": "Ann "}
    links = FS.from_rows(spark, [(1, "a1", "m1", "lead"), (2, "a2", "m9", None), (3, "a1", "m1", "x")],
                         "eid bigint, s string, d string, role string")
    e = G.add_edges(v, empty_e, links, "s", "d", "ACTS_IN", "eid", ["role"])
    assert sorted(r.edge_id for r in e.collect()) == [1, 3]


def test_strongest_pairs_are_found_among_very_many_of_common_words(spark):
    pairs = {("of", "the"): 900_000, ("in", "the"): 300_000, ("the", "old"): 400_000}
    pairs |= {(f"a{i}", f"b{i % 7}"): 2 + i for i in range(12)} | {(f"c{i}", "the"): 1 + i % 3 for i in range(40)} | {("of", f"d{i}"): 1 for i in range(40)}
    r, c, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        r[a] += n
        c[b] += n

    def score(a, b, n):
        x, y = r[a], c[b]
        cells = ((n, x, y), (x - n, x, total - y), (y - n, total - x, y), (total - x - y + n, total - x, total - y))
        return round(2 * sum(v * log(v * total / (row * column)) for v, row, column in cells if v), 2)

    best = sorted((-score(a, b, n), a, b, n) for (a, b), n in pairs.items() if n * total > r[a] * c[b])
    groups = [("en", *pair, n) for pair, n in pairs.items()] + [(None, *pair, n) for pair, n in pairs.items()] + [("fr", "tout", "seul", 1), ("fr", "le", "tout", 2)]
    counts = spark.createDataFrame(groups, "lang string, first string, second string, n bigint")
    for k in (3, 8, 500):
        found = B.strongest_pairs(counts, "lang", k).collect()
        for lang in ("en", None):
            rows = sorted((x for x in found if x.lang == lang), key=lambda x: x.rank)
            assert [(x.first, x.second, x.n) for x in rows] == [(a, b, n) for _, a, b, n in best[:k]]
            assert all(abs(x.score + s) < 0.02 for x, (s, *_) in zip(rows, best, strict=False))
        assert sorted((x.rank, x.first) for x in found if x.lang == "fr") == [(1, "le"), (2, "tout")]
