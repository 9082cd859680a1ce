"""Graph tables, word indexes and text ends, on small rows made up for the tests."""

from datetime import datetime

import pytest

from tessera.functions.text import space_split
from tessera.operators import corpus
from tessera.plans import cars, graphs
from tessera.sources.records import STAFF_FIELDS, parse_records

from .conftest import lines_df

DAY = datetime(2026, 3, 1)


@pytest.fixture()
def graph(spark, out_dir):
    nodes = [("f1", "Movi", '{"name": "B"}', DAY), ("f2", "Movi", '{"name": "A"}', DAY), ("f3", "Movie", '{"title": "A", "year": "1999 \\n"}', DAY),
             ("f4", "Movie", '{"title": "C", "year": "1999  "}', DAY), ("p", "Actor", None, DAY), ("bad", "Actor", '{"name', DAY)]
    edges = [(1, "p", "f1", "ACTS_IN", None), (2, "p", "gone", "ACTS_IN", None), (3, "bad", "f1", "ACTS_IN", None), (4, "p", "f2", "ACTS_IN", "[1]")]
    spark.createDataFrame(nodes, "node_id string, label string, props string, loaded_at timestamp").write.parquet(f"{out_dir}/graph_nodes.parquet")
    spark.createDataFrame(edges, "edge_id long, src string, dst string, rel_type string, props string").write.parquet(f"{out_dir}/graph_edges.parquet")
    return out_dir


def test_edges_are_written_once_by_verdict(spark, graph):
    assert [r.edge_id for r in graphs.graph_edge_table(spark, graph, f"{graph}/out").collect()] == [1]
    written = spark.read.parquet(f"{graph}/out/edges")
    assert {r.edge_id: r.verdict for r in written.collect()} == {1: "good", 2: "missing end", 3: "missing end", 4: "unparseable props"}


def test_attaching_adds_only_new_rows(spark, graph):
    first = graphs.match_and_attach(spark, graph, out=f"{graph}/out")
    assert {r.matched_node_id for r in first.collect()} == {"f2"} and first.count() == len(graphs.CAST)
    files = set(spark.read.parquet(f"{graph}/out/vertices").inputFiles())
    again = graphs.match_and_attach(spark, graph, out=f"{graph}/out")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    graphs.match_and_attach(spark, graph, match_value="B", attach=[("Actor", "N", "ACTS_IN")], out=f"{graph}/out")
    vertices, edges = spark.read.parquet(f"{graph}/out/vertices"), graphs.good_edges(spark, f"{graph}/out")
    assert files <= set(vertices.inputFiles())
    assert vertices.count() == 5 + len(graphs.CAST) + 1 and edges.count() == 1 + len(graphs.CAST) + 1


def test_only_spaces_at_the_very_end_are_trimmed(spark, graph):
    assert {r.node_id: r.year for r in graphs.trim_film_years(spark, graph, f"{graph}/years").collect()} == {"f4": "1999"}
    split = spark.createDataFrame([("a \n",), ("a  ",)], "v string").select(space_split("v", "jvm"))
    assert [r[0] for r in split.collect()] == [["a", "\n"], ["a"]]


def test_a_line_break_is_no_part_of_a_number(spark):
    lines = spark.createDataFrame([(1, "Ann,30,3500"), (2, "Ann,30,3500\r"), (3, "Ann,30\n,3500"), (4, "Ann, 30 ,3500.5 ")], "line_id long, line string")
    parsed = parse_records(lines, STAFF_FIELDS, 3)
    assert [r.reason for r in parsed.orderBy("line_id").collect()] == [None, "bad salary", "bad age", None]


def test_an_index_answers_for_every_word(spark, out_dir, monkeypatch):
    monkeypatch.setattr(corpus, "SEGMENT_TOKENS", 3)
    lines = lines_df(spark, ["The cat, the", "", "THE end of the cat sat on a mat", "cat"]).unionByName(lines_df(spark, ["cat"], 2))
    corpus.write_word_index(lines, f"{out_dir}/index")
    found = lambda word, cap=25: sorted(map(tuple, corpus.words_in_context(spark, f"{out_dir}/index", word, 2, cap).collect()))
    assert found("Cat") == [(1, 1, "The", "cat", ", the"), (1, 8, "of the", "cat", "sat on"), (1, 13, "a mat", "cat", ""), (2, 0, "", "cat", "")]
    assert [r[1] for r in found("the", 3)] == [0, 3, 4] and found("dog") == []
    assert found("cat") == sorted(map(tuple, corpus.concordance(lines, "cat", 2).collect()))


def test_features_of_the_given_cars(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    kept = [r.asDict() for r in cars.kept_cars(spark, root).collect()]
    places = {c: sorted({r[c] for r in kept}) for c in cars.CATEGORIES}
    expected = {r["line_id"]: (r["accel"], [float(r[c] == v) for c in cars.CATEGORIES for v in places[c]] + [r[c] for c in cars.NUMERIC]) for r in kept}
    assert {r.line_id: (r.label, r.features) for r in cars.car_features(spark, root).collect()} == expected
