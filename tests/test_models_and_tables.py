"""Letter profiles, records, regression, keyed tables, graphs and streams on small hand-made inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import keyed as K
from tessera.operators import regression as RG
from tessera.operators import tabular as TB
from tessera.sources import records as R
from tessera.streaming import messages as M

# Letter counts whose frequencies reproduce two recorded letter profiles:
# x is the first book, y the second.
BOOK_X = dict(a=13954, b=3188, c=4057, d=9024, e=26640, f=5692, g=5393, h=13198, i=11866, j=382, k=1230, l=8522,
              m=4546, n=12975, o=14568, p=2721, q=191, r=13269, s=12185, t=16945, u=4804, v=1706, w=4812, x=399,
              y=2905, z=67)
BOOK_Y = dict(a=290069, b=62218, c=88720, d=149942, e=448860, f=80873, g=68589, h=237361, i=255023, j=4859, k=35551,
              l=170451, m=111777, n=244198, o=315828, p=58887, q=3593, r=238947, s=249687, t=331121, u=129394,
              v=37664, w=89663, x=5289, y=94677, z=1630)


def test_staff_record_parsing(spark):
    # Made-up employee lines.
    lines = spark.createDataFrame([(1, "Ann,30,3500.75"), (2, "Bob,40,3500"), (3, "Cy,n/a,9000"), (4, "Di ,50 ,4000 ")],
                                  "line_id bigint, line string")
    parsed = R.parse_records(lines, R.STAFF_FIELDS, 3, keep=("line_id", "line"))
    ok = {r.line_id: (r.name, r.salary) for r in R.valid(parsed, drop=("line",)).collect()}
    assert ok == {1: ("ann", 3500.75), 2: ("bob", 3500.0), 4: ("di", 4000.0)}
    assert [r.reason for r in R.rejected(parsed).collect()] == ["bad age"]
    split_on_non_word = R.parse_records(lines.where("line_id = 1"), R.STAFF_FIELDS, 3, sep=r"\W+")
    assert R.valid(split_on_non_word).count() == 0


def test_bid_counts_and_mean_over_rows(spark):
    bids = spark.createDataFrame([(1, 100.0, "x"), (1, 100.0, "x"), (2, 400.0, "x")], "auctionid bigint, price double, item string")
    assert tuple(TB.record_count(bids, "auctionid").first()) == (3, 2)
    assert TB.group_stats(bids, "item", "price").first()["avg"] == 200.0


def test_simple_fit_and_metrics(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")
    slope, intercept = RG.simple_fit(df, "x", "y")
    assert abs(slope - 2) < 1e-12 and abs(intercept - 1) < 1e-12
    scored = spark.createDataFrame([(1.0, 1.0, "test"), (2.0, 2.0, "test"), (3.0, 5.0, "test")],
                                   "label double, prediction double, split string")
    m = {r.split: r for r in RG.error_metrics(scored).collect()}
    assert abs(m["test"].mse - 4 / 3) < 1e-12 and abs(m["test"].mae - 2 / 3) < 1e-12 and abs(m["test"].r2 + 1) < 1e-12
    assert m["all"].n == 3


def test_block_regression_matches_minimum_norm(spark):
    rng = np.random.default_rng(7)
    n = 300
    a, b = rng.integers(0, 4, n), rng.integers(0, 3, n)
    num = rng.normal(size=(n, 2)) * [10.0, 1000.0]
    y = a * 0.5 - b + num @ [0.2, 0.003] + rng.normal(size=n)
    rows = [(int(i), str(a[i]), str(b[i]), float(num[i, 0]), float(num[i, 1]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, u double, v double, y double")
    index = RG.category_index(df, ["a", "b"])
    sizes = {r.column_name: r.n_categories for r in index.select("column_name", "n_categories").distinct().collect()}
    with_idx = RG.attach_indices(df, index, ["a", "b"])
    stats = RG.block_regression_statistics(with_idx, ["a", "b"], ["u", "v"], "y").collect()
    beta = RG.solve_block_regression(stats, sizes, ["a", "b"], ["u", "v"], "y")
    x = np.column_stack([np.eye(4)[a], np.eye(3)[b], num])
    expected = x @ np.linalg.pinv(x) @ y
    got = with_idx.withColumn("f", RG.one_hot_features(sizes, ["a", "b"], ["u", "v"])).select(
        "id", RG.dot_literal("f", beta).alias("p")).orderBy("id").collect()
    assert np.allclose([r.p for r in got], expected, atol=1e-6)


def test_hash_split_is_seeded_md5(spark):
    import hashlib

    df = spark.createDataFrame([(k,) for k in range(50)], "line_id bigint")
    got = {r.line_id: r.bucket for r in RG.assign_split(df, "line_id").collect()}
    want = {k: int(hashlib.md5(f"1234:{k}".encode()).hexdigest()[:8], 16) % 100 for k in range(50)}
    assert got == want


def test_upsert_latest_wins_and_is_idempotent(spark, out_dir):
    schema = "k string, v string, seq bigint"
    K.create_keyed_table(spark, "t_ns.keyed", schema, "k", out_dir)
    base = spark.createDataFrame([("k", "old", 1)], schema)
    changes = spark.createDataFrame([("k", "new", 2), ("j", "x", 3), ("k", "older", 0)], schema)
    K.upsert(spark, "t_ns.keyed", base, "k", ["seq"], out_dir)
    first = sorted(tuple(r) for r in K.upsert(spark, "t_ns.keyed", changes, "k", ["seq"], out_dir).collect())
    again = sorted(tuple(r) for r in K.upsert(spark, "t_ns.keyed", changes, "k", ["seq"], out_dir).collect())
    assert first == again == [("j", "x", 3), ("k", "new", 2)]


def vertices_of(spark, rows):
    raw = spark.createDataFrame(rows, "node_id string, label string, props string, loaded_at timestamp")
    return G.load_vertices(raw)[0]


def test_match_and_attach_zero_or_two(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    v = vertices_of(spark, [("m1", "Movi", '{"name": "W"}', t), ("m2", "Movi", '{"name": "W"}', t),
                            ("m3", "Movie", '{"name": "W"}', t)])
    cast = [("Actor", "K ", "ACTS_IN"), ("Director", "L", "DIRECT_IN")]
    new = G.match_and_attach(v, "Movi", "name", "W", cast)
    assert sorted(map(tuple, new.collect())) == [
        ("new:m1:1", "Actor", "K ", "ACTS_IN", "m1"), ("new:m1:2", "Director", "L", "DIRECT_IN", "m1"),
        ("new:m2:1", "Actor", "K ", "ACTS_IN", "m2"), ("new:m2:2", "Director", "L", "DIRECT_IN", "m2"),
    ]
    assert G.match_and_attach(v, "Movi", "name", "nobody", cast).count() == 0


def test_props_parsing_rejects_broken(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    raw = spark.createDataFrame([("a", "Actor", '{"name": "Xou', t), ("b", "Actor", None, t),
                                 ("c", "Actor", '{"n": 1}', t), ("d", "Actor", '{"name": "D "}', t)],
                                "node_id string, label string, props string, loaded_at timestamp")
    v, rejected = G.load_vertices(raw)
    assert sorted(r.node_id for r in v.collect()) == ["b", "d"]
    assert sorted(r.node_id for r in rejected.collect()) == ["a", "c"]
    assert v.where("node_id = 'd'").first()["props"]["name"] == "D "


def test_set_and_replace_properties(spark):
    v = spark.createDataFrame([("n", {"a": "1", "b": "2"})], "node_id string, props map<string,string>")
    upd = spark.createDataFrame([("n", "9")], "node_id string, value string")
    assert G.set_vertex_property(v, upd, "a").first()["props"] == {"a": "9", "b": "2"}
    e = spark.createDataFrame([(1, {"a": "1", "b": "2"}), (2, {"a": "1"})], "edge_id bigint, props map<string,string>")
    replaced = G.replace_edge_properties(e, F.col("edge_id") == 1, F.create_map(F.lit("a"), F.lit("9")))
    assert [r.props for r in replaced.orderBy("edge_id").collect()] == [{"a": "9"}, {"a": "1"}]


def test_traverse_cycle_and_depth_limit(spark):
    cycle = [("a", "b"), ("b", "c"), ("c", "a")]
    chain = [(f"n{i}", f"n{i + 1}") for i in range(12)]
    edges = spark.createDataFrame(cycle + chain + [("a", "b")], "src string, dst string")
    starts = spark.createDataFrame([("a",), ("n0",)], "start string")
    got = {(r.start, r.node_id): r.depth for r in G.traverse(edges, starts, "out", 10).collect()}
    assert {k: v for k, v in got.items() if k[0] == "a"} == {("a", "a"): 0, ("a", "b"): 1, ("a", "c"): 2}
    assert sorted(v for k, v in got.items() if k[0] == "n0") == list(range(11))


def test_rolling_windows_of_one_token(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    tokens = spark.createDataFrame([(t0, "7"), (t0 + dt.timedelta(seconds=5), "7")], "ts timestamp, token string")
    rows = sorted((r.window_end - t0).total_seconds() for r in M.window_counts(tokens, "30 seconds", "5 seconds").collect()
                  if r.n == 1)
    twos = M.window_counts(tokens, "30 seconds", "5 seconds").where("n = 2").count()
    assert rows == [5.0, 35.0] and twos == 5


@pytest.mark.parametrize("value,drop,jvm", [("3  7", ["3", "7"], ["3", "", "7"]), (" 5", ["5"], ["", "5"]),
                                            ("", [], [""]), ("5 ", ["5"], ["5"])])
def test_message_split(spark, value, drop, jvm):
    from tessera.functions.text import space_split

    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(space_split("v", "drop")).first()[0] == drop
    assert df.select(space_split("v", "jvm")).first()[0] == jvm


def test_model_selection_matches_fits_of_every_fold(spark, data_dir):
    from itertools import combinations

    from tessera.plans import cars

    root = f"{data_dir}/sf0.001"
    names = ["accel", "cyl", "displacement", "weight"]
    rows = cars.car_rows(spark, root).select((RG.hash_bucket(F.col("line_id")) / 10).cast("int"), *[cars.finite(F.col(c)) for c in (*names, "hspower")]).dropna()
    table = np.array([list(r) for r in rows.collect()], float)
    fold, x, y = table[:, 0], table[:, 1:5], table[:, 5]
    expected = {}
    for use in (c for n in range(1, 5) for c in combinations(range(4), n)):
        features, predicted = np.column_stack([np.ones(len(y)), x[:, use]]), np.zeros(len(y))
        for f in set(fold):
            predicted[fold == f] = features[fold == f] @ np.linalg.lstsq(features[fold != f], y[fold != f], rcond=None)[0]
        expected["+".join(names[i] for i in use)] = (len(y), np.mean((predicted - y) ** 2), np.mean(np.abs(predicted - y)), 1 - np.mean((predicted - y) ** 2) / y.var())
    found = cars.horsepower_model_selection(spark, root).orderBy("rank").collect()
    assert [r.rank for r in found] == list(range(1, 16)) and [r.mse for r in found] == sorted(r.mse for r in found)
    for r in found:
        assert (r.n, r.mse, r.mae, r.r2) == pytest.approx(expected[r.predictors], rel=1e-6)
