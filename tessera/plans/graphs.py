"""Property-graph jobs over the ``graph_nodes`` and ``graph_edges`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as G
from ..operators.components import components
from ..operators.ordering import global_positions
from ..session import stored, work_dir
from ..sources.files import folder_names, read_exact_csv, write_exact_csv
from ..sources.tables import read_table

PARSED_NODE = "node_id string, label string, props_text string, loaded_at timestamp, props map<string,string>"

# The cast that a film gets by default: label and name of each new node, and the type of its edge to the film.
CAST = (
    ("Actor", "Keanu Reeves", "ACTS_IN"),
    ("Actor", "William Dafoe ", "ACTS_IN"),
    ("Actor", "Michael Nyquist ", "ACTS_IN"),
    ("Director", "Chad Stahelski ", "DIRECT_IN"),
    ("Director", "David Leitch ", "DIRECT_IN"),
)

CSV_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _vertices(spark: SparkSession, root: str):
    return G.load_vertices(read_table(spark, root, "graph_nodes"))


def _edges(spark: SparkSession, root: str):
    ids = G.valid_node_ids(read_table(spark, root, "graph_nodes"))
    return G.load_edges(read_table(spark, root, "graph_edges"), ids)


def write_vertices(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The clean vertex table, written to ``<out>/vertices``.

    All nodes are parsed once and written by verdict: those in
    ``<out>/nodes/ok=false`` are set aside.
    """
    G.parse_vertices(read_table(spark, root, "graph_nodes")).write.mode("overwrite").partitionBy("ok").parquet(f"{out}/nodes")
    parsed = spark.read.schema(f"{PARSED_NODE}, ok boolean").parquet(f"{out}/nodes")
    G.first_loads(parsed).write.mode("overwrite").parquet(f"{out}/vertices")
    return spark.read.schema("node_id string, label string, props map<string,string>, loaded_at timestamp").parquet(f"{out}/vertices")


def write_edges(spark: SparkSession, root: str, out: str) -> DataFrame:
    """All edges, written to ``<out>/edges`` with one parse and one pair of joins; returns the good ones.

    The others lie in folders of their own, with the reason as ``verdict``.
    """
    ids = G.valid_node_ids(read_table(spark, root, "graph_nodes"))
    judged = G.judge_edges(read_table(spark, root, "graph_edges"), ids)
    judged.withColumn("verdict", F.coalesce("reason", F.lit("good"))).drop("reason").write.mode("overwrite").partitionBy("verdict").parquet(f"{out}/edges")
    return good_edges(spark, out)


def good_edges(spark: SparkSession, out: str) -> DataFrame:
    table = spark.read.schema("edge_id long, src string, dst string, rel_type string, props map<string,string>, verdict string").parquet(f"{out}/edges")
    return table.where("verdict = 'good'").drop("verdict")


def graph_vertices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean vertex table: one row per node with parsed properties; broken rows quarantined."""
    v = write_vertices(spark, root, out or work_dir(spark, "graph_vertices"))
    return v.select("node_id", "label", F.col("props")["name"].alias("name"), F.col("props")["title"].alias("title"),
                    F.col("props")["year"].alias("year"), "loaded_at")


def graph_edge_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed edges whose two ends are valid nodes, with parsed properties; the rest quarantined."""
    e = write_edges(spark, root, out or work_dir(spark, "graph_edge_table"))
    return e.select("edge_id", "src", "dst", "rel_type", F.col("props")["role"].alias("role"),
                    F.col("props")["gap_years"].alias("gap_years"))


def match_vertices(spark: SparkSession, root: str, label: str | None = "Movi", key: str | None = None,
                   value: str | None = None) -> DataFrame:
    """Nodes with a label (any when None) and, when ``key`` is given, that property equal to ``value``."""
    vertices, _ = _vertices(spark, root)
    return G.match_vertices(vertices, label, key, value).select("node_id", "label", "prop_value")


def match_and_attach(spark: SparkSession, root: str, match_label: str = "Movi", match_key: str = "name", match_value: str | None = None,
                     attach: Sequence[tuple[str, str, str]] = CAST, out: str | None = None) -> DataFrame:
    """Every matching node gets new nodes, each with an edge to it, as when a film gets its cast.

    Without a ``match_value``, the first value in code-point order counts. The
    graph's tables lie under ``out``; they are made if they aren't there yet,
    and only new rows are added to them. Nodes and edges that an earlier call
    has added aren't added again.
    """
    out = out or work_dir(spark, "match_and_attach")
    if "_SUCCESS" not in folder_names(spark, f"{out}/edges"):
        write_vertices(spark, root, out)
        write_edges(spark, root, out)
    vertices = spark.read.schema("node_id string, label string, props map<string,string>, loaded_at timestamp").parquet(f"{out}/vertices")
    if match_value is None:
        match_value = vertices.where(F.col("label") == match_label).agg(F.min(F.col("props")[match_key])).first()[0]
    new = stored(G.match_and_attach(vertices, match_label, match_key, match_value, attach), "new_nodes")
    nodes = new.select("node_id", "label", F.create_map(F.lit("name"), "name").alias("props"), F.lit(None).cast("timestamp").alias("loaded_at"))
    links = new.select(F.xxhash64("node_id").alias("edge_id"), F.col("node_id").alias("src"), F.col("matched").alias("dst"), "rel_type",
                       F.create_map().cast("map<string,string>").alias("props"))
    known = vertices.where(F.col("node_id").startswith("new:")).select("node_id")
    linked = good_edges(spark, out).where(F.col("src").startswith("new:")).select("src")
    nodes.join(known, "node_id", "left_anti").write.mode("append").parquet(f"{out}/vertices")
    added = links.join(linked, "src", "left_anti").select("edge_id", "src", "dst", "rel_type", F.lit(None).cast("string").alias("props_text"), "props")
    added.withColumn("verdict", F.lit("good")).write.mode("append").partitionBy("verdict").parquet(f"{out}/edges")
    return new.select(F.col("node_id").alias("new_node_id"), F.col("label").alias("new_label"), F.col("name").alias("new_name"), "rel_type",
                      F.col("matched").alias("matched_node_id"))


def trim_film_years(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Film years lose stray trailing spaces; other properties stay. Returns the updated nodes."""
    out = out or work_dir(spark, "trim_film_years")
    vertices = stored(_vertices(spark, root)[0], "vertices")
    year = F.col("props")["year"]
    trimmed = F.rtrim(year)
    updates = vertices.where(year.isNotNull() & (year != trimmed)).select("node_id", trimmed.alias("value"))
    updated = G.set_vertex_property(vertices, updates, "year")
    updated.write.mode("overwrite").parquet(f"{out}/vertices")
    table = spark.read.parquet(f"{out}/vertices")
    return table.join(updates.select("node_id"), "node_id", "left_semi").select(
        "node_id", "label", F.col("props")["title"].alias("title"), F.col("props")["year"].alias("year")
    )


def replace_sequel_properties(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every valid sequel link gets the property map {checked: yes}, replacing its old properties."""
    out = out or work_dir(spark, "replace_sequel_properties")
    edges, _ = _edges(spark, root)
    checked = F.create_map(F.lit("checked"), F.lit("yes"))
    G.replace_edge_properties(edges, F.col("rel_type") == "SEQUEL_OF", checked).write.mode("overwrite").parquet(f"{out}/edges")
    table = spark.read.parquet(f"{out}/edges")
    return table.where(F.col("rel_type") == "SEQUEL_OF").select(
        "edge_id", "src", "dst", F.to_json(F.map_from_entries(F.array_sort(F.map_entries("props")))).alias("props")
    )


def traverse_graph(spark: SparkSession, root: str, starts: Sequence[str] = ("m0-0",), rel_type: str = "ACTS_IN",
                   direction: str = "both", max_depth: int = 10) -> DataFrame:
    """Nodes reachable from each start over one edge type within ``max_depth`` edges, with least depth."""
    nodes = G.valid_node_ids(read_table(spark, root, "graph_nodes"))
    typed = read_table(spark, root, "graph_edges").where(F.col("rel_type") == rel_type).select("src", "dst")
    for end in ("src", "dst"):
        typed = typed.join(nodes.withColumnRenamed("node_id", end), end, "left_semi")
    start_rows = spark.createDataFrame([(s,) for s in starts], "start string")
    valid_starts = start_rows.join(nodes.withColumnRenamed("node_id", "start"), "start", "left_semi")
    return G.traverse(typed, valid_starts, direction, max_depth).select(
        "start", "node_id", F.col("depth").cast("int")
    )


def export_cast_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Actor and director lists and their film links, written as CSV with ids and names of both ends."""
    out = out or work_dir(spark, "export_cast_tables")
    vertices = stored(_vertices(spark, root)[0], "vertices")
    edges = read_table(spark, root, "graph_edges").select("edge_id", "src", "dst", "rel_type")
    links = G.edge_table_with_names(edges, vertices, ["ACTS_IN", "DIRECT_IN"], ["Actor", "Director"],
                                    ["Movie", "Movi"]).select(
        "rel_type", F.col("src").alias("person_id"), F.col("dst").alias("film_id"),
        F.col("src_name").alias("person_name"), F.col("dst_name").alias("film_name"), "src_label",
    )
    links.write.mode("overwrite").parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    for label, rel, stem in (("Actor", "ACTS_IN", "actor"), ("Director", "DIRECT_IN", "director")):
        vertices.where(F.col("label") == label).select(
            F.col("node_id").alias(f"id_{stem}"), F.col("props")["name"].alias(f"name_{stem}")
        ).write.mode("overwrite").options(**CSV_TEXT).csv(f"{out}/{stem}_nodes")
        links.where((F.col("rel_type") == rel) & (F.col("src_label") == label)).select(
            F.col("person_id").alias(f"id_{stem}"), F.col("film_id").alias("id_film"),
            F.col("person_name").alias(f"name_{stem}"), F.col("film_name").alias("name_film"),
        ).write.mode("overwrite").options(**CSV_TEXT).csv(f"{out}/{stem}_films")
    return links.drop("src_label")


FILM_LABELS = ("Movie", "Movi")
PEOPLE_LABELS = ("Actor", "Director")


def _film_name():
    return F.when(F.col("label") == "Movie", F.col("props")["title"]).otherwise(F.col("props")["name"])


def film_series(spark: SparkSession, root: str) -> DataFrame:
    """Films that sequel links join into series, each series in order of release."""
    vertices, _ = _vertices(spark, root)
    year = F.rtrim(F.col("props")["year"])
    films = stored(vertices.where(F.col("label").isin(*FILM_LABELS)).select("node_id", _film_name().alias("name"), year.alias("year")), "films")
    links = read_table(spark, root, "graph_edges").where(F.col("rel_type") == "SEQUEL_OF").select("src", "dst")
    for end in ("src", "dst"):
        links = links.join(films.select(F.col("node_id").alias(end)), end, "left_semi")
    series = components(links, "src", "dst").select(F.col("node").alias("node_id"), F.col("component").alias("series_id"))
    ranked = stored(
        global_positions(films.join(series, "node_id"), [F.asc("series_id"), F.asc_nulls_last("year"), F.asc("node_id")]), "ranked_films"
    )
    sizes = ranked.groupBy("series_id").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n_films"))
    return ranked.join(sizes, "series_id").select(
        "series_id", (F.col("rank") - F.col("first") + 1).cast("int").alias("pos"), "node_id", "name", "year", "n_films"
    )


def frequent_collaborators(spark: SparkSession, root: str, min_films: int = 2) -> DataFrame:
    """Pairs of people who worked together on at least ``min_films`` films, in whatever roles."""
    vertices = stored(_vertices(spark, root)[0].select("node_id", "label", F.col("props")["name"].alias("name")), "vertices")
    links = read_table(spark, root, "graph_edges").where(F.col("rel_type").isin("ACTS_IN", "DIRECT_IN"))
    for end, labels in (("src", PEOPLE_LABELS), ("dst", FILM_LABELS)):
        links = links.join(vertices.where(F.col("label").isin(*labels)).select(F.col("node_id").alias(end)), end, "left_semi")
    pairs = G.frequent_pairs(stored(links.select("src", "dst").distinct(), "work"), "src", "dst", min_films)
    for x in "ab":
        pairs = pairs.join(vertices.select(F.col("node_id").alias(x), F.col("name").alias(f"name_{x}")), x)
    return pairs.select(F.col("a").alias("person_a"), F.col("b").alias("person_b"), "name_a", "name_b", F.col("n").alias("n_films"))


def import_cast_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """People and their film links written as CSV files, and the graph rebuilt from those files alone.

    Returns every person and every linked film with its number of links; the
    rebuilt nodes and links are written as tables too.
    """
    out = out or work_dir(spark, "import_cast_graph")
    vertices, _ = _vertices(spark, root)
    vertices = stored(vertices, "vertices")
    people = vertices.where(F.col("label").isin(*PEOPLE_LABELS)).select("node_id", F.col("label").alias("kind"), F.col("props")["name"].alias("name"))
    edges = read_table(spark, root, "graph_edges").select("edge_id", "src", "dst", "rel_type")
    links = G.edge_table_with_names(edges, vertices, ["ACTS_IN", "DIRECT_IN"], PEOPLE_LABELS, FILM_LABELS).select(
        "edge_id", "rel_type", F.col("src").alias("person_id"), F.col("dst").alias("film_id"), F.col("dst_name").alias("film_name")
    )
    tables = []
    for name, table in (("people", people), ("links", links)):
        write_exact_csv(table, f"{out}/{name}_csv")
        tables.append(read_exact_csv(spark, f"{out}/{name}_csv", table.schema))
    people, links = tables
    links.select("edge_id", "rel_type", "person_id", "film_id").write.parquet(f"{out}/edges")
    per_person = links.groupBy(F.col("person_id").alias("node_id")).agg(F.count(F.lit(1)).alias("n_links"))
    films = links.groupBy(F.col("film_id").alias("node_id")).agg(F.min("film_name").alias("name"), F.count(F.lit(1)).alias("n_links"))
    nodes = people.join(per_person, "node_id", "left").fillna(0, ["n_links"]).unionByName(films.withColumn("kind", F.lit("Film")))
    nodes.select("node_id", "kind", "name", "n_links").write.parquet(f"{out}/vertices")
    return spark.read.parquet(f"{out}/vertices")


_OK = """(props IS NULL OR (json_valid(props) AND json_type(props::JSON) = 'OBJECT' AND coalesce(list_bool_and(
  list_transform(json_keys(props), lambda k: json_type(props, '$."' || k || '"') = 'VARCHAR')), true)))"""
_VERTICES = f"""
(SELECT node_id, arg_min(label, (loaded_at, label, props IS NOT NULL, props)) AS label,
        arg_min(props, (loaded_at, label, props IS NOT NULL, props)) AS props, min(loaded_at) AS loaded_at
 FROM graph_nodes WHERE {_OK} GROUP BY node_id)
"""
_IDS = f"(SELECT DISTINCT node_id FROM graph_nodes WHERE {_OK})"
_EDGES = f"""
(SELECT * FROM graph_edges WHERE {_OK} AND src IN (SELECT node_id FROM {_IDS}) AND dst IN (SELECT node_id FROM {_IDS}))
"""

GRAPH_VERTICES_SQL = f"""
SELECT node_id, label, props->>'name' AS name, props->>'title' AS title, props->>'year' AS year, loaded_at
FROM {_VERTICES}
"""

GRAPH_EDGE_TABLE_SQL = f"""
SELECT edge_id, src, dst, rel_type, props->>'role' AS role, props->>'gap_years' AS gap_years FROM {_EDGES}
"""

MATCH_VERTICES_SQL = f"SELECT node_id, label, NULL::VARCHAR AS prop_value FROM {_VERTICES} WHERE label = 'Movi'"

_CAST_ROWS = ", ".join(str((place, *entry)) for place, entry in enumerate(CAST, 1))
MATCH_AND_ATTACH_SQL = f"""
WITH m AS (SELECT node_id, props->>'name' AS name FROM {_VERTICES} WHERE label = 'Movi')
SELECT 'new:' || node_id || ':' || place AS new_node_id, new_label, new_name, rel_type, node_id AS matched_node_id
FROM m, (VALUES {_CAST_ROWS}) AS c(place, new_label, new_name, rel_type) WHERE name = (SELECT min(name) FROM m)
"""

TRIM_FILM_YEARS_SQL = f"""
SELECT node_id, label, props->>'title' AS title, rtrim(props->>'year', ' ') AS year
FROM {_VERTICES} WHERE props->>'year' <> rtrim(props->>'year', ' ')
"""

REPLACE_SEQUEL_PROPERTIES_SQL = f"""
SELECT edge_id, src, dst, '{{"checked":"yes"}}' AS props FROM {_EDGES} WHERE rel_type = 'SEQUEL_OF'
"""

EXPORT_CAST_TABLES_SQL = f"""
SELECT e.rel_type, e.src AS person_id, e.dst AS film_id, s.props->>'name' AS person_name,
       CASE WHEN d.label = 'Movie' THEN d.props->>'title' ELSE d.props->>'name' END AS film_name
FROM graph_edges e JOIN {_VERTICES} s ON s.node_id = e.src JOIN {_VERTICES} d ON d.node_id = e.dst
WHERE e.rel_type IN ('ACTS_IN', 'DIRECT_IN') AND s.label IN ('Actor', 'Director') AND d.label IN ('Movie', 'Movi')
"""

TRAVERSE_GRAPH_SQL = f"""
WITH RECURSIVE steps AS (
  SELECT src AS a, dst AS b FROM {_EDGES} WHERE rel_type = 'ACTS_IN'
  UNION SELECT dst AS a, src AS b FROM {_EDGES} WHERE rel_type = 'ACTS_IN'),
walk(node_id, depth) AS (
  SELECT node_id, 0 FROM {_IDS} WHERE node_id = 'm0-0'
  UNION SELECT s.b, w.depth + 1 FROM walk w JOIN steps s ON s.a = w.node_id WHERE w.depth < 10)
SELECT 'm0-0' AS start, node_id, min(depth)::INTEGER AS depth FROM walk GROUP BY node_id
"""

_FILM_NAME = "CASE WHEN label = 'Movie' THEN props->>'title' ELSE props->>'name' END"
FILM_SERIES_SQL = f"""
WITH RECURSIVE films AS MATERIALIZED (
  SELECT node_id, {_FILM_NAME} AS name, rtrim(props->>'year', ' ') AS year FROM {_VERTICES} WHERE label IN ('Movie', 'Movi')),
links AS MATERIALIZED (SELECT src, dst FROM graph_edges WHERE rel_type = 'SEQUEL_OF' AND src <> dst
  AND src IN (SELECT node_id FROM films) AND dst IN (SELECT node_id FROM films)),
steps AS MATERIALIZED (SELECT src AS a, dst AS b FROM links UNION SELECT dst, src FROM links),
walk(node_id, other) AS (SELECT a, b FROM steps UNION SELECT w.node_id, s.b FROM walk w JOIN steps s ON s.a = w.other),
series AS (SELECT node_id, least(node_id, min(other)) AS series_id FROM walk GROUP BY node_id)
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY year NULLS LAST, node_id))::INTEGER AS pos, node_id, name, year,
       count(*) OVER (PARTITION BY series_id) AS n_films
FROM films JOIN series USING (node_id)
"""

IMPORT_CAST_GRAPH_SQL = f"""
WITH v AS MATERIALIZED (SELECT node_id, label, {_FILM_NAME} AS name FROM {_VERTICES}),
links AS (SELECT p.node_id AS person, f.node_id AS film
  FROM graph_edges e JOIN v p ON p.node_id = e.src JOIN v f ON f.node_id = e.dst
  WHERE e.rel_type IN ('ACTS_IN', 'DIRECT_IN') AND p.label IN ('Actor', 'Director') AND f.label IN ('Movie', 'Movi'))
SELECT node_id, label AS kind, name, count(person) AS n_links FROM v LEFT JOIN links ON person = node_id
WHERE label IN ('Actor', 'Director') GROUP BY ALL
UNION ALL
SELECT node_id, 'Film', name, count(*) FROM v JOIN links ON film = node_id GROUP BY ALL
"""

FREQUENT_COLLABORATORS_SQL = f"""
WITH v AS MATERIALIZED (SELECT node_id, label, props->>'name' AS name FROM {_VERTICES}),
work AS (SELECT DISTINCT p.node_id AS person, p.name, f.node_id AS film
  FROM graph_edges e JOIN v p ON p.node_id = e.src JOIN v f ON f.node_id = e.dst
  WHERE e.rel_type IN ('ACTS_IN', 'DIRECT_IN') AND p.label IN ('Actor', 'Director') AND f.label IN ('Movie', 'Movi'))
SELECT a.person AS person_a, b.person AS person_b, a.name AS name_a, b.name AS name_b, count(*)::BIGINT AS n_films
FROM work a JOIN work b ON a.film = b.film AND a.person < b.person GROUP BY ALL HAVING count(*) >= 2
"""
