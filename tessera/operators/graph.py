"""Property graphs held as vertex and edge tables.

Vertices are ``(node_id, label, props map<string,string>, loaded_at)``;
edges are ``(edge_id, src, dst, rel_type, props map<string,string>)``. Bulk
creation, matching, property updates, traversal and export are joins and
aggregations over these tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def parse_props(text: Column) -> tuple[Column, Column]:
    """``(props map, ok)``: a JSON object of string values parses; null text is an empty property set.

    Any other text (cut-off JSON, arrays, numbers or nested values) is not ok.
    """
    v = F.try_parse_json(text)
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    non_text = F.size(F.map_filter(as_map, lambda k, x: F.schema_of_variant(x) != "STRING"))
    ok = text.isNull() | (as_map.isNotNull() & (non_text == 0))
    props = F.when(text.isNull(), F.create_map().cast("map<string,string>")).otherwise(
        F.try_variant_get(v, "$", "map<string,string>")
    )
    return props, ok


def parse_vertices(raw: DataFrame) -> DataFrame:
    """``(node_id, label, props_text, loaded_at, props, ok)`` from raw ``(node_id, label, props, loaded_at)`` rows."""
    props, ok = parse_props(F.col("props"))
    return raw.select("node_id", "label", F.col("props").alias("props_text"), "loaded_at", props.alias("props"), ok.alias("ok"))


def first_loads(parsed: DataFrame) -> DataFrame:
    """One vertex for each node id: the earliest load wins (ties: smaller label, then smaller props text, null first)."""
    order = F.struct("loaded_at", "label", F.col("props_text").isNotNull(), "props_text")
    best = parsed.where("ok").groupBy("node_id").agg(F.min_by(F.struct("label", "props", "loaded_at"), order).alias("v"))
    return best.select("node_id", "v.label", "v.props", "v.loaded_at")


def load_vertices(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(vertices, rejected)`` from raw node rows; rows whose props do not parse are rejected."""
    parsed = parse_vertices(raw)
    rejected = parsed.where(~F.col("ok")).select("node_id", "label", "props_text", "loaded_at", F.lit("unparseable props").alias("reason"))
    return first_loads(parsed), rejected


def valid_node_ids(raw: DataFrame) -> DataFrame:
    """Distinct node ids having at least one row whose props parse."""
    _, ok = parse_props(F.col("props"))
    return raw.where(ok).select("node_id").distinct()


def judge_edges(raw: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Raw edges with parsed ``props``, their ``props_text``, and the ``reason`` to reject them: null if there is none.

    Two joins with the node-id table say for all edges whether their ends are
    known nodes; parallel edges are all kept.
    """
    props, ok = parse_props(F.col("props"))
    judged = raw.select("edge_id", "src", "dst", "rel_type", F.col("props").alias("props_text"), props.alias("props"), ok.alias("ok"))
    for end in ("src", "dst"):
        judged = judged.join(node_ids.select(F.col("node_id").alias(end), F.lit(True).alias(f"has_{end}")), end, "left")
    both = F.col("has_src").isNotNull() & F.col("has_dst").isNotNull()
    reason = F.when(~F.col("ok"), F.lit("unparseable props")).when(~both, F.lit("missing end"))
    return judged.select("edge_id", "src", "dst", "rel_type", "props_text", "props", reason.alias("reason"))


def load_edges(raw: DataFrame, node_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(edges, rejected)``: edges whose two ends are known nodes and whose props parse. ``node_ids`` has each id once."""
    judged = judge_edges(raw, node_ids)
    return judged.where("reason IS NULL").drop("props_text", "reason"), judged.where("reason IS NOT NULL").drop("props")


def match_vertices(vertices: DataFrame, label: str | None = None, key: str | None = None,
                   value: str | None = None) -> DataFrame:
    """Vertices with ``label`` (any when None) whose property ``key`` equals ``value`` exactly."""
    cond = F.lit(True)
    if label is not None:
        cond = cond & (F.col("label") == label)
    if key is not None:
        cond = cond & (F.col("props")[key] == value)
    prop = F.col("props")[key] if key is not None else F.lit(None).cast("string")
    return vertices.where(cond).withColumn("prop_value", prop)


def match_and_attach(vertices: DataFrame, match_label: str, match_key: str, match_value: str | None,
                     attach: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``(node_id, label, name, rel_type, matched)``: for every match, a new node for each ``(label, name, rel_type)``.

    The id of a new node follows from the match and the entry's place, so
    attaching again gives the same nodes.
    """
    entries = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(("label", "name", "rel_type"), entry)]) for entry in attach])
    matched = match_vertices(vertices, match_label, match_key, match_value).select(F.col("node_id").alias("matched"), F.posexplode(entries).alias("at", "new"))
    return matched.select(F.concat(F.lit("new:"), "matched", F.lit(":"), F.col("at") + 1).alias("node_id"), "new.*", "matched")


def set_vertex_property(vertices: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Set ``key`` to ``updates.value`` on the listed nodes, keeping their other properties."""
    joined = vertices.join(updates.select("node_id", F.col("value").alias("_new")), "node_id", "left")
    merged = F.map_concat(F.map_filter("props", lambda k, v: k != key), F.create_map(F.lit(key), F.col("_new")))
    return joined.withColumn("props", F.when(F.col("_new").isNull(), F.col("props")).otherwise(merged)).drop("_new")


def replace_edge_properties(edges: DataFrame, where: Column, props: Column) -> DataFrame:
    """Replace the whole property map of the edges that meet ``where``."""
    return edges.withColumn("props", F.when(where, props).otherwise(F.col("props")))


def frequent_pairs(members: DataFrame, item: str, group: str, least: int) -> DataFrame:
    """``(a, b, n)``, ``a < b``: items that share ``n`` groups, ``least`` or more. ``members`` has each ``(item, group)`` once.

    Items that share ``least`` groups share one that isn't among the
    ``least - 1`` largest of either. So each item leaves its largest groups
    out when partners are looked for, and the crowd of a very large group
    doesn't meet there. All groups count for the pairs that are found.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    largest_first = Window.partitionBy(item).orderBy(F.desc("size"), F.desc(group))
    few = members.join(sizes, group).withColumn("place", F.row_number().over(largest_first)).where(F.col("place") >= least)
    sides = [few.select(group, F.col(item).alias(x)) for x in "ab"]
    pairs = sides[0].join(sides[1], group).where("a < b").select("a", "b").distinct()
    groups = members.groupBy(item).agg(F.collect_set(group).alias("groups"))
    for x in "ab":
        pairs = pairs.join(groups.select(F.col(item).alias(x), F.col("groups").alias(f"groups_{x}")), x)
    shared = F.size(F.array_intersect("groups_a", "groups_b")).cast("long")
    return pairs.select("a", "b", shared.alias("n")).where(F.col("n") >= least)


def traverse(edges: DataFrame, starts: DataFrame, direction: str = "out", max_depth: int = 10) -> DataFrame:
    """``(start, node_id, depth)``: nodes reachable from each start within ``max_depth`` edges, least depth.

    Breadth-first over distributed joins: each level joins the frontier to the
    edges, removes nodes already reached from the same start, and
    de-duplicates. Each level's new nodes are written once to the shared
    checkpoint folder, so the reached set is a union of materialised levels
    and the plan does not grow deeper with the depth; the loop ends when the
    frontier is empty.
    """
    if direction == "out":
        steps = edges.select(F.col("src").alias("node_id"), F.col("dst").alias("next"))
    elif direction == "in":
        steps = edges.select(F.col("dst").alias("node_id"), F.col("src").alias("next"))
    elif direction == "both":
        steps = edges.select(F.col("src").alias("node_id"), F.col("dst").alias("next")).unionByName(
            edges.select(F.col("dst").alias("node_id"), F.col("src").alias("next"))
        )
    else:
        raise ValueError("direction must be out, in or both")
    steps = materialize(steps.distinct(), "traversal_steps")
    reached = materialize(starts.select("start", F.col("start").alias("node_id"), F.lit(0).alias("depth")),
                          "traversal_level")
    frontier = reached
    for depth in range(1, max_depth + 1):
        nxt = (
            frontier.join(steps, "node_id")
            .select("start", F.col("next").alias("node_id"))
            .distinct()
            .join(reached.select("start", "node_id"), ["start", "node_id"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        nxt = materialize(nxt, "traversal_level")
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt)
        frontier = nxt
    return reached


def edge_table_with_names(edges: DataFrame, vertices: DataFrame, types: Sequence[str],
                          src_labels: Sequence[str], dst_labels: Sequence[str]) -> DataFrame:
    """Edges of the given types between the given labels, with both ends' ids and names."""
    src = vertices.select(F.col("node_id").alias("src"), F.col("label").alias("src_label"),
                          F.col("props")["name"].alias("src_name"))
    dst = vertices.select(
        F.col("node_id").alias("dst"), F.col("label").alias("dst_label"),
        F.when(F.col("label") == "Movie", F.col("props")["title"]).otherwise(F.col("props")["name"]).alias("dst_name"),
    )
    return (
        edges.where(F.col("rel_type").isin(list(types)))
        .join(src.where(F.col("src_label").isin(list(src_labels))), "src")
        .join(dst.where(F.col("dst_label").isin(list(dst_labels))), "dst")
    )


def add_vertices(vertices: DataFrame, rows: DataFrame, id_col: str, label: str | Column,
                 props: Sequence[str] = (), props_json: str | None = None) -> DataFrame:
    """Append new vertices built from ``rows``: properties from columns, or parsed from a JSON column."""
    if props_json is not None:
        prop_map, _ = parse_props(F.col(props_json))
    elif props:
        prop_map = F.map_from_arrays(F.array(*[F.lit(p) for p in props]),
                                     F.array(*[F.col(p).cast("string") for p in props]))
    else:
        prop_map = F.create_map().cast("map<string,string>")
    label_col = F.lit(label) if isinstance(label, str) else label
    new = rows.select(F.col(id_col).alias("node_id"), label_col.alias("label"), prop_map.alias("props"))
    return vertices.select("node_id", "label", "props").unionByName(new)


def add_edges(vertices: DataFrame, edges: DataFrame, rows: DataFrame, src: str, dst: str,
              rel_type: str | Column, edge_id: str, props: Sequence[str] = ()) -> DataFrame:
    """Append typed edges from ``rows`` whose two ends exist as vertices (two semi-joins); parallel edges allowed."""
    ids = vertices.select("node_id")
    prop_map = (F.map_from_arrays(F.array(*[F.lit(p) for p in props]), F.array(*[F.col(p).cast("string") for p in props]))
                if props else F.create_map().cast("map<string,string>"))
    type_col = F.lit(rel_type) if isinstance(rel_type, str) else rel_type
    new = rows.select(F.col(edge_id).alias("edge_id"), F.col(src).alias("src"), F.col(dst).alias("dst"),
                      type_col.alias("rel_type"), prop_map.alias("props"))
    new = new.join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi")
    return edges.select("edge_id", "src", "dst", "rel_type", "props").unionByName(
        new.select("edge_id", "src", "dst", "rel_type", "props"))
