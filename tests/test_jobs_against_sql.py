"""Whole jobs on the sf0.01 tables compared with DuckDB statements of their results."""

import math

import duckdb
import pytest

from tessera.plans import  streams, words

TABLES = ["book_lines", "books", "bid_lines", "staff_lines", "car_lines", "msg_feed", "contact_writes", "graph_nodes",
          "graph_edges", "lex_senses", "lex_synsets", "lex_hyponyms"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(sf):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return c


def test_stream_restart_adds_nothing(spark, sf, out_dir):
    first = streams.read_messages(spark, sf, out=out_dir).count()
    again = streams.read_messages(spark, sf, out=out_dir).count()
    counts = streams.rolling_token_count(spark, sf, out=f"{out_dir}/rolling")
    replay = streams.rolling_token_count(spark, sf, out=f"{out_dir}/rolling")
    assert first == again == spark.read.parquet(f"{sf}/msg_feed.parquet").count()
    assert _rows(counts.collect()) == _rows(replay.collect())


def test_stream_upsert_in_small_batches_equals_batch(spark, sf, out_dir):
    whole = _rows(streams.upsert_contacts(spark, sf, out=f"{out_dir}/batch").collect())
    live = _rows(streams.stream_upsert_contacts(spark, sf, out=f"{out_dir}/live").collect())
    assert whole == live
