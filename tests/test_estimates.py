"""Estimating jobs checked against exact answers computed by brute force."""

import math

import duckdb
import pytest

from tessera.plans import auctions, pairs


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_bid_quantiles_within_rank_bound(spark, data_dir, scale):
    sf = f"{data_dir}/{scale}"
    got = {r.item: r for r in auctions.approx_bid_quantiles(spark, sf).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bid_lines AS SELECT * FROM read_parquet('{sf}/bid_lines.parquet')")
    rows = con.execute(f"SELECT item, list(bid ORDER BY bid) FROM {auctions.BIDS_SQL} GROUP BY item").fetchall()
    assert len(rows) == len(got)
    for item, bids in rows:
        n = len(bids)
        slack = math.ceil(0.01 * n)
        for p, value in ((0.5, got[item].p50), (0.9, got[item].p90)):
            target = math.ceil(p * n)
            allowed = set(bids[max(target - slack, 1) - 1: min(target + slack, n)])
            assert value in allowed
        assert got[item].n_bids == n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_word_estimate_within_five_percent(spark, data_dir, scale):
    sf = f"{data_dir}/{scale}"
    got = {r.book_id: r for r in pairs.approx_distinct_words(spark, sf).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
        SELECT book_id, count(*), count(DISTINCT w) FROM (
          SELECT book_id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS w
          FROM (SELECT DISTINCT ON (line_id) * FROM read_parquet('{sf}/book_lines.parquet') WHERE text IS NOT NULL))
        GROUP BY book_id""").fetchall()
    assert len(exact) == len(got)
    for book, n_words, n_distinct in exact:
        assert got[book].n_words == n_words
        assert abs(got[book].approx_distinct - n_distinct) <= 0.05 * n_distinct
