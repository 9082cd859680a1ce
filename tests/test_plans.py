"""Plan shapes: no Python evaluation or Cartesian products, filters and columns pushed into scans."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.corpus import word_history
from tessera.plans import  pairs, words


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_book_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = plan_of(words.head_words(spark, f"{data_dir}/sf0.001", book_id=3))
    assert "EqualTo(book_id,3)" in plan.split("PushedFilters: ")[1].split("]")[0]
    assert "ReadSchema: struct<line_id:bigint,book_id:bigint,line_no:int,text:string>" in plan


def test_pairs_of_a_huge_book_are_not_brought_together(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan_of(pairs.bigram_rates(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tasks_that_count_pairs_follow_the_size_of_the_text(spark, data_dir, monkeypatch):
    rows = spark.range(100).selectExpr("id % 3 AS book_id", "id % 2 AS pair")
    monkeypatch.setattr(pairs, "TEXT_IN_TASK", 1000)
    found = pairs._counts_in_books(spark, f"{data_dir}/sf0.001", rows)
    assert found.rdd.getNumPartitions() > 20 and sorted(r.n for r in found.collect()) == [16, 16, 17, 17, 17, 17]


def test_pairs_of_all_books_are_counted_in_parts_of_the_text_first(spark, data_dir, monkeypatch):
    lines = spark.range(100).selectExpr("id AS line_id", "if(id % 2 = 0, 'en', null) AS lang")
    monkeypatch.setattr(pairs, "TEXT_IN_TASK", 1000)
    found = pairs._counts_in_books(spark, f"{data_dir}/sf0.001", lines, lambda part: part.select("lang"))
    parts = int(plan_of(found).split("hashpartitioning(line_id")[1].split(", ")[1].split(")")[0])
    assert parts > 20 and "partial_count" in plan_of(found) and sorted(r.n for r in found.collect()) == [50, 50]


def test_rows_of_a_word_are_shuffled_once_for_its_history(spark):
    words = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, "a"), (None, "a"), (None, "b"), (2, "c"), (4, "c")], "book_id bigint, token string")
    books = spark.createDataFrame([(1, "X", 1900), (1, "Y", 1890), (2, "X", None), (2, "X", None), (4, None, 1950), (None, "Z", 1800)], "book_id bigint, author string, year int")
    found = word_history(words, F.broadcast(books))
    assert sorted(map(tuple, found.collect())) == [("a", 3, 2, 1890, 1900, 1), ("b", 0, 0, None, None, None), ("c", 2, 1, 1950, 1950, 4)]
    assert "Expand" not in plan_of(found) and plan_of(found).split("Initial Plan")[-1].count("Exchange hashpartitioning(token") == 1
