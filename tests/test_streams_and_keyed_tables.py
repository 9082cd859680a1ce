"""Streams read all files of a table whenever they arrive, and keyed tables never lose rows."""

import time
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import keyed, regression
from tessera.plans import auctions, cars, streams
from tessera.streaming import messages

FEED = "msg_id long, topic string, partition_no int, msg_offset long, msg_key string, value string, ts timestamp, arrived_at timestamp"
NOON = datetime(2026, 3, 2, 12)


def feed(spark, *numbers, late=timedelta()):
    """Messages made up for the tests, one for each number."""
    rows = [(n, "digits", 0, n, None, str(n), NOON - late, NOON + timedelta(seconds=n)) for n in numbers]
    return spark.createDataFrame(rows, FEED)


def test_stream_reads_folder_tables_later_files_and_late_rows(spark, out_dir):
    table = f"{out_dir}/msg_feed.parquet"
    feed(spark, 1, 2, 3).repartition(3).write.parquet(table)
    assert streams.publish_messages(spark, out_dir, out=f"{out_dir}/out").count() == 3
    feed(spark, 3, 4, late=timedelta(days=90)).write.mode("append").parquet(table)
    published = streams.publish_messages(spark, out_dir, out=f"{out_dir}/out")
    assert sorted(r.msg_id for r in published.collect()) == [1, 2, 3, 4]


def test_continuous_counts_grow_until_stopped(spark, out_dir):
    table = f"{out_dir}/msg_feed.parquet"
    feed(spark, 7).write.parquet(table)
    query = messages.follow_token_counts(messages.table_stream(spark, out_dir, "msg_feed"), f"{out_dir}/counts", slide=None, every="1 second")
    try:
        query.processAllAvailable()
        feed(spark, 7, 8).write.mode("append").parquet(table)
        time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    latest = spark.read.parquet(f"{out_dir}/counts/counts").where("batch = 1")
    assert {r.token: r.n for r in latest.collect()} == {"7": 2, "8": 1}


def test_a_run_delivers_several_results_and_rewrites_changed_days_only(spark, out_dir):
    table = f"{out_dir}/msg_feed.parquet"
    for days, numbers in ((0, (1, 2)), (5, (2,)), (5, (2, 3))):
        feed(spark, *numbers, late=timedelta(days=days)).coalesce(1).write.mode("append").parquet(table)
    counts = streams.rolling_token_count(spark, out_dir, slide="1 second", size="1 second", out=f"{out_dir}/out", max_files=1)
    assert {(r.window_start.date(), r.token): r.n for r in counts.collect()} == {
        (NOON.date(), "1"): 1, (NOON.date(), "2"): 1, ((NOON - timedelta(days=5)).date(), "2"): 2, ((NOON - timedelta(days=5)).date(), "3"): 1,
    }
    results = spark.read.parquet(f"{out_dir}/out/counts").groupBy("batch").count().collect()
    assert len(results) == 3
    versions = [spark.read.parquet(f"{out_dir}/out/totals/manifests/{n}").collect() for n in (1, 2, 3)]
    folders = [{r.part: r.folder for r in rows} for rows in versions]
    assert max(len({f[part] for f in folders if part in f}) for part in folders[-1]) == 2
    assert min(len({f[part] for f in folders if part in f}) for part in folders[-1]) == 1


def test_live_counts_do_not_depend_on_the_order_of_files(spark, out_dir):
    logs = []
    for name, order in (("a", (1, 2, 3)), ("b", (3, 1, 2))):
        for number in order:
            rows = feed(spark, number).withColumn("value", F.lit("7 7"))
            rows.coalesce(1).write.mode("append").parquet(f"{out_dir}/{name}/msg_feed.parquet")
        log = streams.live_token_counts(spark, f"{out_dir}/{name}", every="2 seconds", size="2 seconds", max_files=1)
        logs.append(sorted((r.emitted_at.second, r.n) for r in log.collect()))
    assert logs[0] == logs[1] == [(2, 2), (4, 6)]


def live_log(messages, size, every):
    """The log of ``(time, arrival)`` in seconds, by definition: ``(emitted_at, window_start, n)``."""
    rises = Counter((at - at % every + every, start) for t, at in messages for start in range(t - t % every, t - size, -every))
    return sorted((due, start, sum(n for (d, s), n in rises.items() if s == start and d <= due)) for due, start in rises)


@pytest.mark.parametrize(("size", "every"), [(30, 5), (7, 3)])
def test_live_counts_hold_messages_once_and_log_every_window(spark, out_dir, size, every):
    """The messages are made up, around midnight; the second file arrives between two runs."""
    midnight = int(datetime(2026, 3, 2, tzinfo=UTC).timestamp())
    files = [[(midnight + t, midnight + t + late) for t, late in some] for some in ([(-8, 1), (-1, 2), (0, 9), (2, 1), (3599, 1)], [(-2, 40), (4, 1), (4, 1), (3601, 0)])]
    for i in (1, 2):
        rows = spark.createDataFrame(files[i - 1], "t long, a long").selectExpr("'7' AS value", "timestamp_seconds(t) AS ts", "timestamp_seconds(a) AS arrived_at")
        rows.coalesce(1).write.mode("append").parquet(f"{out_dir}/msg_feed.parquet")
        log = streams.live_token_counts(spark, out_dir, f"{size} seconds", f"{every} seconds", out=f"{out_dir}/out")
        found = log.selectExpr("unix_seconds(emitted_at)", "unix_seconds(window_start)", "n", "unix_seconds(window_end)").collect()
        assert sorted(tuple(r)[:3] for r in found) == live_log(sum(files[:i], []), size, every)
        assert all(r[3] - r[1] == size for r in found)
    if size == 30:
        kept = messages.total_counts(spark, f"{out_dir}/out", messages.CHANGE_SCHEMA)
        assert kept.count() < 14  # nine messages, not their 54 windows


def test_changes_of_whole_windows_still_count(spark):
    rows = [(NOON, None, NOON, NOON + timedelta(seconds=30), "7", 2, False), (NOON + timedelta(seconds=5), NOON + timedelta(seconds=25), NOON, None, "7", 1, True)]
    found = messages.running_counts(spark.createDataFrame(rows, messages.CHANGE_SCHEMA), "30 seconds", "5 seconds").where(F.col("window_start") == NOON)
    assert sorted((r.emitted_at, r.n, r.changed) for r in found.collect()) == [(NOON, 2, False), (NOON + timedelta(seconds=5), 3, True)]


def test_numbers_end_where_the_text_ends(spark, out_dir):
    rows = feed(spark, 1, 2, 3).withColumn("value", F.concat(F.lit(" 5"), F.element_at(F.array(F.lit(""), F.lit("\n"), F.lit("\r")), F.col("msg_id").cast("int"))))
    assert [r.msg_id for r in messages.publishable(rows, "out").collect()] == [1]


def test_kafka_records_have_distinct_ids(spark):
    raw = spark.range(3).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(b"k").alias("key"), F.lit(b"1").alias("value"), F.lit(NOON).alias("timestamp"))
    assert messages.kafka_messages(raw).select("msg_id").distinct().count() == 3


def test_existing_table_keeps_its_rows(spark, out_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept")
    name = f"kept.t{abs(hash(out_dir))}"
    spark.createDataFrame([("a", 1)], "k string, v long").write.saveAsTable(name)
    keyed.create_keyed_table(spark, name, "k string, v long", "k", f"{out_dir}/table")
    keyed.upsert(spark, name, spark.createDataFrame([("b", 2)], "k string, v long"), "k", ["v"], f"{out_dir}/table")
    assert sorted(map(tuple, spark.table(name).collect())) == [("a", 1), ("b", 2)]


def test_table_lost_from_the_catalog_comes_back(spark, out_dir):
    root, name, schema = f"{out_dir}/table", f"kept.l{abs(hash(out_dir))}", "k string, v long"
    keyed.create_keyed_table(spark, name, schema, "k", root)
    keyed.upsert(spark, name, spark.createDataFrame([("a", 1)], schema), "k", ["v"], root)
    spark.sql(f"DROP TABLE {name}")
    keyed.create_keyed_table(spark, name, schema, "k", root)
    assert spark.table(name).count() == 1


def test_versions_without_a_pointer_are_an_error(spark, out_dir):
    spark.range(1).write.parquet(f"{out_dir}/table/versions/v")
    with pytest.raises(RuntimeError):
        keyed.create_keyed_table(spark, "kept.broken", "k string", "k", f"{out_dir}/table")


def test_regression_is_the_minimum_norm_solution(spark):
    """Training has no row that joins the two groups of categories, so many solutions fit it."""
    rows = [(0, 0, 1.0, 3.0), (0, 0, 2.0, 5.0), (1, 1, 1.0, 10.0), (1, 1, 3.0, 13.0)]
    train = spark.createDataFrame(rows, "a_idx int, b_idx int, x double, y double")
    stats = regression.block_regression_statistics(train, ["a", "b"], ["x"], "y").collect()
    beta = regression.solve_block_regression(stats, {"a": 2, "b": 2}, ["a", "b"], ["x"], "y")
    features = np.array([[a == 0, a == 1, b == 0, b == 1, x] for a, b, x, _ in rows], float)
    assert np.allclose(beta, np.linalg.pinv(features) @ [y for *_, y in rows])


def test_reports_may_differ_in_the_last_digit_only(spark):
    table = lambda mean: spark.createDataFrame([("pen", 3, mean)], "item string, n int, mean double")
    assert auctions.same_rows(table(0.1 + 0.2), table(0.3), "item")
    assert not auctions.same_rows(table(0.3), table(0.3001), "item")


def test_acceleration_error_on_the_given_cars(spark, data_dir):
    errors = {r.split: r.mse for r in cars.acceleration_regression(spark, f"{data_dir}/sf0.01").collect()}
    assert errors["test"] == pytest.approx(1.8376, abs=1e-3)
