"""Keyed tables rewrite only the buckets that change; rows are made up for the tests."""

from tessera.operators import keyed
from tessera.operators.versions import newest_version
from tessera.sources.files import folder_names

SCHEMA = "k string, v long"


def write(spark, table, root, *rows, made=None):
    return keyed.upsert(spark, table, spark.createDataFrame(rows, SCHEMA), "k", ["v"], root, made)


def test_untouched_buckets_keep_their_files(spark, out_dir):
    table, root = f"kept.b{abs(hash(out_dir))}", f"{out_dir}/table"
    keyed.create_keyed_table(spark, table, SCHEMA, "k", root, buckets=8)
    assert keyed.scan_keyed_table(spark, table).count() == 0
    write(spark, table, root, *[(f"key{i}", i) for i in range(100)])
    before = newest_version(spark, root)
    rows = write(spark, table, root, ("key7", 1000), ("key8", 1))
    after = newest_version(spark, root)
    assert len(before.folders) == 8 and after.number == before.number + 1
    changed = {bucket for bucket, folder in after.folders.items() if before.folders[bucket] != folder}
    assert 1 <= len(changed) <= 2
    assert {r.k: r.v for r in rows.collect()} == {f"key{i}": i for i in range(100)} | {"key7": 1000}
    assert [tuple(r) for r in keyed.keyed_rows(spark, table, "k", "key7", "none").collect()] == [("key7", 1000)]


def test_writing_again_changes_no_row_and_lost_tables_come_back_whole(spark, out_dir):
    table, root = f"kept.r{abs(hash(out_dir))}", f"{out_dir}/table"
    keyed.create_keyed_table(spark, table, SCHEMA, "k", root, buckets=3)
    first = sorted(map(tuple, write(spark, table, root, ("a", 1), ("b", 2), (None, 3)).collect()), key=str)
    assert sorted(map(tuple, write(spark, table, root, ("a", 1), ("b", 1)).collect()), key=str) == first
    spark.sql(f"DROP TABLE {table}")
    keyed.create_keyed_table(spark, table, SCHEMA, "k", root)
    assert sorted(map(tuple, keyed.scan_keyed_table(spark, table).collect()), key=str) == first
    assert sorted(map(tuple, write(spark, table, root, ("b", 0)).collect()), key=str) == first


def test_an_unfinished_version_does_not_count(spark, out_dir):
    table, root = f"kept.u{abs(hash(out_dir))}", f"{out_dir}/table"
    keyed.create_keyed_table(spark, table, SCHEMA, "k", root)
    write(spark, table, root, ("a", 1))
    before = newest_version(spark, root)
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/manifests/{before.number + 1}")
    assert newest_version(spark, root) == before
    assert write(spark, table, root, ("b", 1)).count() == 2


def test_only_folders_of_this_run_are_removed(spark, out_dir):
    table, root, made = f"kept.o{abs(hash(out_dir))}", f"{out_dir}/table", []
    keyed.create_keyed_table(spark, table, SCHEMA, "k", root, buckets=1)
    write(spark, table, root, ("a", 0))
    other = newest_version(spark, root).folders[0]
    for i in range(1, 5):
        rows = write(spark, table, root, ("a", i), made=made)
    assert [tuple(r) for r in rows.collect()] == [("a", 4)]
    held = [place for place in made if folder_names(spark, place)]
    assert len(held) == len(made) == 2 and folder_names(spark, other)
