"""Readers, writers, merges and the layer reconciliation, on files written by the test."""

import os

import pytest

from strata.jobs.loads import landing_batches
from strata.operators.quality import reconcile_layers
from strata.session import TableStore
from strata.sinks import tables
from strata.sinks.tables import Layout, overwrite_partitions, read_table, upsert_by_key, write_overwrite
from strata.sources.feeds import read_files

BY_P = Layout(column="p")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_and_partition_overwrite(spark, scratch_dir):
    base = spark.createDataFrame([(10, 1), (20, 2)], "v int, p int")
    new = spark.createDataFrame([(21, 2)], "v int, p int")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    whole, parts = f"{scratch_dir}/whole", f"{scratch_dir}/parts"
    write_overwrite(base, whole, BY_P)
    write_overwrite(new, whole, BY_P)
    assert _rows(read_table(spark, whole, "v int, p int", BY_P)) == [(21, 2)]
    write_overwrite(base, parts, BY_P)
    overwrite_partitions(new, parts, BY_P)
    assert _rows(read_table(spark, parts, "v int, p int", BY_P)) == [(10, 1), (21, 2)]
    overwrite_partitions(new, parts, BY_P)
    assert _rows(read_table(spark, parts, "v int, p int", BY_P)) == [(10, 1), (21, 2)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


def test_upsert_replaces_inserts_and_moves(spark, scratch_dir):
    ddl = "k int, v string, p int"
    path, stage = f"{scratch_dir}/t", f"{scratch_dir}/stage"
    upsert_by_key(spark, spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], ddl), path, ddl,
                  ["k"], BY_P, stage)
    batch = spark.createDataFrame([(2, "B", 1), (3, "C", 3), (4, "d", 2), (None, "n", 2)], ddl)
    upsert_by_key(spark, batch, path, ddl, ["k"], BY_P, stage)
    want = [(1, "a", 1), (2, "B", 1), (3, "C", 3), (4, "d", 2), (None, "n", 2)]
    def key(r):
        return (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, read_table(spark, path, ddl, BY_P).collect()), key=key) == sorted(want, key=key)
    upsert_by_key(spark, batch, path, ddl, ["k"], BY_P, stage)
    assert read_table(spark, path, ddl, BY_P).count() == 5


def test_upsert_bucketed_layout(spark, scratch_dir):
    ddl = "race_id bigint, driver_id bigint, pts double"
    layout = Layout(bucket_of="race_id", buckets=4)
    path, stage = f"{scratch_dir}/r", f"{scratch_dir}/stage"
    upsert_by_key(spark, spark.createDataFrame([(1, 1, 1.0), (2, 1, 2.0), (5, 1, 3.0)], ddl), path, ddl,
                  ["race_id", "driver_id"], layout, stage)
    upsert_by_key(spark, spark.createDataFrame([(5, 1, 9.0), (6, 2, 4.0)], ddl), path, ddl,
                  ["race_id", "driver_id"], layout, stage)
    assert _rows(read_table(spark, path, ddl, layout)) == [(1, 1, 1.0), (2, 1, 2.0), (5, 1, 9.0), (6, 2, 4.0)]
    assert read_table(spark, path, ddl, layout).columns == ["race_id", "driver_id", "pts"]


@pytest.mark.parametrize("layout", [Layout(), BY_P])
def test_merge_stopped_while_replacing_loses_nothing(spark, scratch_dir, monkeypatch, layout):
    ddl = "k int, v string, p int"
    path, stage = f"{scratch_dir}/t", f"{scratch_dir}/stage"
    upsert_by_key(spark, spark.createDataFrame([(1, "a", 1), (2, "b", 1)], ddl), path, ddl, ["k"], layout, stage)
    batch = spark.createDataFrame([(2, "B", 1)], ddl)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables, "_publish_staged", stop)
        upsert_by_key(spark, batch, path, ddl, ["k"], layout, stage)
    write_overwrite(batch.limit(0), path, layout)  # the old rows are gone, the new ones not yet there
    upsert_by_key(spark, batch, path, ddl, ["k"], layout, stage)
    assert _rows(read_table(spark, path, ddl, layout)) == [(1, "a", 1), (2, "B", 1)]


def test_csv_scan_keeps_text_and_pads(spark, scratch_dir):
    path = os.path.join(scratch_dir, "circuits.csv")
    # Made-up rows for the test: a missing-value marker, a short row and a long row.
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,alt,name\n1,\\N,\\N\n2,5\n3,7, padded ,extra\n")
    got = _rows(read_files(spark, path, "csv", "id int, alt int, name string", {"header": "true"}).fillna("<null>"))
    assert got == [(1, None, "\\N"), (2, 5, "<null>"), (3, 7, " padded ")]


def test_json_scan_permissive(spark, scratch_dir):
    path = os.path.join(scratch_dir, "c.json")
    # Made-up lines for the test, including a deliberately broken one.
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"constructorId": 1, "name": "Red"}\n{"constructorId": "7", "name": "Q"}\n'
                '{"ConstructorId": 3, "name": "W"}\n{broken\n')
    rows = read_files(spark, path, "json", "constructorId int, name string").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(1, "Red"), (None, "Q"), (None, "W"), (None, None)], key=str)


def test_landing_batches_lists_dated_folders(spark, scratch_dir):
    for name in ("2021-03-28", "2021-03-21", "archive", "2021-04-04"):
        os.makedirs(os.path.join(scratch_dir, name))
    for name in ("2021-03-28", "2021-03-21", "archive"):
        with open(os.path.join(scratch_dir, name, "circuits.csv"), "w") as f:
            f.write("circuitId\n1\n")
    assert landing_batches(spark, scratch_dir) == ["2021-03-21", "2021-03-28"]


def test_reconcile_reports_duplicates_and_missing(spark, scratch_dir):
    store = TableStore(scratch_dir)
    spark.createDataFrame([(1,), (2,)], "circuit_id long").write.parquet(store.path("bronze", "a"))
    spark.createDataFrame([(1,), (1,)], "circuit_id long").write.parquet(store.path("silver", "a"))
    report = reconcile_layers(spark, [
        ("a_bronze", store.path("bronze", "a"), "a_silver", store.path("silver", "a"), ["circuit_id"]),
        ("a_bronze", store.path("bronze", "a"), "a_silver", store.path("silver", "a"), []),
        ("b_bronze", store.path("bronze", "b"), "b_silver", store.path("silver", "b"), ["circuit_id"]),
    ]).collect()
    ok = [r for r in report if r.source_table == "a_bronze"]
    assert sorted((r.source_count, r.target_count, r.row_match, r.has_duplicates) for r in ok) == \
        [(2, 2, True, False), (2, 2, True, True)]
    missing = [r for r in report if r.source_table == "b_bronze"][0]
    assert missing.error and missing.source_count is None and not missing.row_match \
        and not missing.has_duplicates
