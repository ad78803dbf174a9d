import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakesync.plans import lake_reports as L
from lakesync.plans import streaming_jobs as SJ
from lakesync.sources.tables import read_table, table_path
from lakesync.spec import CHANGES_SCHEMA
from lakesync.streaming import changes as S
from tests.oracle import assert_same, duck


def _split_changes(spark, tables, parts):
    """Write the change rows as ``parts`` files in a random order, so micro-batches mix batches."""
    folder = tempfile.mkdtemp(prefix="changes-")
    rows = read_table(spark, tables, "order_changes").withColumn("_r", F.rand(11))
    for i in range(parts):
        (rows.where((F.col("_r") * parts).cast("int") == i).drop("_r")
         .coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}"))
    return folder


def _files(folder):
    return sorted(os.path.join(r, f) for r, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def split(spark, data_root, request):
    tables = f"{data_root}/{request.param}"
    folder = _split_changes(spark, tables, 6)
    flat = tempfile.mkdtemp(prefix="changes-flat-")
    for i, f in enumerate(_files(folder)):
        os.link(f, f"{flat}/f{i}.parquet")
    return tables, flat


def _paths():
    return S.StreamPaths(tempfile.mkdtemp(prefix="stream-"))


def test_order_status(spark, split):
    tables, changes = split
    df = S.order_status(spark, changes, _paths(), max_files_per_trigger=1)
    assert_same(df, duck(tables), SJ.STREAMING_ORDER_STATUS_SQL)


def test_deleted_orders(spark, split):
    tables, changes = split
    df = S.deleted_orders(spark, changes, _paths(), max_files_per_trigger=2)
    assert_same(df, duck(tables), SJ.STREAMING_DELETED_ORDERS_SQL)


def test_dedup_changes(spark, split):
    tables, changes = split
    df = S.dedup_changes(spark, changes, _paths(), max_files_per_trigger=1)
    assert_same(df, duck(tables), SJ.STREAMING_DEDUP_CHANGES_SQL)


def test_change_counts_hourly(spark, split):
    tables, changes = split
    df = S.change_counts_hourly(spark, changes, _paths(), max_files_per_trigger=1)
    assert_same(df, duck(tables), SJ.STREAMING_CHANGE_COUNTS_HOURLY_SQL)


def test_upsert_and_revenue(spark, split):
    tables, changes = split
    base = table_path(tables, "lake_orders")
    assert_same(S.upsert_changes(spark, base, changes, _paths(), max_files_per_trigger=1), duck(tables),
                L.MERGED_SNAPSHOT_SQL)
    assert_same(S.revenue_by_city(spark, base, changes, _paths(), max_files_per_trigger=3), duck(tables),
                L.REVENUE_BY_CITY_SQL)


def test_restart_resumes_without_loss_or_repeats(spark, split):
    tables, changes = split
    files = _files(changes)
    incoming = tempfile.mkdtemp(prefix="incoming-")
    paths = _paths()
    base = table_path(tables, "lake_orders")
    for i, f in enumerate(files[:3]):
        os.link(f, f"{incoming}/f{i}.parquet")
    first = S.upsert_changes(spark, base, incoming, paths, max_files_per_trigger=1).count()
    assert first > 0
    for i, f in enumerate(files[3:], start=3):
        os.link(f, f"{incoming}/f{i}.parquet")
    # Same checkpoint and log: only the new files are read, the epochs already written stay.
    again = S.upsert_changes(spark, base, incoming, paths, max_files_per_trigger=1)
    assert_same(again, duck(tables), L.MERGED_SNAPSHOT_SQL)


def test_jobs_over_table_folder(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert_same(SJ.streaming_order_status(spark, tables), duck(tables), SJ.STREAMING_ORDER_STATUS_SQL)
    assert_same(SJ.streaming_upsert_changes(spark, tables), duck(tables), L.MERGED_SNAPSHOT_SQL)
    assert read_table(spark, tables, "order_changes").schema == CHANGES_SCHEMA


def test_revenue_resumes_after_restart(spark, split):
    tables, changes = split
    files = _files(changes)
    incoming = tempfile.mkdtemp(prefix="incoming-rev-")
    paths = _paths()
    base = table_path(tables, "lake_orders")
    for i, f in enumerate(files[:2]):
        os.link(f, f"{incoming}/f{i}.parquet")
    S.revenue_by_city(spark, base, incoming, paths, max_files_per_trigger=1).collect()
    for i, f in enumerate(files[2:], start=2):
        os.link(f, f"{incoming}/f{i}.parquet")
    again = S.revenue_by_city(spark, base, incoming, paths, max_files_per_trigger=1)
    assert_same(again, duck(tables), L.REVENUE_BY_CITY_SQL)


def test_dedup_with_a_horizon_keeps_versions_in_time(spark, split):
    tables, changes = split
    df = S.dedup_changes(spark, changes, _paths(), state_horizon="400 days")
    assert_same(df, duck(tables), SJ.STREAMING_DEDUP_CHANGES_SQL)


def test_change_log_resumes_without_losing_or_repeating_entries(spark, data_root):
    tables = f"{data_root}/odd"
    base, log = table_path(tables, "lake_orders"), spark.read.parquet(table_path(tables, "source_log"))
    arriving, paths = tempfile.mkdtemp(prefix="log-"), _paths()
    for part in (2, 0, 1):  # out of order, with a new run of the stream after each delivery
        log.where(F.pmod(F.xxhash64("log_pos"), F.lit(3)) == part).coalesce(2).write.mode("append").parquet(arriving)
        log.limit(5).write.mode("append").parquet(arriving)
        got = S.apply_change_log(spark, base, arriving, paths, max_files_per_trigger=1)
    assert_same(got, duck(tables), SJ.CHANGE_LOG_TO_LAKE_SQL)


def test_stalled_orders_are_reported_once_whatever_the_order_of_arrival(spark, data_root):
    tables = f"{data_root}/odd"
    log = spark.read.parquet(table_path(tables, "source_log"))
    arriving, paths = tempfile.mkdtemp(prefix="log-"), _paths()
    for part in (1, 2, 0):  # with repeated entries, and a new run of the stream after each delivery
        log.where(F.pmod(F.xxhash64("log_pos"), F.lit(3)) == part).coalesce(2).write.mode("append").parquet(arriving)
        log.limit(40).write.mode("append").parquet(arriving)
        got = S.stalled_orders(spark, arriving, paths, max_files_per_trigger=1)
    assert_same(got, duck(tables), SJ.STREAMING_STALLED_ORDERS_SQL)


def test_an_order_is_reported_while_it_still_waits(spark):
    arriving, paths = tempfile.mkdtemp(prefix="log-"), _paths()

    def deliver(pos, order, status, hour):  # made-up entries
        spark.sql(f"""SELECT {order}L AS order_id, {pos}L AS log_pos, 'update' AS op, '{status}' AS status, 0 AS is_deleted,
                      TIMESTAMP_NTZ '2026-09-01 00:00:00' + INTERVAL {hour} HOUR AS commit_time""").write.mode("append").parquet(arriving)
        return {(r.order_id, r.left_at is None) for r in S.stalled_orders(spark, arriving, paths).collect()}

    assert deliver(1, 7, " paid", 0) == set()
    assert deliver(2, 7, "PAID", 20) == set()
    assert deliver(3, 8, "NEW", 25) == {(7, True)}
    assert deliver(4, 7, "PACKED", 30) == {(7, False)}
