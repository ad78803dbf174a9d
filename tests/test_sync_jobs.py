import pytest
from pyspark.sql import functions as F

from lakesync.plans import lake_reports as L
from lakesync.plans import sync_jobs as J
from lakesync.spec import SOURCE_COLUMNS
from tests.oracle import assert_same, duck

LAKE_COLS = list(SOURCE_COLUMNS) + ["order_date"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_sync_merged_on_write(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(J.incremental_sync(spark, tables).select(*LAKE_COLS), duck(tables), J.INCREMENTAL_SYNC_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_sync_merged_on_read(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(J.incremental_sync_merge_on_read(spark, tables).select(*LAKE_COLS), duck(tables),
                J.INCREMENTAL_SYNC_SQL)


def test_full_sync(spark, sf001):
    df = J.full_sync(spark, sf001)
    assert_same(df.select(*LAKE_COLS), duck(sf001), J.FULL_SYNC_SQL)
    assert df.select("ingested_at").distinct().count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compaction_keeps_snapshot(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(J.compact_pending_changes(spark, tables), duck(tables), L.MERGED_SNAPSHOT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_lake_from_source(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(J.repair_lake_from_source(spark, tables), duck(tables), J.REPAIR_LAKE_FROM_SOURCE_SQL)


def test_sync_run_outcome(spark, sf001):
    con = duck(sf001)
    row = J.sync_run_outcome(spark, sf001).collect()[0]
    lake_rows = con.execute(f"SELECT count(*) FROM ({J.INCREMENTAL_SYNC_SQL})").fetchall()[0][0]
    upper, window_rows, deletes, live = con.execute("""
        WITH w AS (SELECT watermark - to_minutes(overlap_minutes) AS lo FROM sync_ledger
                   WHERE watermark IS NOT NULL ORDER BY run_id DESC LIMIT 1),
        u AS (SELECT max(updated_at) AS up FROM source_orders)
        SELECT up, (SELECT count(*) FROM source_orders, w WHERE updated_at > lo AND updated_at <= up),
               (SELECT count(*) FROM source_orders, w WHERE updated_at > lo AND updated_at <= up AND is_deleted = 1),
               (SELECT count(*) FROM source_orders WHERE updated_at <= up AND coalesce(is_deleted, 0) <> 1)
        FROM u""").fetchall()[0]
    status = "OK" if live == lake_rows else "MISMATCH"
    assert (row.rows_read, row.deletes, row.watermark, row.status) == (window_rows, deletes, upper, status)
    assert row.exit_code == (0 if status == "OK" else 3)


def test_prepare_change_batches(spark, sf001):
    df = J.prepare_change_batches(spark, sf001)
    sql = """
    SELECT DISTINCT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at,
           batch_id, strftime(created_at, '%Y-%m-%d') AS order_date, coalesce(is_deleted = 1, false) AS deleted
    FROM order_changes WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND created_at IS NOT NULL
    """
    assert_same(df, duck(sf001), sql)
    assert df.groupBy("batch_id", "order_id").count().where(F.col("count") > 1).count() == 0


def test_prepare_change_batches_quarantines_rows_without_key(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    target = str(tmp_path / "quarantine")
    good = J.prepare_change_batches(spark, tables, quarantine_path=target)
    bad = spark.read.parquet(target)
    want_bad = duck(tables).execute(
        "SELECT count(*) FROM order_changes WHERE order_id IS NULL OR updated_at IS NULL OR created_at IS NULL"
    ).fetchall()[0][0]
    assert bad.count() == want_bad
    assert good.where("order_id IS NULL OR updated_at IS NULL OR created_at IS NULL").count() == 0


def test_lake_file_listing_adds_up_to_the_load(spark, sf001):
    listing = J.lake_file_listing(spark, sf001)
    assert listing.where("files < 1 OR total_bytes <= 0").count() == 0
    assert_same(listing.select("partition_value", "rows"), duck(sf001), J.LAKE_FILE_LISTING_ROWS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refile_misplaced_orders(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(J.refile_misplaced_orders(spark, tables), duck(tables), J.REFILE_MISPLACED_ORDERS_SQL)
