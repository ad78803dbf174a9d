"""Reports over the run ledger, the file listing and the column catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesync.operators import files as FL
from lakesync.operators import ledger as LG
from lakesync.operators import schema as SC
from lakesync.sources.tables import read_table


def _ledger(spark, tables_dir):
    return read_table(spark, tables_dir, "sync_ledger")


def latest_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last committed watermark of each replicated table."""
    return LG.latest_watermark(_ledger(spark, tables_dir))


LATEST_WATERMARK_SQL = """
SELECT table_name, max(run_id) AS run_id, arg_max(watermark, run_id) AS watermark
FROM sync_ledger WHERE watermark IS NOT NULL GROUP BY table_name
"""


def overlap_lower_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window every run should read: previous committed watermark minus overlap, to its own."""
    return LG.overlap_lower_bounds(_ledger(spark, tables_dir))


OVERLAP_LOWER_BOUNDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sync_ledger)
SELECT r.run_id,
       (SELECT p.watermark - to_minutes(p.overlap_minutes) FROM r p
        WHERE p.run_id < r.run_id AND p.watermark IS NOT NULL ORDER BY p.run_id DESC LIMIT 1) AS lower_bound,
       r.watermark AS upper_bound
FROM r
"""


def ledger_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs needing attention: failures, mismatches, duplicates, watermarks moved back."""
    return LG.ledger_health(_ledger(spark, tables_dir))


LEDGER_HEALTH_SQL = """
WITH r AS (SELECT run_id, count(*) AS n, bool_or(status = 'FAILED') AS f, bool_or(status = 'MISMATCH') AS m,
                  any_value(watermark) AS w FROM sync_ledger GROUP BY run_id),
p AS (SELECT *, (SELECT q.w FROM r q WHERE q.run_id < r.run_id AND q.w IS NOT NULL ORDER BY q.run_id DESC LIMIT 1)
                AS prev FROM r)
SELECT run_id, 'failed' AS issue FROM p WHERE f
UNION ALL SELECT run_id, 'mismatch' FROM p WHERE m
UNION ALL SELECT run_id, 'duplicate' FROM p WHERE n > 1
UNION ALL SELECT run_id, 'moved_back' FROM p WHERE w < prev
"""


def run_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span of each committed run's window and the lag from watermark to commit."""
    return LG.run_freshness(_ledger(spark, tables_dir))


RUN_FRESHNESS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sync_ledger WHERE watermark IS NOT NULL),
p AS (SELECT *, lag(watermark) OVER (ORDER BY run_id) AS pw, lag(overlap_minutes) OVER (ORDER BY run_id) AS po FROM r)
SELECT run_id,
       epoch_ms(watermark) - epoch_ms(pw - to_minutes(po)) AS window_ms,
       CAST(floor((epoch_us(committed_at) - epoch_us(watermark)) / 1000) AS BIGINT) AS commit_lag_ms
FROM p
"""


def watermark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each committed watermark and its zone-free text with six fraction digits."""
    return LG.watermark_text(_ledger(spark, tables_dir))


WATERMARK_TEXT_SQL = """
SELECT DISTINCT run_id, watermark, strftime(watermark, '%Y-%m-%d %H:%M:%S.%f') AS watermark_text
FROM sync_ledger WHERE watermark IS NOT NULL
"""


def compaction_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After which delta commits pending batches are compacted (every third)."""
    return LG.compaction_schedule(_ledger(spark, tables_dir), 3)


COMPACTION_SCHEDULE_SQL = """
SELECT run_id, n % 3 = 0 AS compacted, CAST(n % 3 AS INTEGER) AS pending FROM (
  SELECT run_id, row_number() OVER (ORDER BY run_id) AS n FROM (
    SELECT DISTINCT run_id FROM sync_ledger WHERE mode = 'incremental' AND watermark IS NOT NULL))
"""


def ledger_batch_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed runs without a change batch, and change batches without a committed run."""
    batches = read_table(spark, tables_dir, "order_changes").select("batch_id").distinct()
    return LG.ledger_batch_consistency(_ledger(spark, tables_dir), batches)


LEDGER_BATCH_CONSISTENCY_SQL = """
SELECT DISTINCT run_id, 'no_batch' AS issue FROM sync_ledger
WHERE mode = 'incremental' AND watermark IS NOT NULL
  AND run_id NOT IN (SELECT batch_id FROM order_changes)
UNION ALL
SELECT DISTINCT batch_id, 'uncommitted_batch' FROM order_changes
WHERE batch_id NOT IN (SELECT run_id FROM sync_ledger WHERE watermark IS NOT NULL)
"""


def orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake files of runs that never committed, and empty leftovers."""
    return FL.orphan_files(read_table(spark, tables_dir, "lake_files"), _ledger(spark, tables_dir))


ORPHAN_FILES_SQL = """
SELECT file_path, run_id,
       CASE WHEN run_id NOT IN (SELECT run_id FROM sync_ledger WHERE watermark IS NOT NULL) THEN 'uncommitted_run'
            ELSE 'empty' END AS reason
FROM (SELECT DISTINCT * FROM lake_files)
WHERE run_id NOT IN (SELECT run_id FROM sync_ledger WHERE watermark IS NOT NULL) OR file_size_bytes = 0
"""


def write_volume_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and records each run wrote, from the file listing."""
    return FL.write_volume(read_table(spark, tables_dir, "lake_files"))


WRITE_VOLUME_BY_RUN_SQL = """
SELECT run_id, count(*) AS files, sum(file_size_bytes) AS bytes, sum(record_count) AS records,
       count(*) FILTER (WHERE record_count IS NULL) AS unknown_counts
FROM (SELECT DISTINCT * FROM lake_files) GROUP BY run_id
"""


def consolidate_small_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition of the listing: whether it is fragmented and how many files it should have."""
    return FL.consolidation_plan(read_table(spark, tables_dir, "lake_files"))


CONSOLIDATE_SMALL_FILES_SQL = """
SELECT partition_value, count(*) AS files, sum(file_size_bytes) AS total_bytes,
       count(*) FILTER (WHERE file_size_bytes < 104857600) AS small_files,
       greatest(1, CAST(ceil(sum(file_size_bytes) / 134217728) AS BIGINT)) AS target_files,
       count(*) FILTER (WHERE file_size_bytes < 104857600) >= 2 AS rewrite
FROM (SELECT DISTINCT * FROM lake_files) GROUP BY partition_value
"""


def schema_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, source columns the lake lacks and lake columns the source lacks."""
    return SC.schema_drift(read_table(spark, tables_dir, "column_catalog"))


def source_type_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source columns whose declared type changed from one run to the next."""
    return SC.source_type_changes(read_table(spark, tables_dir, "column_catalog"))


SOURCE_TYPE_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT run_id, column_name, data_type FROM column_catalog WHERE side = 'source'),
p AS (SELECT *, lag(data_type) OVER (PARTITION BY column_name ORDER BY run_id) AS old_type FROM s)
SELECT run_id, column_name, old_type, data_type AS new_type FROM p
WHERE old_type IS NOT NULL AND old_type <> data_type
"""


def day_partition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows stored under a day that is not the date of their creation time."""
    return SC.day_partition_audit(read_table(spark, tables_dir, "lake_orders"))


DAY_PARTITION_AUDIT_SQL = """
SELECT order_id, order_date, strftime(created_at, '%Y-%m-%d') AS expected_date FROM lake_orders
WHERE order_date IS DISTINCT FROM strftime(created_at, '%Y-%m-%d')
"""


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities written several ways in the source (case, blanks, Unicode form)."""
    return SC.city_name_variants(read_table(spark, tables_dir, "source_orders"))
