"""Readers see whole versions of the lake, and few keys are found without reading whole days."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from lakesync import sync
from lakesync.operators.keys import days_holding, in_ranges, key_ranges
from lakesync.operators.reconcile import differing_ranges, value_reconciliation
from lakesync.plans import reconciliation, sync_jobs
from lakesync.session import new_work_dir
from lakesync.sinks.lake import Lake, Version
from lakesync.sources.tables import read_table
from lakesync.spec import ORDERS
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (sync_jobs.restore_to_run, sync_jobs.RESTORE_TO_RUN_SQL),
    (sync_jobs.sync_all_tables, sync_jobs.SYNC_ALL_TABLES_SQL),
    (sync_jobs.compact_busiest_days, sync_jobs.COMPACT_BUSIEST_DAYS_SQL),
    (reconciliation.differing_key_ranges, reconciliation.DIFFERING_KEY_RANGES_SQL),
])
def test_job_matches_its_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), sql)


def rows_of(df):
    return sorted(map(tuple, df.drop("ingested_at").collect()), key=str)


class StoppingLake(Lake):
    """Stops when half of the orders of a job are written."""

    def write_part(self, rows, rebalance=True):
        super().write_part(rows.where(F.col(self.spec.key) % 2 == 0), rebalance)
        raise InterruptedError


def untidy_lake(spark, tables):
    """The given lake with several small files a day, and a few orders put under a wrong one for this test."""
    lake = sync_jobs.take_over_lake(spark, tables, "untidy")
    day = F.when(F.col("order_id") % 50 == 7, F.lit("2026-06-02")).otherwise(F.col("order_date"))
    rows = lake.read_base(spark).withColumn("order_date", day).repartition(3)
    lake.publish(spark, dataclasses.replace(lake.version(spark), adopted=None, parts=((lake.write_part(rows, rebalance=False), None),)))
    return lake


@pytest.mark.parametrize("job", [
    lambda spark, lake, source: sync.incremental_run(spark, lake, source, mode=sync.MERGE_ON_WRITE),
    lambda spark, lake, source: sync.compact(spark, lake),
    lambda spark, lake, source: sync.compact_busiest(spark, lake),
    lambda spark, lake, source: sync.refile(spark, lake),
    lambda spark, lake, source: sync.consolidate(spark, lake),
    lambda spark, lake, source: sync.repair_from_source(spark, lake, source.df),
], ids=["merge", "compact", "compact busiest", "refile", "consolidate", "repair"])
def test_stopped_job_changes_nothing_and_the_next_one_completes(spark, sf0001, job):
    lake, source = untidy_lake(spark, sf0001), sync_jobs.source(spark, sf0001)
    before, reader = rows_of(lake.read_snapshot(spark)), lake.read_snapshot(spark)
    runs = lake.read_ledger(spark).count()
    with pytest.raises(InterruptedError):
        job(spark, StoppingLake(lake.root), source)
    assert rows_of(lake.read_snapshot(spark)) == before and lake.read_ledger(spark).count() == runs
    job(spark, lake, source)
    assert rows_of(reader) == before  # a reader that began before the change still finds every row
    fresh = untidy_lake(spark, sf0001)
    job(spark, fresh, source)
    assert rows_of(lake.read_snapshot(spark)) == rows_of(fresh.read_snapshot(spark))


def test_parts_without_live_days_are_dropped_and_listed(spark, sf0001):
    lake = sync_jobs.take_over_lake(spark, sf0001, "parts")
    at = Version(parts=(("load", None),)).with_days("a", {"1", "2"}).with_days("b", {"2"}).with_days("c", {"1", "3"})
    assert [name for name, _ in at.parts] == ["load", "b", "c"]
    sync.compact(spark, lake)
    first = lake.version(spark)
    lake.replace_base(lake.read_base(spark))
    assert lake.former_folders(spark, keep=1) == sorted(
        {f"{lake.root}/base/part={name}" for name, _ in first.parts} | set(lake.former_folders(spark, keep=2)))


def test_restore_goes_back_before_a_compaction(spark, sf0001):
    lake = sync_jobs.take_over_lake(spark, sf0001, "restored")
    early = lake.read_pending(spark).where("batch_id <= 150")
    want = rows_of(sync_jobs.synced_rows(sync.merge_into(lake.read_base(spark), early)))
    sync.compact(spark, lake)
    sync.restore_to_run(spark, lake, 150)
    assert rows_of(sync_jobs.synced_rows(lake.read_snapshot(spark))) == want
    last = lake.read_ledger(spark).orderBy(F.desc("run_id")).first()
    assert last["mode"] == "restore" and lake.read_ledger(spark).where("run_id = 150").count() == 1
    ledger = Lake(new_work_dir(spark, "no-watermark"))
    ledger.create(spark)
    with pytest.raises(RuntimeError, match="no committed watermark"):
        sync.restore_to_run(spark, ledger, 150)


def rows_scanned(df):
    """Rows that the file scans of a finished plan passed on."""
    df.collect()
    plan, seen = [df._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            plan.append(node.executedPlan())
            continue
        if node.nodeName().startswith("Scan"):
            seen += node.metrics().get("numOutputRows").get().value()
        plan += [node.children().apply(k) for k in range(node.children().size())]
    return seen


def test_few_keys_are_found_without_reading_whole_days(spark):
    lake = Lake(new_work_dir(spark, "keys"))
    days = F.date_add(F.lit("2026-07-01"), (F.col("id") % 10).cast("int")).cast("string")
    orders = spark.range(0, 400_000, 2).select(
        F.col("id").alias("order_id"), days.alias("order_date"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in ORDERS.lake_schema if f.name not in ("order_id", "order_date")])
    lake.create(spark)
    lake.replace_base(orders)
    base, total = lake.read_base(spark), orders.count()
    present, absent = (spark.createDataFrame([(k,)], "order_id bigint") for k in (200_008, 200_009))
    assert days_holding(base, present, "order_id", "order_date") == {"2026-07-09"}
    assert rows_scanned(base.where(in_ranges("order_id", [(200_008, 200_008)]))) <= total / 5
    assert days_holding(base, absent, "order_id", "order_date") == set()
    assert rows_scanned(base.where(in_ranges("order_id", [(200_009, 200_009)]))) <= total / 50
    assert rows_scanned(base.where(in_ranges("order_id", [(500_000, 600_000)]))) == 0


def test_key_ranges_hold_all_keys_and_leave_wide_gaps_out(spark):
    keys = spark.range(0, 3000).select((F.col("id") % 3 * 10**12 + F.col("id")).alias("k"))
    ranges = key_ranges(keys, "k")
    assert len(ranges) <= 50 and keys.where(~in_ranges("k", ranges)).count() == 0
    assert sum(high - low for low, high in ranges) < 10**5
    assert key_ranges(keys.where("k < 0"), "k") == []
    assert key_ranges(keys.select(F.format_string("%05d", "k").alias("k")).where("k < '00010'"), "k") == [("00000", "00009")]


def test_ranges_find_what_the_full_comparison_finds(spark, sf001):
    source, ledger = read_table(spark, sf001, "source_orders"), read_table(spark, sf001, "sync_ledger")
    kept = read_table(spark, sf001, "lake_orders")
    upper = reconciliation._watermark(ledger)
    found = differing_ranges(source, kept, upper).agg(*[F.sum(c) for c in ("missing", "extra", "different")]).first()
    issues = {r.issue: r["count"] for r in value_reconciliation(source, kept, upper).groupBy("issue").count().collect()}
    assert tuple(found) == tuple(issues[kind] for kind in ("missing", "extra", "different"))
