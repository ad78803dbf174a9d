"""The physical plans keep filters at the scan and stay in the JVM."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from lakesync.operators.extract import change_window
from lakesync.plans import change_audit, lake_reports, reconciliation
from lakesync.sources.tables import read_table


def _formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_window_is_pushed_to_the_scan(spark, sf001):
    src = read_table(spark, sf001, "source_orders")
    plan = _plan(change_window(src, dt.datetime(2026, 9, 7, 12), dt.datetime(2026, 9, 7, 18)))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at," in plan
    assert "LessThanOrEqual(updated_at," in plan


def test_partition_filter_reaches_a_partitioned_base(spark, sf001, tmp_path):
    path = str(tmp_path / "base")
    read_table(spark, sf001, "lake_orders").write.partitionBy("order_date").parquet(path)
    stored = spark.read.schema(read_table(spark, sf001, "lake_orders").schema).parquet(path)
    text = _formatted(stored.where(F.col("order_date").isin("2026-07-01", "2026-07-02")))
    assert "PartitionFilters: [order_date" in text and "2026-07-01" in text


def test_reports_prune_columns_and_run_no_python(spark, sf001):
    plan = _plan(lake_reports.revenue_by_city(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,city:string,amount:decimal(12,2),is_deleted:int,updated_at:" in plan
    assert "WindowGroupLimit" in plan
    for job in (lake_reports.revenue_by_day, lake_reports.top_customers_by_revenue, change_audit.change_type_per_batch,
                change_audit.live_rows_after_each_run, reconciliation.value_reconciliation):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
