import pytest

from lakesync.plans import lake_reports as L
from tests.oracle import assert_same, duck

CASES = {
    "revenue_by_city": (L.revenue_by_city, L.REVENUE_BY_CITY_SQL),
    "revenue_by_day": (L.revenue_by_day, L.REVENUE_BY_DAY_SQL),
    "top_customers_by_revenue": (L.top_customers_by_revenue, L.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "status_mix_by_day": (L.status_mix_by_day, L.STATUS_MIX_BY_DAY_SQL),
    "emptied_partitions": (L.emptied_partitions, L.EMPTIED_PARTITIONS_SQL),
    "merged_snapshot_read": (L.merged_snapshot_read, L.MERGED_SNAPSHOT_SQL),
    "lake_as_of_run": (L.lake_as_of_run, L.LAKE_AS_OF_RUN_SQL),
    "hard_deleted_orders": (L.hard_deleted_orders, L.HARD_DELETED_ORDERS_SQL),
    "lake_days_scan": (L.lake_days_scan, L.LAKE_DAYS_SCAN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    job, sql = CASES[name]
    assert_same(job(spark, tables), duck(tables), sql)
