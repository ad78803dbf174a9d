import math

import pandas as pd
import pytest

from lakesync.plans import change_audit as C
from lakesync.plans import lake_reports as L
from tests.oracle import assert_same, duck

CASES = {
    "latest_version_per_order": (C.latest_version_per_order, C.LATEST_VERSION_PER_ORDER_SQL),
    "batch_metrics": (C.batch_metrics, C.BATCH_METRICS_SQL),
    "partitions_touched_per_batch": (C.partitions_touched_per_batch, C.PARTITIONS_TOUCHED_PER_BATCH_SQL),
    "duplicate_deliveries": (C.duplicate_deliveries, C.DUPLICATE_DELIVERIES_SQL),
    "overlap_reread_stats": (C.overlap_reread_stats, C.OVERLAP_REREAD_STATS_SQL),
    "late_commit_rows": (C.late_commit_rows, C.LATE_COMMIT_ROWS_SQL),
    "deleted_then_revived": (C.deleted_then_revived, C.DELETED_THEN_REVIVED_SQL),
    "status_transitions": (C.status_transitions, C.STATUS_TRANSITIONS_SQL),
    "change_skew_by_customer": (C.change_skew_by_customer, C.CHANGE_SKEW_BY_CUSTOMER_SQL),
    "approx_heavy_customers": (C.approx_heavy_customers, C.APPROX_HEAVY_CUSTOMERS_SQL),
    "soft_delete_flag_profile": (C.soft_delete_flag_profile, C.SOFT_DELETE_FLAG_PROFILE_SQL),
    "changed_orders_between_runs": (C.changed_orders_between_runs, C.CHANGED_ORDERS_BETWEEN_RUNS_SQL),
    "live_rows_after_each_run": (C.live_rows_after_each_run, C.LIVE_ROWS_AFTER_EACH_RUN_SQL),
    "replay_idempotence_check": (C.replay_idempotence_check, C.REPLAY_IDEMPOTENCE_CHECK_SQL),
    "versions_per_order": (C.versions_per_order, C.VERSIONS_PER_ORDER_SQL),
    "extract_lag_per_batch": (C.extract_lag_per_batch, C.EXTRACT_LAG_PER_BATCH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    job, sql = CASES[name]
    assert_same(job(spark, tables), duck(tables), sql)


def _replay_kinds(base: pd.DataFrame, changes: pd.DataFrame) -> dict:
    """Brute force: apply batches one by one to a dict of stored rows."""
    cols = ["customer_id", "city", "category", "amount", "status", "is_deleted", "created_at", "updated_at"]

    def payload(r):
        return tuple(None if pd.isna(r[c]) else r[c] for c in cols)

    state = {r.order_id: payload(r._asdict()) for r in base.itertuples(index=False)}
    changes = changes.drop_duplicates(["batch_id", "order_id"]).sort_values("batch_id")
    counts = {}
    for batch_id, rows in changes.groupby("batch_id", sort=True):
        before = dict(state)
        for r in rows.to_dict("records"):
            k = r["order_id"]
            p = payload(r)
            stored = before.get(k)
            if stored is not None and stored[-1] > p[-1]:
                kind = "stale"
            elif r["is_deleted"] == 1:
                kind = "delete" if stored is not None else "delete_unknown"
                state.pop(k, None)
            else:
                kind = "insert" if stored is None else ("reread" if stored == p else "update")
                state[k] = p
            counts[(batch_id, kind)] = counts.get((batch_id, kind), 0) + 1
    return counts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_types_match_replay(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    base = con.execute("SELECT * FROM lake_orders").df()
    changes = con.execute("SELECT * FROM order_changes").df()
    want = _replay_kinds(base, changes)
    got = {(r.batch_id, r.kind): r.rows for r in C.change_type_per_batch(spark, tables).collect()}
    assert got == want


def test_approx_changed_orders_per_day_within_bound(spark, sf001):
    exact = dict(duck(sf001).execute(
        "SELECT CAST(updated_at AS DATE), count(DISTINCT order_id) FROM order_changes GROUP BY 1").fetchall())
    got = {r.change_day: r.approx_orders for r in C.approx_changed_orders_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_distinct_customers_within_bound(spark, sf001):
    exact = dict(duck(sf001).execute(L.CURRENT_LAKE_CTE.replace("WITH history", "WITH history", 1)
                                      + "SELECT city, count(DISTINCT customer_id) FROM lake GROUP BY city").fetchall())
    got = {r.city: r.approx_customers for r in L.approx_distinct_customers_by_city(spark, sf001).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, sf001):
    amounts = duck(sf001).execute(
        L.CURRENT_LAKE_CTE + "SELECT city, amount FROM lake WHERE city IS NOT NULL AND amount IS NOT NULL").df()
    got = {r.city: r for r in L.approx_amount_quantiles_by_city(spark, sf001).collect()}
    assert set(got) == set(amounts.city.unique())
    for city, grp in amounts.groupby("city"):
        values = sorted(float(a) for a in grp.amount)
        n = len(values)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = float(getattr(got[city], field))
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_revenue_by_city_normalized_groups_variants(spark, sf001):
    rows = L.revenue_by_city_normalized(spark, sf001).collect()
    keys = [r.city_key for r in rows if r.city_key is not None]
    assert len(keys) == len(set(keys))
    assert all(k == " ".join(k.split()).lower() for k in keys)
    total = sum(r.orders for r in rows)
    assert total == sum(r.orders for r in L.revenue_by_city(spark, sf001).collect())
