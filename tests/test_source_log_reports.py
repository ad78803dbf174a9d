"""Change-log reports against their SQL."""

import pytest

from lakesync.plans import source_log_reports as R
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "report,sql",
    [
        (R.order_version_history, R.ORDER_VERSION_HISTORY_SQL),
        (R.revenue_movement_by_day, R.REVENUE_MOVEMENT_BY_DAY_SQL),
        (R.sync_history_replay, R.SYNC_HISTORY_REPLAY_SQL),
        (R.backlog_by_day_end, R.BACKLOG_BY_DAY_END_SQL),
    ],
)
def test_report_equals_sql(spark, data_root, tables, report, sql):
    assert_same(report(spark, f"{data_root}/{tables}"), duck(f"{data_root}/{tables}"), sql)
