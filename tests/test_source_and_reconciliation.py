import datetime as dt

import pytest

from lakesync.operators import extract as X


def test_window_bounds_exclusive_lower_inclusive_upper(spark):
    t = dt.datetime(2026, 9, 1, 12, 0)
    rows = [(1, t - dt.timedelta(minutes=10)), (2, t - dt.timedelta(minutes=10, microseconds=-1)), (3, t),
            (4, t + dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(rows, "order_id long, updated_at timestamp_ntz")
    got = {r.order_id for r in X.change_window(df, t - dt.timedelta(minutes=10), t).collect()}
    assert got == {2, 3}
    assert {r.order_id for r in X.change_window(df, None, t).collect()} == {1, 2, 3}


@pytest.mark.parametrize("rows,slices", [(999, 1), (1000, 2), (7000, 8), (50_000, 8), (0, 1)])
def test_slice_count_follows_rows(rows, slices):
    assert X.slice_count(rows) == slices


def test_slices_cover_every_key_once(spark):
    import random

    rnd = random.Random(7)
    keys = sorted({rnd.randrange(0, 10**12) for _ in range(3000)} | {0, 10**12})
    df = spark.createDataFrame([(k,) for k in keys], "order_id long")
    stats = X.window_stats(df)
    plan = X.slice_plan(df, stats).collect()
    assert sum(r.rows for r in plan) == len(keys)
    for r in plan:
        assert r.rows == sum(1 for k in keys if r.key_from <= k < r.key_to)
