"""The JDBC source against an in-process Derby database (no server, no port)."""

import dataclasses
import datetime as dt
import uuid
from decimal import Decimal
from lakesync.operators.extract import balanced_slices
from lakesync.sources.tables import read_table

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"
T0 = dt.datetime(2026, 9, 7, 12, 0)


def _rows():
    # Made-up orders: sparse keys in three far-apart ranges, a few soft deletes, odd flags.
    rows = []
    for i in range(2500):
        key = (i % 3) * 10**9 + i
        flag = 1 if i % 97 == 0 else (2 if i % 211 == 0 else (None if i % 307 == 0 else 0))
        rows.append((key, i % 50, "Pune" if i % 2 else None, "Books", Decimal(i) / 4, "PAID", flag,
                     T0 - dt.timedelta(days=30), T0 + dt.timedelta(seconds=i, microseconds=123456)))
    return rows


def test_balanced_slices_of_the_given_orders(spark, sf001):
    keys = sorted(r.order_id for r in read_table(spark, sf001, "source_orders").select("order_id").collect())

    def count(first, last, width):
        cells = {}
        for key in keys:
            if first <= key <= last:
                cells[(key - first) // width] = cells.get((key - first) // width, 0) + 1
        return cells.items()

    slices = balanced_slices(count, keys[0], keys[-1], len(keys), 8)
    held = [sum(first <= key <= last for key in keys) for first, last in slices]
    assert sum(held) == len(keys) and max(held) <= 2 * len(keys) / 8
