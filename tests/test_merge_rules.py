"""Edge cases of versions, merges, deletes and partitions, on small rows built here."""

import dataclasses
import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync import sync
from lakesync.functions import day_partition, is_soft_deleted, money, ntz_hour, ntz_millis_between, text_to_timestamp, timestamp_text
from lakesync.operators.merge import merge_into, prepare_batch
from lakesync.operators.versions import current_lake, newest_per_key, newest_first
from lakesync.session import new_work_dir
from lakesync.sinks.hudi import table_options
from lakesync.sinks.lake import Lake
from lakesync.sources.tables import check_schema
from lakesync.spec import LAKE_SCHEMA, ORDERS, SOURCE_SCHEMA, TableSpec

# A live order of the given tables; cases change the fields they are about.
GIVEN = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/source_orders.parquet", filters=[("is_deleted", "=", 0)]).slice(0, 1).to_pylist()[0]
CREATED, CHANGED = GIVEN["created_at"], GIVEN["updated_at"]
DAY = f"{CREATED:%Y-%m-%d}"


def order(order_id, minutes, amount, **fields):
    """The given order under another id, last changed some minutes later."""
    changed = GIVEN | {"order_id": order_id, "updated_at": CHANGED + dt.timedelta(minutes=minutes), "amount": Decimal(amount)} | fields
    return tuple(changed[column] for column in SOURCE_SCHEMA.fieldNames())


def source_df(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMA)


def lake_rows(spark, rows):
    out = [r + (dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc), r[7].strftime("%Y-%m-%d")) for r in rows]
    return spark.createDataFrame(out, LAKE_SCHEMA)


def pending_rows(spark, rows, batch):
    out = [r + (dt.datetime(2026, 9, 2, tzinfo=dt.timezone.utc), r[7].strftime("%Y-%m-%d"), batch) for r in rows]
    return spark.createDataFrame(out, ORDERS.pending_schema)


def by_key(df):
    return {r.order_id: r for r in df.collect()}


def test_equal_change_times_go_to_the_later_batch(spark):
    stored = lake_rows(spark, [order(8, 3, amount="5.00"), order(9, 3, amount="6.00")])
    changes = pending_rows(spark, [order(8, 3, amount="5.50")], 4).unionByName(
        pending_rows(spark, [order(8, 3, amount="5.75")], 6)
    )
    got = by_key(merge_into(stored, changes))
    assert (got[8].amount, got[9].amount) == (Decimal("5.75"), Decimal("6.00"))


def test_deleted_order_returns_with_odd_flags(spark):
    stored = lake_rows(spark, [order(k, 0, amount="20") for k in (21, 22, 23)])
    gone = pending_rows(spark, [order(k, 10, amount="20", is_deleted=1) for k in (21, 22, 23)], 2)
    back = pending_rows(spark, [order(21, 20, amount="25", is_deleted=2), order(22, 20, amount="26", is_deleted=None)], 3)
    assert by_key(merge_into(stored, gone)) == {}
    got = by_key(merge_into(stored, gone.unionByName(back)))
    assert {key: row.is_deleted for key, row in got.items()} == {21: 2, 22: None}


def test_stored_deleted_row_is_dropped_whatever_is_pending(spark):
    for changed in (0, 2, 30):
        lake = Lake(new_work_dir(spark, "flagged"))
        stored = lake_rows(spark, [order(k, 0, amount="1", is_deleted=int(k == 39)) for k in range(40)])
        changes = source_df(spark, [order(k, 5, amount="2") for k in range(changed)])
        lake.create(spark)
        lake.replace_base(stored)
        batch = prepare_batch(changes).withColumn("batch_id", F.lit(2).cast("long"))
        lake.publish(spark, dataclasses.replace(lake.version(spark), pending=(lake.write_pending(batch),)))
        assert set(by_key(lake.read_snapshot(spark))) == set(range(39))
        assert lake.count_rows(spark) == 39


def test_hours_and_spans_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.createDataFrame([("2026-09-06 00:20:00.25", "2026-09-06 02:00:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    try:
        for other in ("UTC", "America/Santiago"):  # clocks there skip the hour after this midnight
            spark.conf.set("spark.sql.session.timeZone", other)
            row = times.select(ntz_hour("a").cast("string"), ntz_millis_between("a", "b"), ntz_millis_between("b", "a")).first()
            assert tuple(row) == ("2026-09-06 00:00:00", 5_999_750, -5_999_750)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("flag,deleted", [(1, True), (0, False), (2, False), (None, False)])
def test_only_flag_one_deletes(spark, flag, deleted):
    df = spark.createDataFrame([(flag,)], "f int")
    assert df.select(is_soft_deleted("f")).first()[0] is deleted


def test_boolean_flag(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    assert [r[0] for r in df.select(is_soft_deleted("f")).collect()] == [True, False, False]


def test_amount_overflow_fails(spark):
    df = spark.createDataFrame([(Decimal("10000000000.00"),)], "a decimal(20,2)")
    with pytest.raises(PySparkException):
        df.select(money("a")).collect()
    assert df.select(money("a", strict=False)).first()[0] is None


def test_day_partition_in_daylight_gap(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30),)], "t timestamp_ntz")
        row = df.select(day_partition("t").alias("d"), timestamp_text("t").alias("s")).first()
        assert row.d == "2026-03-08" and row.s == "2026-03-08 02:30:00.000000"
        back = df.select(text_to_timestamp(timestamp_text("t"))).first()[0]
        assert back == dt.datetime(2026, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _merge(spark, stored, incoming, batch=5):
    return by_key(merge_into(lake_rows(spark, stored), pending_rows(spark, incoming, batch)))


def test_older_incoming_row_loses(spark):
    got = _merge(spark, [order(1, 10, amount="100")], [order(1, 5, amount="90")])
    assert got[1].amount == Decimal("100.00")


def test_same_version_incoming_wins(spark):
    got = _merge(spark, [order(1, 10, amount="100")], [order(1, 10, amount="90")])
    assert got[1].amount == Decimal("90.00")


def test_stale_or_unknown_delete_changes_nothing(spark):
    got = _merge(spark, [order(1, 10, amount="100")], [order(1, 5, amount="100", is_deleted=1), order(7, 20, amount="5", is_deleted=1)])
    assert set(got) == {1} and got[1].amount == Decimal("100.00")


def test_delete_then_newer_live_row_returns(spark):
    stored = lake_rows(spark, [order(1, 1, amount="100")])
    pending = pending_rows(spark, [order(1, 5, amount="100", is_deleted=1)], 3).unionByName(
        pending_rows(spark, [order(1, 9, amount="120")], 4))
    assert by_key(current_lake(stored, pending))[1].amount == Decimal("120.00")


def test_null_version_ranks_last(spark):
    df = spark.createDataFrame([(1, None, 1), (1, CHANGED, 1)], "order_id long, updated_at timestamp_ntz, batch_id long")
    assert newest_per_key(df, ["order_id"], newest_first()).first().updated_at == CHANGED


def data_files(spark, lake):
    return {r.file_path for r in sync.file_listing(spark, lake).collect()}


def test_schema_check_names_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "x")], "order_id long, coupon_code string").write.parquet(path)
    with pytest.raises(ValueError, match="coupon_code"):
        check_schema(spark, path, SOURCE_SCHEMA)


def bytes_shuffled(df):
    df.collect()
    plan, size = [df._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        if node.nodeName() == "Exchange":
            size += node.metrics().get("dataSize").get().value()
        plan += [node.children().apply(k) for k in range(node.children().size())]
    return size


def test_merge_of_many_keys_shuffles_whole_stored_rows_once(spark):
    stored = lake_rows(spark, [order(k, 5, amount="1", city="a long city name " * 20) for k in range(2000)])
    incoming = pending_rows(spark, [order(k, k % 10, amount="2") for k in range(0, 2000, 2)], 2)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        once = bytes_shuffled(stored.repartition(4, "order_id"))
        merged = merge_into(stored, incoming)
        assert bytes_shuffled(merged) < 1.5 * once
        amounts = {key: row.amount for key, row in by_key(merged).items()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert amounts == {k: 2 if k % 2 == 0 and k % 10 >= 5 else 1 for k in range(2000)}


def test_hudi_gets_the_column_roles_of_a_table():
    assert table_options(BERTHS) == {
        "hoodie.table.name": "port_berths",
        "hoodie.datasource.write.recordkey.field": "berth",
        "hoodie.datasource.write.precombine.field": "seen",
        "hoodie.datasource.write.partitionpath.field": "opened_day",
    }


@pytest.mark.parametrize("text", ["1999-12-31 23:59:59.000001", "2026-03-29 02:30:00.500000", "2026-01-01 00:00:00.000000"])
def test_watermark_text_round_trip(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(F.col("t").cast("timestamp_ntz").alias("w")).select(
        timestamp_text("w").alias("text"), (text_to_timestamp(timestamp_text("w")) == F.col("w")).alias("same")
    ).first()
    assert (row.text, row.same) == (text, True)


BERTHS = TableSpec(
    table_name="port.berths", key="berth", change_time="seen", delete_flag="closed", partition_source="opened",
    partition="opened_day", optional=("depth",),
    columns=T.StructType([
        T.StructField("berth", T.LongType()),
        T.StructField("quay", T.StringType()),
        T.StructField("closed", T.BooleanType()),
        T.StructField("opened", T.TimestampNTZType()),
        T.StructField("seen", T.TimestampNTZType()),
        T.StructField("depth", T.DoubleType()),
    ]),
)


def test_refiling_rewrites_only_the_days_concerned(spark):
    lake = Lake(new_work_dir(spark, "misplaced"))
    days = [dt.datetime(2026, 7, d, 22) for d in (1, 2, 3)]
    stored = lake_rows(spark, [order(k, 0, amount="3", created_at=days[k % 3]) for k in range(9)])
    wrong = F.when(F.col("order_id").isin(0, 3, 6), F.lit("2026-07-09")).when(F.col("order_id") == 1, F.lit("2026-07-01"))
    lake.create(spark)
    lake.replace_base(stored.withColumn("order_date", F.coalesce(wrong, "order_date")))

    def files(day):
        return {r.file_path for r in sync.file_listing(spark, lake).where(F.col("partition_value") == day).collect()}

    untouched = files("2026-07-03")
    assert sync.refile(spark, lake) == {"2026-07-01", "2026-07-02", "2026-07-09"}
    assert files("2026-07-03") == untouched and not files("2026-07-09")
    assert {r.order_id: r.order_date for r in lake.read_base(spark).collect()} == {k: f"2026-07-0{k % 3 + 1}" for k in range(9)}
    assert sync.refile(spark, lake) == set()
