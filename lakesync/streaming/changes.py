"""Streaming jobs over change rows: upsert, latest status, deletes feed, dedup and hourly counts.

Upserts append what arrives and merge it with the base table on read; revenue adds up the differences
that each micro-batch makes. The others keep, per key, the
greatest version seen so far - a stateful streaming aggregation (``max`` over a struct that starts with
the ordering columns). The maximum is commutative, so the
final state does not depend on how rows are split into micro-batches or in which order they
arrive, and Spark keeps the per-key state in the checkpoint.

Each micro-batch's updated keys are written by ``foreachBatch`` into their own epoch partition of
an output log. Replaying an epoch after a restart overwrites the same partition, so no row is
applied twice; reading the log takes the newest epoch per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions import day_partition, is_soft_deleted, ntz_epoch_micros, ntz_hour, ntz_literal
from lakesync.operators.keys import in_ranges, key_ranges
from lakesync.operators.versions import (
    base_versions,
    change_versions,
    current_lake,
    drop_deleted,
    lake_projection,
    newest_first,
    newest_per_key,
    newest_versions,
)
from lakesync.spec import CHANGES_SCHEMA, LAKE_SCHEMA, MONEY_SUM, SOURCE_COLUMNS, SOURCE_LOG_SCHEMA

_EPOCH = "_epoch"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output log."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def log(self) -> str:
        return f"{self.root}/log"


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows arriving as Parquet files in the folder ``path``.

    A table stored as one file is streamed from its folder with a file-name filter, since a
    streaming file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])
    if single:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       schema: T.StructType = CHANGES_SCHEMA) -> DataFrame:
    """Change rows arriving as Parquet files under ``path``."""
    return stream_parquet(spark, path, schema, max_files_per_trigger)


def newest_by_key(stream: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Streaming aggregation keeping, per key, the row with the greatest ``order`` columns."""
    version = F.struct(*[F.col(c) for c in list(order) + [p for p in payload if p not in order]])
    return stream.groupBy(*keys).agg(F.max(version).alias("v")).select(*keys, "v.*")


def _write_epoch(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn(_EPOCH, F.lit(epoch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(_EPOCH).parquet(path))

    return write


def run_to_log(updates: DataFrame, paths: StreamPaths, query_name: str | None = None,
               available_now: bool = True):
    """Run an update-mode aggregation into the epoch log; with ``available_now`` the call returns
    once every file present at the start has been processed."""
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_write_epoch(paths.log))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def log_newest(rows: DataFrame, paths: StreamPaths, keys: Sequence[str], order: Sequence[str],
               payload: Sequence[str]) -> None:
    """Append the newest row per key of every micro-batch to the log, until all present files are read.

    No state is kept: whoever reads the log picks the newest row over all batches.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(paths.log)(newest_by_key(batch, keys, order, payload), epoch_id)

    query = (
        rows.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def log_rows(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    """All rows of the log with their epoch; none before the first micro-batch."""
    schema = T.StructType([*schema.fields, T.StructField(_EPOCH, T.LongType())])
    try:
        return spark.read.schema(schema).parquet(paths.log)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def read_log(spark: SparkSession, paths: StreamPaths, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current state in the log: per key, the row of its newest epoch."""
    return newest_per_key(log_rows(spark, paths, schema), keys, [F.col(_EPOCH).desc()]).drop(_EPOCH)


# -- the jobs ------------------------------------------------------------------------------------

def upsert_changes(spark: SparkSession, base_path: str, changes_path: str, paths: StreamPaths,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the change stream into the lake; returns the kept orders.

    Changes are only appended as they arrive; the base table stays where it is and is merged with them
    on read, so neither takes room in streaming state.
    """
    changes = read_change_stream(spark, changes_path, max_files_per_trigger)
    payload = [c for c in SOURCE_COLUMNS if c not in ("order_id", "updated_at")]
    log_newest(changes, paths, ["order_id"], ["updated_at", "batch_id"], payload)
    base = spark.read.schema(LAKE_SCHEMA).parquet(base_path)
    return lake_projection(current_lake(base, log_rows(spark, paths, CHANGES_SCHEMA)))


def apply_change_log(spark: SparkSession, base_path: str, log_path: str, paths: StreamPaths,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the source's own change log; returns the kept orders.

    The last log entry of an order decides, whatever the base table holds, so removals without a trace
    in the source and late commits count too. Orders without entries keep their stored row.
    """
    entries = stream_parquet(spark, log_path, SOURCE_LOG_SCHEMA, max_files_per_trigger)
    log_newest(entries, paths, ["order_id"], ["log_pos"], ["op", *[c for c in SOURCE_COLUMNS if c != "order_id"]])
    newest = newest_per_key(log_rows(spark, paths, SOURCE_LOG_SCHEMA), ["order_id"], [F.col("log_pos").desc()])
    logged = newest.where("op <> 'delete'").withColumn("order_date", day_partition("created_at"))
    stored = spark.read.schema(LAKE_SCHEMA).parquet(base_path).join(newest.select("order_id"), "order_id", "left_anti")
    return drop_deleted(lake_projection(stored).unionByName(lake_projection(logged)))


_PAID_SCHEMA = "order_id long, log_pos long, commit_time timestamp_ntz, paid boolean"


def stalled_orders(spark: SparkSession, log_path: str, paths: StreamPaths, hours: int = 24,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders that stay paid for more than ``hours``, from the change log as it arrives.

    Returns ``order_id``, ``paid_since`` and ``left_at``, which is null while the order still waits; such an
    order is reported as soon as any entry is ``hours`` newer. Every micro-batch is only appended in short
    form, so late or repeated deliveries and restarts change nothing, and updates that leave an order paid do
    not start its time anew.
    """
    paid = (F.upper(F.trim("status")) == "PAID") & ~is_soft_deleted("is_deleted") & (F.col("op") != "delete")

    def write(batch: DataFrame, epoch_id: int) -> None:
        short = batch.select("order_id", "log_pos", "commit_time", F.coalesce(paid, F.lit(False)).alias("paid"))
        _write_epoch(paths.log)(short, epoch_id)

    entries = stream_parquet(spark, log_path, SOURCE_LOG_SCHEMA, max_files_per_trigger)
    query = entries.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()

    seen = log_rows(spark, paths, spark.createDataFrame([], _PAID_SCHEMA).schema)
    now = seen.agg(F.max("commit_time")).first()[0]
    by_place = Window.partitionBy("order_id").orderBy("log_pos")
    left = F.first(F.when(~F.col("paid"), F.col("commit_time")), ignorenulls=True).over(by_place.rowsBetween(1, Window.unboundedFollowing))
    spells = seen.select(
        "order_id", F.col("commit_time").alias("paid_since"), left.alias("left_at"),
        (F.col("paid") & ~F.coalesce(F.lag("paid").over(by_place), F.lit(False))).alias("starts"),
    ).where("starts")
    until = F.col("left_at") if now is None else F.coalesce("left_at", ntz_literal(now))
    return spells.where(until > F.col("paid_since") + F.make_dt_interval(hours=F.lit(hours))).drop("starts")


def _contribution(state: DataFrame, sign: int) -> DataFrame:
    """Revenue contribution of kept rows per city, signed (+ for new winners, - for replaced ones)."""
    kept = state.where(~is_soft_deleted("is_deleted"))
    return kept.groupBy("city").agg(
        (F.sum("amount") * sign).alias("total_amount"),
        (F.count(F.lit(1)) * sign).alias("orders"),
        (F.count("amount") * sign).alias("amounts"),
    )


_REVENUE = "city string, total_amount decimal(38,2), orders bigint, amounts bigint, _epoch bigint"


def _revenue_after(spark: SparkSession, path: str, before_epoch: int | None = None) -> DataFrame:
    """Revenue per city after the newest micro-batch, or after the newest before a given one."""
    rows = spark.read.schema(_REVENUE).parquet(path)
    if before_epoch is not None:
        rows = rows.where(F.col(_EPOCH) < before_epoch)
    last = rows.agg(F.max(_EPOCH)).first()[0]
    return rows.where(F.col(_EPOCH) == F.lit(last)).drop(_EPOCH)


def _write_revenue(rows: DataFrame, path: str, epoch_id: int) -> None:
    summed = rows.groupBy("city").agg(
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
        F.sum("orders").cast("long").alias("orders"), F.sum("amounts").cast("long").alias("amounts"),
    ).where(F.col("orders") > 0)
    _write_epoch(path)(summed.coalesce(1), epoch_id)


def revenue_by_city(spark: SparkSession, base_path: str, changes_path: str, paths: StreamPaths,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue by exact city over the upserted lake state, kept current batch by batch.

    The base table is summed up once, before the first micro-batch. Each micro-batch then looks up what
    its orders were before, in the base and the log, and adds the difference between their old and new
    image. Nothing is kept in streaming state, and the lookup skips row groups without these orders.
    """
    revenue = f"{paths.root}/revenue"
    base = spark.read.schema(LAKE_SCHEMA).parquet(base_path)
    columns = ["city", "amount"]
    try:
        _revenue_after(spark, revenue)
    except AnalysisException:
        _write_revenue(_contribution(base, 1), revenue, -1)

    def write(batch: DataFrame, epoch_id: int) -> None:
        new = newest_per_key(change_versions(batch, columns, with_partition=False), ["order_id"], newest_first()).persist()
        near = in_ranges("order_id", key_ranges(new, "order_id"))
        logged = log_rows(spark, paths, new.schema).where(F.col(_EPOCH) < epoch_id)
        before = base_versions(base.where(near), columns, with_partition=False).unionByName(logged.where(near).drop(_EPOCH))
        old = newest_versions(before.join(new.select("order_id"), "order_id", "left_semi")).persist()
        after = newest_versions(old.unionByName(new))
        changed = _contribution(after, 1).unionByName(_contribution(old, -1))
        _write_revenue(_revenue_after(spark, revenue, before_epoch=epoch_id).unionByName(changed), revenue, epoch_id)
        _write_epoch(paths.log)(new.sortWithinPartitions("order_id"), epoch_id)
        old.unpersist()
        new.unpersist()

    changes = read_change_stream(spark, changes_path, max_files_per_trigger)
    query = (
        changes.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return _revenue_after(spark, revenue).select(
        "city",
        F.when(F.col("amounts") > 0, F.col("total_amount")).cast(MONEY_SUM).alias("total_amount"),
        F.col("orders").cast("long").alias("orders"),
    )


_STATUS_STATE = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField("updated_at", T.TimestampNTZType()),
     T.StructField("batch_id", T.LongType()), T.StructField("status", T.StringType()),
     T.StructField("is_deleted", T.IntegerType())]
)


def order_status_updates(change_stream: DataFrame) -> DataFrame:
    return newest_by_key(change_stream, ["order_id"], ["updated_at", "batch_id"], ["status", "is_deleted"])


def order_status(spark: SparkSession, changes_path: str, paths: StreamPaths,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest known status of every order seen in the change stream; deleted orders stay."""
    run_to_log(order_status_updates(read_change_stream(spark, changes_path, max_files_per_trigger)), paths)
    return read_log(spark, paths, ["order_id"], _STATUS_STATE).select(
        "order_id", "status", "is_deleted", "updated_at", "batch_id"
    )


def deleted_orders(spark: SparkSession, changes_path: str, paths: StreamPaths,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders whose latest state is soft-deleted; an order revived later drops out."""
    state = order_status(spark, changes_path, paths, max_files_per_trigger)
    return state.where(is_soft_deleted("is_deleted")).select("order_id", F.col("updated_at").alias("deleted_at"))


_VERSION_KEYS = ["order_id", "updated_at"]
_DEDUP_PAYLOAD = [c for c in CHANGES_SCHEMA.fieldNames() if c not in _VERSION_KEYS]


def dedup_updates(change_stream: DataFrame, state_horizon: str | None = None) -> DataFrame:
    """Per version (order, change time), the copy with the smallest batch: the first delivery.

    The smallest batch is the greatest ``-batch_id``. With ``state_horizon`` (an event-time delay
    such as ``"2 days"``) the state of versions older than the watermark is dropped, bounding it;
    copies arriving later than that are then dropped as late, so the horizon must exceed how late
    copies can arrive. Without it the state holds every version and any arrival order is exact.
    """
    keys = list(_VERSION_KEYS)
    if state_horizon:  # watermarks need an instant; the change time counts as UTC
        change_stream = change_stream.withColumn("_event_time", F.timestamp_micros(ntz_epoch_micros("updated_at")))
        change_stream = change_stream.withWatermark("_event_time", state_horizon)
        keys.append("_event_time")
    ranked = change_stream.withColumn("_first", -F.col("batch_id"))
    agg = newest_by_key(ranked, keys, ["_first"], _DEDUP_PAYLOAD)
    return agg.drop("_first", "_event_time")


def dedup_changes(spark: SparkSession, changes_path: str, paths: StreamPaths,
                  max_files_per_trigger: int | None = None, state_horizon: str | None = None) -> DataFrame:
    """One row per version: the delivery of the smallest batch; overlap re-reads are dropped."""
    run_to_log(dedup_updates(read_change_stream(spark, changes_path, max_files_per_trigger), state_horizon), paths)
    return read_log(spark, paths, _VERSION_KEYS, CHANGES_SCHEMA).select(*CHANGES_SCHEMA.fieldNames())


_IMAGE_STATE = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField("updated_at", T.TimestampNTZType()),
     T.StructField("batch_id", T.LongType()), T.StructField("is_deleted", T.IntegerType())]
)


def version_image_updates(change_stream: DataFrame) -> DataFrame:
    """Per version, its image: the copy with the greatest batch."""
    return newest_by_key(change_stream, _VERSION_KEYS, ["batch_id"], ["is_deleted"])


def hourly_counts(images: DataFrame) -> DataFrame:
    """Distinct versions and deleted versions per hour of change time (no zone shift)."""
    return images.groupBy(ntz_hour("updated_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(is_soft_deleted("is_deleted")).alias("deletes"),
    )


def change_counts_hourly(spark: SparkSession, changes_path: str, paths: StreamPaths,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts of changed versions and deletes; late rows are never dropped."""
    run_to_log(version_image_updates(read_change_stream(spark, changes_path, max_files_per_trigger)), paths)
    return hourly_counts(read_log(spark, paths, _VERSION_KEYS, _IMAGE_STATE))
