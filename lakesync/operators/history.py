"""Audits of the change batches: what each extracted batch carried and how it relates to the lake.

Every function here is a shuffle on the order key (or on the batch) followed by small
aggregations. Per-order computations partition by ``order_id``; a batch holds at most one image
per order, so the rows of one order are bounded by the number of runs, not by the data volume.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.functions import is_soft_deleted, ntz_epoch_micros, ntz_millis_between
from lakesync.operators.versions import (
    base_versions,
    change_versions,
    newest_first,
    newest_per_key,
)
from lakesync.spec import BASE_BATCH, MONEY_SUM, PAYLOAD_COLUMNS, SOURCE_COLUMNS


def one_image_per_batch(changes: DataFrame) -> DataFrame:
    """Collapse exact copies: rows equal in (batch_id, order_id) are copies of one image."""
    return changes.dropDuplicates(["batch_id", "order_id"])


def latest_version_per_order(changes: DataFrame) -> DataFrame:
    """The newest extracted image of each order, deleted images included."""
    return newest_per_key(changes, ["order_id"], newest_first())


def batch_metrics(changes: DataFrame) -> DataFrame:
    """Per batch: orders carried and how many of them are soft deletes."""
    per_order = changes.groupBy("batch_id", "order_id").agg(
        F.max(is_soft_deleted("is_deleted").cast("int")).alias("deleted")
    )
    return per_order.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("deleted").cast("long").alias("deletes")
    )


def partitions_touched(changes: DataFrame) -> DataFrame:
    """Per batch: distinct day partitions, the first and last of them, and orders carried.

    A batch's day set bounds the partitions a pruned merge rewrites. Days are aggregated as
    dates (fixed-width values that hash-aggregate) and formatted last.
    """
    per_order = changes.groupBy("batch_id", "order_id").agg(F.min(F.col("created_at").cast("date")).alias("day"))
    return per_order.groupBy("batch_id").agg(
        F.countDistinct("day").alias("partitions"),
        F.min("day").cast("string").alias("min_date"),
        F.max("day").cast("string").alias("max_date"),
        F.count(F.lit(1)).alias("rows"),
    )


def duplicate_deliveries(changes: DataFrame) -> DataFrame:
    """Groups of identical change rows (every column equal, null equal to null) with copies.

    Candidates are found on the two key columns first; only their rows are then grouped on every
    column, so the wide grouping runs on the few repeated rows rather than the whole table.
    """
    candidates = (
        changes.groupBy("batch_id", "order_id").count().where(F.col("count") > 1).select("batch_id", "order_id")
    )
    repeated = changes.join(candidates, ["batch_id", "order_id"], "left_semi")
    return (
        repeated.groupBy(*changes.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("batch_id", "order_id", "copies")
    )


def first_capture(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change image (copies collapsed) with the first batch that captured its version.

    A version is the pair (order_id, updated_at); base rows count as batch 1. An image whose
    ``first_batch`` is smaller than its own batch repeats a version captured earlier.
    """
    keys = ["order_id", "updated_at"]
    base_pairs = base.select(*keys, F.lit(BASE_BATCH).cast("long").alias("batch_id"), F.lit(False).alias("_change"))
    change_pairs = changes.select(*keys, "batch_id", F.lit(True).alias("_change"))
    first = F.min("batch_id").over(Window.partitionBy(*keys))
    # One shuffle on the version serves both the removal of copies and the window.
    return (
        base_pairs.unionByName(change_pairs)
        .repartition(*keys)
        .dropDuplicates(["order_id", "updated_at", "batch_id", "_change"])
        .withColumn("first_batch", first)
        .where(F.col("_change"))
        .drop("_change")
    )


def overlap_reread_stats(captures: DataFrame) -> DataFrame:
    """Per batch: orders carried and how many repeat a version captured before."""
    return captures.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("first_batch") < F.col("batch_id")).cast("long")).alias("rereads"),
    )


def late_commit_rows(captures: DataFrame, previous: DataFrame) -> DataFrame:
    """Versions first captured by a batch although they changed before the previous watermark.

    Such a commit landed after the previous run had read past its change time; only the overlap
    brought it in. ``previous`` maps batch_id to the previous committed watermark.
    """
    first_seen = captures.where(F.col("first_batch") == F.col("batch_id"))
    return (
        first_seen.join(previous, "batch_id")
        .where(F.col("updated_at") <= F.col("previous_watermark"))
        .select(
            "batch_id",
            "order_id",
            "updated_at",
            "previous_watermark",
            ntz_millis_between("updated_at", "previous_watermark").alias("lateness_ms"),
        )
    )


def deleted_then_revived(changes: DataFrame) -> DataFrame:
    """Orders whose images show a soft delete followed later by a live image.

    For each image the first later live image is found with a running frame over the reversed
    order; the order's first delete that has one gives ``deleted_at`` and ``revived_at``. Exact
    copies need no removal: a copy neither adds a live image after a delete nor changes the
    first delete.
    """
    images = changes.select(
        "order_id", "batch_id", "updated_at", is_soft_deleted("is_deleted").alias("deleted")
    )
    later_first = Window.partitionBy("order_id").orderBy(F.col("updated_at").desc(), F.col("batch_id").desc())
    next_live = F.last(
        F.when(~F.col("deleted"), F.struct("updated_at", "batch_id")), ignorenulls=True
    ).over(later_first.rowsBetween(Window.unboundedPreceding, -1))
    flagged = images.withColumn("next_live", next_live).where(F.col("deleted") & F.col("next_live").isNotNull())
    first = F.min(F.struct("updated_at", "batch_id", F.col("next_live.updated_at").alias("revived_at")))
    return flagged.groupBy("order_id").agg(first.alias("f")).select(
        "order_id", F.col("f.updated_at").alias("deleted_at"), F.col("f.revived_at").alias("revived_at")
    )


def status_transitions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive versions of each order.

    Versions with equal change time collapse to the greatest batch. Both windows share one
    partitioning and ordering, so the plan has a single shuffle and sort.
    """
    versions = base_versions(base, ["status"], with_partition=False).unionByName(
        change_versions(changes, ["status"], with_partition=False)
    )
    w = Window.partitionBy("order_id").orderBy(F.col("updated_at").asc(), F.col("batch_id").desc())
    kept = versions.withColumn("_prev_ts", F.lag("updated_at").over(w)).where(
        F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("updated_at"))
    )
    status = F.upper(F.trim("status"))
    pairs = kept.select(F.lag(status).over(w).alias("from_status"), status.alias("to_status"))
    return (
        pairs.where(F.col("from_status").isNotNull() & F.col("to_status").isNotNull()
                    & (F.col("from_status") != F.col("to_status")))
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def versions_per_order(base: DataFrame, changes: DataFrame) -> DataFrame:
    """How many distinct versions (change times) orders carry across the base and all batches.

    The largest count bounds the rows a top-1 per key sorts for one order, which sizes hot keys
    before merging. One row per version count with the number of orders that have it.
    """
    versions = base.select("order_id", "updated_at").unionByName(changes.select("order_id", "updated_at"))
    per_order = versions.groupBy("order_id").agg(F.countDistinct("updated_at").alias("versions"))
    return per_order.groupBy("versions").agg(F.count(F.lit(1)).alias("orders"))


def extract_lag(changes: DataFrame) -> DataFrame:
    """Per batch: orders carried, newest change time read, extraction time and the lag between them
    in milliseconds (the newest change is read as UTC wall-clock time)."""
    per_batch = changes.groupBy("batch_id").agg(
        F.countDistinct("order_id").alias("rows"),
        F.max("updated_at").alias("newest_change"),
        F.max("extracted_at").alias("extracted_at"),
    )
    lag_us = F.unix_micros("extracted_at") - ntz_epoch_micros("newest_change")
    return per_batch.select("batch_id", "rows", "newest_change", "extracted_at",
                            F.floor(lag_us / 1000).cast("long").alias("lag_ms"))


def customer_change_counts(changes: DataFrame) -> DataFrame:
    """Change rows per customer (null is one group), copies included; partial aggregation absorbs
    a hot customer before the shuffle."""
    return changes.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))


def change_skew_by_customer(changes: DataFrame, total_rows: int, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most change rows and their share of all rows."""
    order = [F.col("rows").desc(), F.col("customer_id").asc_nulls_last()]
    top = customer_change_counts(changes).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "rows",
        (F.col("rows") / F.lit(float(total_rows) if total_rows else None)).alias("share"),
    )


def heavy_customers(changes: DataFrame, total_rows: int, min_share: float = 0.01) -> DataFrame:
    """Customers carrying at least ``min_share`` of all change rows, with their row counts.

    Counts are exact: a grouped count with map-side combine ships one partial count per customer
    and map task, which is no more than a sketch of the needed precision would.
    """
    share = Fraction(min_share).limit_denominator(1_000_000)
    return (
        customer_change_counts(changes.where(F.col("customer_id").isNotNull()))
        .where(F.col("rows") * F.lit(share.denominator) >= F.lit(share.numerator * total_rows))
        .select("customer_id", F.col("rows").alias("approx_rows"))
    )


def changed_orders_per_day(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders changed per calendar day of the change time (HyperLogLog++)."""
    return changes.groupBy(F.col("updated_at").cast("date").alias("change_day")).agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders")
    )


def flag_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per soft-delete flag value in each table, and whether the value means deleted."""
    parts = [df.select(F.lit(name).alias("table_name"), "is_deleted") for name, df in tables.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name", "is_deleted").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "deleted", is_soft_deleted("is_deleted")
    )


# ---------------------------------------------------------------------------------------------
# Lake state across runs
# ---------------------------------------------------------------------------------------------

def _same_payload(a: str, b: str, columns=PAYLOAD_COLUMNS) -> Column:
    """Null-safe equality of the payload columns of two structs."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def states_between_runs(base: DataFrame, changes: DataFrame, first_run: int, second_run: int) -> DataFrame:
    """Per order that can differ, its winning version after ``first_run`` and after ``second_run``.

    Only orders with a change row in ``(first_run, second_run]`` can differ, so the base and the
    earlier batches are narrowed to those keys with semi joins before one grouped top-1 computes
    both states at once (``max`` over a struct ordered by change time, then batch).
    """
    window_keys = changes.where(
        (F.col("batch_id") > first_run) & (F.col("batch_id") <= second_run)
    ).select("order_id").distinct()
    b = base_versions(base.join(window_keys, "order_id", "left_semi"), with_partition=False)
    c = change_versions(changes.join(window_keys, "order_id", "left_semi"), max_batch=second_run,
                        with_partition=False)
    version = F.struct("updated_at", "batch_id", *[c2 for c2 in SOURCE_COLUMNS if c2 not in ("updated_at",)])
    return b.unionByName(c).groupBy("order_id").agg(
        F.max(F.when(F.col("batch_id") <= first_run, version)).alias("before"),
        F.max(version).alias("after"),
    )


def changed_orders_between_runs(base: DataFrame, changes: DataFrame, first_run: int, second_run: int) -> DataFrame:
    """Orders inserted, updated or deleted between the lake after ``first_run`` and after ``second_run``."""
    s = states_between_runs(base, changes, first_run, second_run)
    kept_before = F.col("before").isNotNull() & ~is_soft_deleted("before.is_deleted")
    kept_after = F.col("after").isNotNull() & ~is_soft_deleted("after.is_deleted")
    change = (
        F.when(kept_after & ~kept_before, F.lit("insert"))
        .when(kept_before & ~kept_after, F.lit("delete"))
        .when(kept_before & kept_after & ~_same_payload("before", "after"), F.lit("update"))
    )
    src = F.when(change == "delete", F.col("before")).otherwise(F.col("after"))
    return s.select(
        "order_id",
        change.alias("change"),
        src["updated_at"].alias("updated_at"),
        src["status"].alias("status"),
        src["amount"].alias("amount"),
    ).where(F.col("change").isNotNull())


def live_rows_after_each_batch(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Kept orders and their total amount after each change batch, replayed in batch order.

    Instead of rebuilding the lake once per batch, each order's versions are walked in batch
    order once: a version that beats every earlier one becomes the winner and contributes
    (+ new, - old) to the live count and amount of its batch. A running sum over the per-batch
    deltas (one row per batch) gives the state after every batch.
    """
    b = base_versions(base, ["amount"], with_partition=False).withColumn("_change", F.lit(False))
    # Exact copies need no removal: the second copy never beats the first, so adds no delta.
    c = change_versions(changes, ["amount"], with_partition=False).withColumn(
        "_change", F.lit(True)
    )
    live = ~is_soft_deleted("is_deleted")
    v = b.unionByName(c).select(
        "order_id",
        "batch_id",
        "_change",
        F.struct(
            "updated_at",
            "batch_id",
            live.alias("live"),
            F.when(live, F.col("amount")).alias("amount"),
        ).alias("v"),
    )
    earlier = Window.partitionBy("order_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    v = v.withColumn("prev", F.max("v").over(earlier))
    wins = F.col("prev").isNull() | (F.col("v") > F.col("prev"))

    def contribution(s: str):
        is_live = F.coalesce(F.col(f"{s}.live"), F.lit(False))
        return (
            is_live.cast("long"),
            F.coalesce(F.col(f"{s}.amount"), F.lit(0)).cast(MONEY_SUM),
            (is_live & F.col(f"{s}.amount").isNotNull()).cast("long"),
        )

    new_live, new_amt, new_nn = contribution("v")
    old_live, old_amt, old_nn = contribution("prev")
    zero = F.lit(0)
    deltas = v.select(
        "batch_id",
        "_change",
        F.when(wins, new_live - old_live).otherwise(zero).alias("d_live"),
        F.when(wins, new_amt - old_amt).otherwise(zero.cast(MONEY_SUM)).alias("d_amount"),
        F.when(wins, new_nn - old_nn).otherwise(zero).alias("d_nn"),
    )
    per_batch = deltas.groupBy("batch_id").agg(
        F.sum("d_live").alias("d_live"),
        F.sum("d_amount").alias("d_amount"),
        F.sum("d_nn").alias("d_nn"),
        F.max("_change").alias("in_changes"),
    )
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_batch.select(
        "batch_id",
        "in_changes",
        F.sum("d_live").over(upto).alias("live_rows"),
        F.sum("d_amount").over(upto).alias("total_amount"),
        F.sum("d_nn").over(upto).alias("amounts"),
    )
    return running.where(F.col("in_changes")).select(
        "batch_id",
        F.col("live_rows").cast("long").alias("live_rows"),
        F.when(F.col("amounts") > 0, F.col("total_amount")).cast(MONEY_SUM).alias("total_amount"),
    )


_KINDS_FOLD = """
aggregate(
  versions,
  named_struct('stored', false, 't', CAST(NULL AS TIMESTAMP_NTZ), 'payload', CAST(NULL AS {payload}),
               'kinds', CAST(array() AS ARRAY<STRUCT<batch_id: BIGINT, kind: STRING>>)),
  (acc, x) -> CASE
    WHEN x.seq = 0 THEN named_struct('stored', true, 't', x.updated_at, 'payload', x.payload, 'kinds', acc.kinds)
    WHEN acc.stored AND acc.t > x.updated_at THEN named_struct('stored', acc.stored, 't', acc.t, 'payload', acc.payload,
         'kinds', array_append(acc.kinds, named_struct('batch_id', x.batch_id, 'kind', 'stale')))
    WHEN x.deleted THEN named_struct('stored', false, 't', CAST(NULL AS TIMESTAMP_NTZ), 'payload', CAST(NULL AS {payload}),
         'kinds', array_append(acc.kinds, named_struct('batch_id', x.batch_id,
                                                       'kind', CASE WHEN acc.stored THEN 'delete' ELSE 'delete_unknown' END)))
    ELSE named_struct('stored', true, 't', x.updated_at, 'payload', x.payload,
         'kinds', array_append(acc.kinds, named_struct('batch_id', x.batch_id,
                                                       'kind', CASE WHEN NOT acc.stored THEN 'insert'
                                                                    WHEN acc.payload <=> x.payload THEN 'reread'
                                                                    ELSE 'update' END)))
  END,
  acc -> acc.kinds)
"""


def change_types(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Classify every change image against the lake state just before its batch.

    Batches apply in order, one image per order each: an image older than the stored row is
    'stale'; a delete removes a stored order ('delete') or finds none ('delete_unknown'); otherwise
    the image is an 'insert', a 'reread' of identical source columns, or an 'update'.

    The state of one order after each batch depends on the whole sequence before it (a delete
    resets what later images are compared with), so each order's versions are folded in batch
    order with Spark's ``aggregate`` higher-order function, in the JVM. Only orders that have
    change rows take part; their version lists hold at most one entry per batch.
    """
    imgs = changes
    keys = imgs.select("order_id").distinct()
    payload = F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS])
    stored = base.join(keys, "order_id", "left_semi").select(
        "order_id", F.lit(0).alias("seq"), F.lit(BASE_BATCH).cast("long").alias("batch_id"), "updated_at",
        F.lit(False).alias("deleted"), payload.alias("payload"),
    )
    incoming = imgs.select(
        "order_id", F.lit(1).alias("seq"), "batch_id", "updated_at",
        is_soft_deleted("is_deleted").alias("deleted"), payload.alias("payload"),
    )
    per_order = stored.unionByName(incoming).groupBy("order_id").agg(
        # Exact copies are equal structs; array_distinct keeps one per batch.
        F.array_sort(F.array_distinct(F.collect_list(F.struct("seq", "batch_id", "updated_at", "deleted", "payload"))))
        .alias("versions")
    )
    payload_type = per_order.schema["versions"].dataType.elementType["payload"].dataType.simpleString()
    kinds = per_order.select(F.explode(F.expr(_KINDS_FOLD.format(payload=payload_type))).alias("k"))
    return kinds.groupBy(F.col("k.batch_id").alias("batch_id"), F.col("k.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def replay_differences(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders whose state would change if the newest batch were applied a second time.

    The replayed batch joins as a newer batch (equal change time: the replayed row wins). Only the
    orders in that batch can be affected, so the lake state is computed for those keys alone.
    """
    last = changes.agg(F.max("batch_id")).first()[0]
    if last is None:
        return base.sparkSession.createDataFrame(
            [], "order_id bigint, before_updated_at timestamp_ntz, after_updated_at timestamp_ntz"
        )
    replay = one_image_per_batch(changes.where(F.col("batch_id") == last))
    keys = replay.select("order_id")
    b = base_versions(base.join(keys, "order_id", "left_semi"), with_partition=False)
    c = change_versions(changes.join(keys, "order_id", "left_semi"), with_partition=False)
    version = F.struct("updated_at", "batch_id", *[x for x in SOURCE_COLUMNS if x != "updated_at"])
    before = b.unionByName(c).groupBy("order_id").agg(F.max(version).alias("before"))
    again = change_versions(replay, with_partition=False).withColumn("batch_id", F.lit(last + 1).cast("long"))
    again = again.select("order_id", version.alias("again"))
    s = before.join(again, "order_id")
    after = F.when(F.col("before").isNull() | (F.col("again.updated_at") >= F.col("before.updated_at")),
                   F.col("again")).otherwise(F.col("before"))
    s = s.withColumn("after", after)
    kept_b = F.col("before").isNotNull() & ~is_soft_deleted("before.is_deleted")
    kept_a = F.col("after").isNotNull() & ~is_soft_deleted("after.is_deleted")
    differs = (kept_b != kept_a) | (kept_b & kept_a & ~_same_payload("before", "after"))
    return s.where(differs).select(
        "order_id",
        F.when(kept_b, F.col("before.updated_at")).alias("before_updated_at"),
        F.when(kept_a, F.col("after.updated_at")).alias("after_updated_at"),
    )
