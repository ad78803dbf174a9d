"""Reports over the source's own change log, one entry per committed row change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions import is_soft_deleted, ntz_epoch_micros, ntz_literal
from lakesync.operators.ledger import distinct_runs, overlap_lower_bounds
from lakesync.sources.tables import read_table, table_path

_VALUES = ["customer_id", "city", "category", "amount", "status", "is_deleted", "created_at"]

ORDER_VERSION_HISTORY_SQL = """
WITH log AS (SELECT DISTINCT ON (log_pos) * FROM source_log),
versions AS (
  SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at, log_pos
  FROM log WHERE op <> 'delete'
  UNION ALL
  SELECT order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at, -1
  FROM lake_orders),
kept AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY log_pos DESC) = 1),
last_entry AS (
  SELECT order_id, op, commit_time FROM log
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_pos DESC) = 1)
SELECT k.order_id, customer_id, city, category, amount, status, is_deleted, created_at, updated_at AS valid_from,
       coalesce(lead(updated_at) OVER (PARTITION BY k.order_id ORDER BY updated_at),
                CASE WHEN e.op = 'delete' THEN e.commit_time END) AS valid_to
FROM kept k LEFT JOIN last_entry e ON e.order_id = k.order_id
"""

REVENUE_MOVEMENT_BY_DAY_SQL = """
WITH images AS (
  SELECT CAST(commit_time AS date) AS change_day,
         CASE WHEN before IS NOT NULL AND before.is_deleted IS DISTINCT FROM 1 THEN coalesce(before.amount, 0) END AS old,
         CASE WHEN op <> 'delete' AND is_deleted IS DISTINCT FROM 1 THEN coalesce(amount, 0) END AS new
  FROM (SELECT DISTINCT ON (log_pos) * FROM source_log)),
moves AS (
  SELECT change_day,
         coalesce(sum(new) FILTER (old IS NULL), 0) AS added,
         coalesce(sum(new - old), 0) AS changed,
         coalesce(sum(old) FILTER (new IS NULL), 0) AS removed
  FROM images GROUP BY change_day)
SELECT change_day, CAST(added AS decimal(22,2)) AS added, CAST(changed AS decimal(22,2)) AS changed,
       CAST(removed AS decimal(22,2)) AS removed, CAST(added + changed - removed AS decimal(22,2)) AS net
FROM moves
"""

SYNC_HISTORY_REPLAY_SQL = """
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM sync_ledger),
windows AS (
  SELECT r.run_id, r.mode, r.started_at AT TIME ZONE 'UTC' AS started_at, r.watermark AS upper_bound,
         CASE WHEN r.mode <> 'full' THEN (
           SELECT arg_max(p.watermark - to_minutes(p.overlap_minutes), p.run_id) FROM runs p
           WHERE p.run_id < r.run_id AND p.watermark IS NOT NULL) END AS lower_bound
  FROM runs r),
pairs AS (
  SELECT order_id, updated_at, bool_or(coalesce(is_deleted = 1, false)) AS flagged
  FROM source_log WHERE op <> 'delete' GROUP BY ALL),
stored AS (
  SELECT order_id, updated_at, 0 AS slot FROM lake_orders
  UNION SELECT order_id, updated_at, batch_id FROM order_changes),
newest AS (SELECT order_id, max(updated_at) AS newest FROM stored GROUP BY ALL),
gone AS (
  SELECT p.order_id, p.updated_at, min(e.commit_time) AS gone_at FROM pairs p JOIN source_log e
  ON e.order_id = p.order_id AND (e.op = 'delete' OR e.updated_at > p.updated_at) GROUP BY ALL),
judged AS (
  SELECT w.run_id, CASE
    WHEN s.order_id IS NOT NULL OR (w.mode = 'full' AND p.flagged) THEN 'captured'
    WHEN g.gone_at <= w.started_at THEN 'overwritten'
    WHEN n.newest >= p.updated_at THEN 'late' ELSE 'lost' END AS fate
  FROM windows w JOIN pairs p ON p.updated_at <= w.upper_bound AND (w.lower_bound IS NULL OR p.updated_at > w.lower_bound)
  LEFT JOIN stored s ON s.order_id = p.order_id AND s.updated_at = p.updated_at
    AND s.slot = CASE WHEN w.mode = 'full' THEN 0 ELSE w.run_id END
  LEFT JOIN gone g ON g.order_id = p.order_id AND g.updated_at = p.updated_at
  LEFT JOIN newest n ON n.order_id = p.order_id)
SELECT r.run_id, count(fate) AS changes, count(*) FILTER (fate = 'captured') AS captured,
       count(*) FILTER (fate = 'overwritten') AS overwritten, count(*) FILTER (fate = 'late') AS late,
       count(*) FILTER (fate = 'lost') AS lost
FROM runs r LEFT JOIN judged j ON j.run_id = r.run_id GROUP BY r.run_id
"""

# The state of every order at the end of every day, one row each, then counted by status.
BACKLOG_BY_DAY_END_SQL = """
WITH log AS (SELECT DISTINCT ON (log_pos) * FROM source_log),
days AS (SELECT CAST(unnest(generate_series(min(commit_time)::date, max(commit_time)::date, INTERVAL 1 DAY)) AS date) AS day FROM log),
first_entry AS (SELECT order_id, min(log_pos) AS first_pos FROM log GROUP BY 1),
last_pos AS (
  SELECT day, f.order_id, first_pos, max(log_pos) AS log_pos FROM days CROSS JOIN first_entry f
  LEFT JOIN log l ON l.order_id = f.order_id AND l.commit_time < day + INTERVAL 1 DAY GROUP BY ALL),
states AS (
  SELECT p.day, l.status, l.amount, l.is_deleted FROM last_pos p JOIN log l ON l.log_pos = p.log_pos WHERE l.op <> 'delete'
  UNION ALL
  SELECT p.day, l.before.status, l.before.amount, l.before.is_deleted FROM last_pos p JOIN log l ON l.log_pos = p.first_pos
  WHERE p.log_pos IS NULL AND l.before IS NOT NULL
  UNION ALL
  SELECT day, status, amount, is_deleted FROM days CROSS JOIN lake_orders WHERE order_id NOT IN (SELECT order_id FROM first_entry))
SELECT day, upper(trim(status)) AS status, count(*) AS orders, CAST(sum(coalesce(amount, 0)) AS decimal(22,2)) AS amount
FROM states WHERE is_deleted IS DISTINCT FROM 1 GROUP BY ALL
"""

_FATES = ("captured", "overwritten", "late", "lost")
_HOUR = 3_600_000_000
_STORED = 0  # stands for the base table among the batches that hold a version


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log without repeated deliveries."""
    return spark.read.parquet(table_path(tables_dir, "source_log")).dropDuplicates(["log_pos"])


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order with the span in which it was valid.

    A version starts at its change time and ends where the next one starts; the last one of an order
    that was removed outright ends when the removal was committed. Of several images with one change
    time, the last in the log counts, and a logged one before the stored one.
    """
    log = spark.read.parquet(table_path(tables_dir, "source_log"))
    columns = ["order_id", "updated_at", *_VALUES]
    stored = read_table(spark, tables_dir, "lake_orders").select(*columns, F.lit(-1).cast("long").alias("log_pos"))
    images = log.where("op <> 'delete'").select(*columns, "log_pos").unionByName(stored)
    # Repeated log entries are equal rows, so either of them gives the same version.
    versions = images.groupBy("order_id", "updated_at").agg(F.max_by(F.struct(*_VALUES), "log_pos").alias("v"))
    last = log.groupBy("order_id").agg(F.max_by(F.struct("op", "commit_time"), "log_pos").alias("last"))
    removed = last.where("last.op = 'delete'").select("order_id", F.col("last.commit_time").alias("removed_at"))
    following = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    return versions.join(removed, "order_id", "left").select(
        "order_id", "v.*", F.col("updated_at").alias("valid_from"), F.coalesce(following, "removed_at").alias("valid_to")
    )


def revenue_movement_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of commit, live revenue added, changed and removed, and the net movement.

    An order is live unless its delete flag is 1; a missing amount counts as 0.
    """

    def live(present: Column, flag: str, amount: str) -> Column:
        return F.when(present & ~is_soft_deleted(flag), F.coalesce(F.col(amount), F.lit(0).cast("decimal(12,2)")))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(22,2)")

    images = _log(spark, tables_dir).select(
        F.col("commit_time").cast("date").alias("change_day"),
        live(F.col("before").isNotNull(), "before.is_deleted", "before.amount").alias("old"),
        live(F.col("op") != "delete", "is_deleted", "amount").alias("new"),
    )
    moves = images.groupBy("change_day").agg(
        total(F.when(F.col("old").isNull(), F.col("new"))).alias("added"),
        total(F.col("new") - F.col("old")).alias("changed"),
        total(F.when(F.col("new").isNull(), F.col("old"))).alias("removed"),
    )
    return moves.withColumn("net", (F.col("added") + F.col("changed") - F.col("removed")).cast("decimal(22,2)"))


def sync_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, what became of the changes that its window should have read.

    A change is captured by the run's own batch (or by the base, for a full load), overwritten in the
    source before the run started, caught late by any other run, or lost. Versions meet the windows
    through the hours that a window covers, so each is compared with the few runs around it only.
    """
    log = spark.read.parquet(table_path(tables_dir, "source_log"))
    base, changes = (read_table(spark, tables_dir, name) for name in ("lake_orders", "order_changes"))
    ledger = distinct_runs(read_table(spark, tables_dir, "sync_ledger"))

    logged = log.select("order_id", "updated_at", "commit_time", "op", is_soft_deleted("is_deleted").alias("flagged"))
    stored = base.select("order_id", "updated_at", F.lit(_STORED).cast("long").alias("batch_id")).unionByName(
        changes.select("order_id", "updated_at", "batch_id")
    )
    is_delete = F.col("op") == "delete"
    versions = logged.unionByName(stored, allowMissingColumns=True).groupBy("order_id", "updated_at").agg(
        F.min("commit_time").alias("committed"),
        F.min(F.when(is_delete, F.col("commit_time"))).alias("removed"),
        F.coalesce(F.max(~is_delete), F.lit(False)).alias("changed"),
        F.coalesce(F.max(~is_delete & F.col("flagged")), F.lit(False)).alias("flagged"),
        F.collect_set("batch_id").alias("batches"),
    )
    order = Window.partitionBy("order_id")
    newer = order.orderBy(F.desc("updated_at")).rowsBetween(Window.unboundedPreceding, -1)
    versions = versions.select(
        "updated_at", "changed", "flagged", "batches",
        ntz_epoch_micros(F.least(F.min("committed").over(newer), F.min("removed").over(order))).alias("gone_at"),
        F.max(F.when(F.size("batches") > 0, F.col("updated_at"))).over(order).alias("newest_stored"),
        F.floor(ntz_epoch_micros("updated_at") / _HOUR).alias("hour"),
    ).where("changed")

    first = log.agg(F.min("updated_at")).first()[0]
    whole = F.col("mode") == "full"
    windows = ledger.join(overlap_lower_bounds(ledger), "run_id").where("upper_bound is not null").select(
        "run_id", whole.alias("whole"), F.unix_micros("started_at").alias("started"), "upper_bound",
        F.when(~whole, F.col("lower_bound")).alias("lower_bound"),
    )
    start = F.floor(ntz_epoch_micros(F.coalesce("lower_bound", ntz_literal(first))) / _HOUR)
    end = F.floor(ntz_epoch_micros("upper_bound") / _HOUR)
    windows = windows.withColumn("hour", F.explode(F.when(start <= end, F.sequence(start, F.greatest(start, end)))))

    inside = (F.col("updated_at") <= F.col("upper_bound")) & (
        F.col("lower_bound").isNull() | (F.col("updated_at") > F.col("lower_bound"))
    )
    slot = F.when(F.col("whole"), F.lit(_STORED).cast("long")).otherwise(F.col("run_id"))
    fate = (
        F.when(F.array_contains("batches", slot) | (F.col("whole") & F.col("flagged")), "captured")
        .when(F.col("gone_at") <= F.col("started"), "overwritten")
        .when(F.col("newest_stored") >= F.col("updated_at"), "late")
        .otherwise("lost")
    )
    counts = versions.join(windows, "hour").where(inside).withColumn("fate", fate).groupBy("run_id").agg(
        F.count("*").alias("changes"), *[F.count_if(F.col("fate") == name).alias(name) for name in _FATES]
    )
    return ledger.select("run_id").join(counts, "run_id", "left").na.fill(0)


def backlog_by_day_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders and their value by status at the end of every day that the change log spans.

    Each state of an order adds to its status on the first day it ends and takes away on the day after
    its last one, so an order costs a few rows however many days there are; running sums over days and
    statuses give the stock. Before its first entry an order had that entry's old values, and an order
    without entries had its stored ones throughout.
    """
    log = spark.read.parquet(table_path(tables_dir, "source_log"))
    first_day, last_day = log.agg(F.min("commit_time").cast("date"), F.max("commit_time").cast("date")).first()
    values = ["status", "amount", "is_deleted"]
    stored = read_table(spark, tables_dir, "lake_orders").join(log.select("order_id"), "order_id", "left_anti")
    always = stored.select(*values, F.lit(first_day).alias("since"), F.lit(None).cast("date").alias("until"))

    order = Window.partitionBy("order_id")
    newest_first = order.orderBy(F.desc("log_pos"))
    day = F.col("commit_time").cast("date")
    entries = log.select(
        *values, "op", "before", day.alias("since"),
        # A later entry of the same day takes over, and so does a copy of this one.
        F.min(day).over(newest_first.rowsBetween(Window.unboundedPreceding, -1)).alias("until"),
        F.min(day).over(order).alias("first_day"), F.lead("log_pos").over(newest_first).isNull().alias("is_first"),
    )
    logged = entries.where("op <> 'delete'").select(*values, "since", "until")
    earlier = entries.where("is_first AND before IS NOT NULL").select(
        *[F.col(f"before.{name}") for name in values], F.lit(first_day).alias("since"), F.col("first_day").alias("until")
    )
    states = always.unionByName(logged).unionByName(earlier)
    states = states.where(~is_soft_deleted("is_deleted") & (F.col("until").isNull() | (F.col("until") > F.col("since"))))

    moves = states.select(F.upper(F.trim("status")).alias("status"), F.coalesce("amount", F.lit(0)).alias("amount"), F.explode(F.array(
        F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))
    )).alias("move")).where("move.day IS NOT NULL")
    changed = moves.groupBy("status", "move.day").agg(
        F.sum("move.sign").alias("orders"), F.sum(F.col("amount") * F.col("move.sign")).alias("amount")
    )
    # From here on there is at most a row per status and day.
    by_day = Window.partitionBy("status").orderBy("day")
    stock = changed.select(
        "status", F.sum("orders").over(by_day).alias("orders"), F.sum("amount").over(by_day).cast("decimal(22,2)").alias("amount"),
        "day", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day)).alias("last"),
    )
    return stock.where("orders > 0").select(F.explode(F.sequence("day", "last")).alias("day"), "status", "orders", "amount")
