"""Sync jobs: full load, incremental runs merged on write or on read, compaction, repair, restore and
small-file consolidation.

A run fixes its upper bound before reading, writes what it changes aside, lets readers see all of it at
once, and only then appends its ledger row. Jobs return a ``SyncOutcome``; they never exit the process.

Re-runs are safe: a stopped attempt commits no watermark, so the next run reads the same window
again and the merge (newest version wins) is idempotent. What a stopped attempt wrote is either not
visible to anyone, or a whole change that merges to the same result when it is applied again.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions import day_partition, is_soft_deleted
from lakesync.operators.files import compaction_choice, consolidation_plan
from lakesync.operators.keys import days_holding
from lakesync.operators.ledger import committed_runs, last_bookmark, next_run_id
from lakesync.operators.merge import ingestion_stamp, merge_into, prepare_batch
from lakesync.operators.reconcile import value_differences
from lakesync.sinks.lake import Lake, MissingLake, Version
from lakesync.sources.source import bind
from lakesync.spec import TableSpec

log = logging.getLogger(__name__)

MERGE_ON_WRITE = "merge_on_write"
MERGE_ON_READ = "merge_on_read"


@dataclass(frozen=True)
class SyncOutcome:
    """What a scheduler sees of a run."""

    exit_code: int
    run_id: int | None = None
    rows_read: int | None = None
    deletes: int | None = None
    watermark: dt.datetime | None = None
    status: str | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.exit_code, self.rows_read, self.deletes, self.watermark, self.status)],
            "exit_code int, rows_read bigint, deletes bigint, watermark timestamp_ntz, status string",
        )


@dataclass(frozen=True)
class TableOutcome:
    """What became of one table in a run over several."""

    table_name: str
    run: SyncOutcome
    lake_rows: int
    error: str | None = None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _collect_values(df: DataFrame, col: str) -> set:
    """Distinct values of a low-cardinality column (day partitions, batch ids) on the driver."""
    return {r[0] for r in df.select(col).distinct().collect()}


def _validate(spark: SparkSession, lake: Lake, src, run_id: int, upper: dt.datetime) -> str:
    """Compare the live source count at ``upper`` with the lake's row count and record it."""
    source_rows = src.live_count(upper)
    lake_rows = lake.count_rows(spark)
    status = "OK" if source_rows == lake_rows else "MISMATCH"
    lake.record_validation(spark, run_id, status, source_rows, lake_rows)
    log.info("validation of run %s: %s (source %s, lake %s)", run_id, status, source_rows, lake_rows)
    return status


class SchemaDrift(ValueError):
    """The source's columns differ from the lake's; the run stops before writing."""


def check_source_columns(window: DataFrame, spec: TableSpec) -> None:
    """Stop the run when the source gained or lost columns that the spec does not allow for, naming them."""
    got = {c.lower() for c in window.columns}
    want = {c.lower() for c in spec.columns.fieldNames()}
    added, removed = sorted(got - want), sorted(want - got - {c.lower() for c in spec.optional})
    if added or removed:
        raise SchemaDrift(f"source columns changed: added {added}, removed {removed}")


def prepared_window(lake: Lake, window: DataFrame, run_id: int, ingested_at) -> tuple[DataFrame, Observation]:
    """The window shaped for the lake; its ``rows`` and ``deletes`` are counted when it is written."""
    metrics = Observation(f"window_{run_id}")
    prepared = prepare_batch(window, ingested_at, lake.spec).observe(
        metrics,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_soft_deleted(lake.spec.delete_flag)).alias("deletes"),
    )
    return prepared.withColumn(lake.spec.batch, F.lit(run_id).cast("long")), metrics


def full_load(spark: SparkSession, lake: Lake, source, ingested_at: dt.datetime | None = None,
              validate: bool = True) -> SyncOutcome:
    """Replace the lake by every live source row up to the upper bound, and clear pending batches.

    An empty source leaves lake and ledger untouched. Soft-deleted rows are not loaded.
    """
    src = bind(source, spark)
    started = _now()
    upper = src.upper_bound()
    if upper is None:
        return SyncOutcome(exit_code=0)
    if not lake.exists(spark):
        lake.create(spark)
    run = plan_run(spark, lake, src, None, upper, lake.version(spark))
    prepared, counts = prepared_window(lake, run.window, run.run_id, ingested_at)
    lake.replace_base(prepared.where(~is_soft_deleted(lake.spec.delete_flag)), run.run_id)
    lake.commit_run(spark, run.run_id, "full", started, upper)
    status = _validate(spark, lake, src, run.run_id, upper) if validate else None
    return SyncOutcome(0 if status != "MISMATCH" else 3, run.run_id, counts.get["rows"], counts.get["deletes"], upper, status)


def full_load_in_ranges(spark: SparkSession, lake: Lake, source, bounds: Sequence[int],
                        ingested_at: dt.datetime | None = None, validate: bool = True) -> SyncOutcome:
    """A full load that goes on where an earlier attempt stopped.

    ``bounds`` are the last keys of all key ranges but the last one. Each range is written aside and then
    recorded; a later call reads only the ranges that are not, up to the upper bound that the first
    attempt fixed, whatever bounds it is given itself. Readers see the old lake until the last range is
    written, and the watermark is committed after it. Changes made meanwhile are newer than the
    watermark or within its overlap, so the next incremental run brings them.
    """
    src = bind(source, spark)
    started = _now()
    rows = lake.read_loads(spark)
    open_load = rows.join(rows.where("finished").select("load"), "load", "left_anti").collect()  # a row per range
    plan = next((row for row in open_load if row.range is None), None)
    if plan is None:
        upper = src.upper_bound()
        if upper is None:
            return SyncOutcome(exit_code=0)
        plan = Row(load=uuid.uuid4().hex, upper=upper, bounds=sorted(bounds))
        lake.record_load(spark, **plan.asDict())
    done = {row.range: row for row in open_load if row.range is not None}
    if not lake.exists(spark):
        lake.create(spark)
    run_id = next_run_id(lake.read_ledger(spark), lake.read_pending(spark).select(lake.spec.batch))
    for number, (after, upto) in enumerate(zip([None, *plan.bounds], [*plan.bounds, None])):
        if number in done:
            continue
        window = src.read_keys(after, upto, plan.upper)
        check_source_columns(window, lake.spec)
        prepared, counts = prepared_window(lake, window, run_id, ingested_at)
        part = lake.write_part(prepared.where(~is_soft_deleted(lake.spec.delete_flag)))
        done[number] = Row(part=part, **counts.get)
        lake.record_load(spark, plan.load, range=number, **done[number].asDict())
    ranges = [done[number] for number in sorted(done)]
    lake.publish(spark, Version(folded_run=run_id, parts=tuple((row.part, None) for row in ranges)))
    lake.record_load(spark, plan.load, finished=True)
    lake.commit_run(spark, run_id, "full", started, plan.upper)
    status = _validate(spark, lake, src, run_id, plan.upper) if validate else None
    return SyncOutcome(0 if status != "MISMATCH" else 3, run_id, sum(row.rows for row in ranges),
                       sum(row.deletes for row in ranges), plan.upper, status)


def sync_tables(spark: SparkSession, tables: Iterable[tuple[Lake, object]], full: bool = False,
                mode: str = MERGE_ON_READ) -> list[TableOutcome]:
    """Run every table once, one after the other; a table that fails is reported and the others go on.

    ``tables`` pairs each lake with its source. The failure's message names what stopped the table, such as
    the column that it gained. Its lake and ledger stay as they were.
    """
    outcomes = []
    for lake, source in tables:
        try:
            outcome, error = full_load(spark, lake, source) if full else incremental_run(spark, lake, source, mode), None
            if outcome.exit_code == 2:
                outcome, error = SyncOutcome(2, status="FAILED"), "no committed watermark: run a full load first"
        except Exception as e:  # whatever stops one table must not stop the rest
            log.exception("%s failed", lake.spec.table_name)
            outcome, error = SyncOutcome(1, status="FAILED"), str(e)
        outcomes.append(TableOutcome(lake.spec.table_name, outcome, lake.count_rows(spark) if lake.exists(spark) else 0, error))
    return outcomes


def touched_partitions(lake: Lake, base: DataFrame, incoming: DataFrame) -> set[str]:
    """Day partitions a merge of ``incoming`` rewrites: the days of the incoming rows, plus any
    base partition that stores one of their keys under another day (rows misfiled by an older
    writer). Only keys that their own day lacks are looked for elsewhere, by key ranges."""
    spec, day = lake.spec, F.col(lake.spec.partition)
    days = _collect_values(incoming.select(day_partition(spec.partition_source).alias(spec.partition)), spec.partition)
    own = day.isin(sorted(days))
    unseen = incoming.select(spec.key).join(base.where(own).select(spec.key), spec.key, "left_anti").distinct().persist()
    try:
        return days | days_holding(base.where(~own), unseen, spec.key, spec.partition)
    finally:
        unseen.unpersist()


def fold(spark: SparkSession, lake: Lake, at: Version, incoming: DataFrame, run_id: int) -> Version:
    """Merge change rows up to a run into the base; only the partitions they touch are written anew.

    Returns the version that holds them, which is not published yet.
    """
    base = lake.read_base(spark, at)
    touched = touched_partitions(lake, base, incoming)
    if not touched:
        return at
    part = lake.write_part(merge_into(base.where(F.col(lake.spec.partition).isin(sorted(touched))), incoming, lake.spec))
    log.info("run %s wrote %s partitions", run_id, len(touched))
    return replace(at.with_days(part, touched), folded_run=max(at.folded_run, run_id))


def _delta_commits_since_full(ledger: DataFrame) -> int:
    runs = committed_runs(ledger)
    last_full = runs.where(F.col("mode") == "full").agg(F.max("run_id")).first()[0] or 0
    return int(runs.where((F.col("mode") == "incremental") & (F.col("run_id") > last_full)).count())


def incremental_run(spark: SparkSession, lake: Lake, source, mode: str = MERGE_ON_READ,
                    ingested_at: dt.datetime | None = None, validate: bool = True,
                    compact_every: int | None = None) -> SyncOutcome:
    """One incremental run: read rows changed since the last watermark minus the overlap and
    apply them, merged on write (rewrite touched partitions) or on read (append a pending batch).

    Checks in order: an empty source does nothing (exit 0); no committed watermark fails with
    exit 2 and writes nothing; source columns that differ from the lake's raise ``SchemaDrift``
    before anything is written; an empty window commits the new watermark (exit 0). After the
    commit the lake is validated: exit 3 on a count mismatch, the watermark staying committed.
    """
    src = bind(source, spark)
    started = _now()
    upper = src.upper_bound()
    if upper is None:
        return SyncOutcome(exit_code=0)
    try:
        at = lake.version(spark)
    except MissingLake:
        log.error("no lake at %s: run a full load first", lake.root)
        return SyncOutcome(exit_code=2)
    bookmark = last_bookmark(lake.read_ledger(spark), lake.spec.table_name)
    if bookmark is None:
        log.error("no committed watermark: run a full load first")
        return SyncOutcome(exit_code=2)
    run = plan_run(spark, lake, src, bookmark.lower, upper, at)
    if run.rows_read == 0:
        lake.commit_run(spark, run.run_id, "incremental", started, upper)
        _compact_if_due(spark, lake, mode, compact_every)
        return SyncOutcome(0, run.run_id, 0, 0, upper, None)
    new, counts = apply_window(spark, lake, at, run, mode, ingested_at)
    lake.publish(spark, new)
    lake.commit_run(spark, run.run_id, "incremental", started, upper)
    _compact_if_due(spark, lake, mode, compact_every)
    status = _validate(spark, lake, src, run.run_id, upper) if validate else None
    return SyncOutcome(3 if status == "MISMATCH" else 0, run.run_id, counts["rows"], counts["deletes"], upper, status)


def _compact_if_due(spark: SparkSession, lake: Lake, mode: str, compact_every: int | None) -> None:
    """Compact after every ``compact_every``-th committed run merged on read, empty ones included."""
    every = compact_every if compact_every is not None else lake.spec.compact_every
    if mode == MERGE_ON_READ and every and _delta_commits_since_full(lake.read_ledger(spark)) % every == 0:
        compact(spark, lake)


@dataclass(frozen=True)
class PlannedRun:
    run_id: int
    lower: dt.datetime | None
    upper: dt.datetime
    rows_read: int
    window: DataFrame


def plan_run(spark: SparkSession, lake: Lake, src, lower: dt.datetime | None, upper: dt.datetime, at: Version) -> PlannedRun:
    """Fix the run id and size the window with one min/max/count; the rows are not read yet."""
    run_id = next_run_id(lake.read_ledger(spark), lake.read_pending(spark, at).select(lake.spec.batch))
    stats = src.window_stats(lower, upper)
    window = src.read_window(lower, upper, stats)
    check_source_columns(window, lake.spec)
    return PlannedRun(run_id, lower, upper, stats.rows, window)


def apply_window(spark: SparkSession, lake: Lake, at: Version, run: PlannedRun, mode: str,
                 ingested_at: dt.datetime | None = None) -> tuple[Version, dict[str, int]]:
    """Write a planned window to the lake, as a pending batch or merged into the base.

    Returns the version that holds it, which is not published yet, and the counts of rows and deletes.
    Merged on write, only the window's keys are folded; pending versions of other keys stay pending.
    """
    prepared, counts = prepared_window(lake, run.window, run.run_id, ingested_at)
    if mode == MERGE_ON_READ:
        return replace(at, pending=(*at.pending, lake.write_pending(prepared))), counts.get
    # A database read is not repeatable, and the merge reads the window several times.
    incoming = lake.stage(prepared.select(*lake.spec.pending_schema.fieldNames()), run.run_id)
    if at.pending:
        # A key's pending versions go into the base with the window's, or they would outlive its delete there.
        key, time = lake.spec.key, lake.spec.change_time
        pending = lake.read_pending(spark, at)
        window = incoming.select(F.col(key).alias("_key"), F.col(time).alias("_time"))
        found = pending.select(key, time).join(window, F.col(key) == F.col("_key"))
        same_keys = lake.stage(found.groupBy(key).agg(F.max(F.col(time) > F.col("_time")).alias("newer")), run.run_id)
        if not same_keys.isEmpty():
            # Versions that the window replaces need not be merged, so few whole rows are looked up.
            newer = pending.join(same_keys.where("newer").select(key), key, "left_semi")
            incoming = incoming.unionByName(lake.stage(newer, run.run_id))
            at = lake.settle_pending(at, same_keys, run.run_id)
    return fold(spark, lake, at, incoming, run.run_id), counts.get


def compact(spark: SparkSession, lake: Lake) -> set[int]:
    """Fold every pending batch into the base and drop the folded batches, both at once for readers.

    Only partitions holding pending rows are written; the snapshot is unchanged. Returns the
    folded batch ids.
    """
    at = lake.version(spark)
    pending = lake.read_pending(spark, at)
    batch_ids = _collect_values(pending, lake.spec.batch)
    if batch_ids:
        lake.publish(spark, fold(spark, lake, at, pending, max(batch_ids)).with_pending())
    return batch_ids


def compact_busiest(spark: SparkSession, lake: Lake, most_share: float = 0.25) -> DataFrame:
    """Fold the pending rows of the days where they cost readers most per stored row written anew.

    At most ``most_share`` of the stored rows are written; other days' changes stay pending and the
    snapshot is unchanged. An order's changes all belong to the day it was created, so they are folded
    together. Returns one row per day with pending changes (see ``compaction_choice``).
    """
    spec, at = lake.spec, lake.version(spark)
    pending = lake.read_pending(spark, at)
    choice = compaction_choice(lake.read_base(spark, at), pending, most_share, spec)
    rows = choice.collect()  # one row per day
    days = sorted(row[spec.partition] for row in rows if row.folded)
    if days:
        due = F.col(spec.partition).isin(days)
        new = fold(spark, lake, at, pending.where(due), at.folded_run)
        last = pending.where(due).agg(F.max(spec.batch)).first()[0]
        rest = lake.write_pending(pending.where(~due))
        lake.publish(spark, replace(new.with_pending(rest), folded_run=max(new.folded_run, last)))
    return spark.createDataFrame(rows, choice.schema)


def restore_to_run(spark: SparkSession, lake: Lake, run_id: int) -> dt.datetime:
    """Put the lake back to its state after an earlier run; the next run starts from that run's watermark.

    Batches of later runs are discarded. Where some were folded into the base since, the base goes back
    to its newest version without them. The ledger keeps all entries and gets one more (mode
    'restore'). Returns the restored watermark. Fails, changing nothing, when no run up to ``run_id``
    committed a watermark or no such version is left.
    """
    started = _now()
    ledger = lake.read_ledger(spark)
    bookmark = last_bookmark(ledger.where(F.col("run_id") <= run_id), lake.spec.table_name)
    if bookmark is None:
        raise RuntimeError(f"no committed watermark up to run {run_id}")
    now, at = lake.version(spark), lake.version(spark, last_run=run_id)
    restore_id = next_run_id(ledger, lake.read_pending(spark, now).select(lake.spec.batch))
    kept = lake.read_pending(spark, at).where(F.col(lake.spec.batch) <= run_id)
    lake.publish(spark, at.with_pending(lake.write_pending(kept)))
    lake.commit_run(spark, restore_id, "restore", started, bookmark.watermark, overlap_minutes=bookmark.overlap_minutes)
    return bookmark.watermark


def repair_from_source(spark: SparkSession, lake: Lake, source: DataFrame,
                       ingested_at: dt.datetime | None = None) -> tuple[int, DataFrame]:
    """Repair the orders that row-by-row reconciliation flags at the last watermark.

    'missing' and 'different' orders take their source row, 'extra' orders are removed, all other
    orders stay as they are. Only base partitions and pending batches that hold a repaired order
    are rewritten; the repair is recorded in the ledger (mode 'repair', watermark unchanged).
    Returns the run id and the issues that were repaired.
    """
    spec = lake.spec
    started = _now()
    ledger = lake.read_ledger(spark)
    bookmark = last_bookmark(ledger, spec.table_name)
    if bookmark is None:
        raise RuntimeError("no committed watermark to reconcile at")
    at = lake.version(spark)
    base, pending = lake.read_base(spark, at), lake.read_pending(spark, at)
    run_id = next_run_id(ledger, pending.select(spec.batch))
    issues = value_differences(source, lake.snapshot(spark, at), bookmark.watermark, spec).where(
        F.col("issue").isNotNull()
    )
    issues = lake.keep_issues(issues, run_id)
    keys = issues.select(spec.key)
    replacement = issues.where(F.col("issue") != "extra").select(
        spec.key,
        *[F.col(f"s_{c}").alias(c) for c in spec.columns.fieldNames() if c != spec.key],
    )
    replacement = replacement.select(
        *spec.columns.fieldNames(),
        ingestion_stamp(ingested_at).alias("ingested_at"),
        day_partition(spec.partition_source).alias(spec.partition),
    )
    touched = _collect_values(replacement, spec.partition) | days_holding(base, keys, spec.key, spec.partition)
    if touched:
        kept = base.where(F.col(spec.partition).isin(sorted(touched))).join(keys, spec.key, "left_anti")
        at = at.with_days(lake.write_part(kept.unionByName(replacement)), touched)
    if not pending.join(keys, spec.key, "left_semi").isEmpty():
        at = at.with_pending(lake.write_pending(pending.join(keys, spec.key, "left_anti")))
    lake.publish(spark, at)
    lake.commit_run(spark, run_id, "repair", started, bookmark.watermark)
    return run_id, issues.select(spec.key, "issue")


def refile(spark: SparkSession, lake: Lake) -> set[str]:
    """Move base rows stored under a wrong day into the partition of their creation day.

    Misplaced rows are found from the creation time and the partition value alone. Only partitions
    that hold or receive one are written anew, all visible at once, and those left without rows are gone;
    pending batches stay as they are. Returns the days concerned, none when every row is in its place.
    """
    partition, at = lake.spec.partition, lake.version(spark)
    base = lake.read_base(spark, at)
    day = day_partition(lake.spec.partition_source)
    moves = base.select(partition, day.alias("day")).where(~F.col(partition).eqNullSafe(F.col("day")))
    touched = _collect_values(moves.select(F.explode(F.array(partition, "day")).alias(partition)), partition)
    if touched:
        rows = base.where(F.col(partition).isin(sorted(touched))).withColumn(partition, day)
        lake.publish(spark, at.with_days(lake.write_part(rows), touched))
    return touched


def file_listing(spark: SparkSession, lake: Lake) -> DataFrame:
    """The base's data files with partition, size and row count, from Parquet file metadata."""
    files = [
        scan.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size_bytes"),
                    F.col(lake.spec.partition).alias("partition_value"))
        for scan in lake.base_scans(spark, lake.version(spark))
    ]
    return (
        reduce(DataFrame.unionByName, files)
        .groupBy("file_path", "file_size_bytes", "partition_value")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def consolidate(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rewrite fragmented base partitions into files of at most ``max_file_bytes``.

    The plan comes from the base's own file listing. Each flagged partition that has more files than
    its target is split by key ranges of equal size into exactly ``target_files`` files; a partition
    already at its target is not written again. Returns the plan.
    """
    spec = lake.spec
    # One row per day; kept on the driver because the listing it comes from changes below.
    at = lake.version(spark)
    days = consolidation_plan(file_listing(spark, lake), spec)
    rows = days.collect()
    plan = spark.createDataFrame(rows, days.schema)
    due = [r for r in rows if r.rewrite and r.files > r.target_files]
    if due:
        starts = accumulate((r.target_files for r in due), initial=0)
        slots = spark.createDataFrame(
            [(r.partition_value, start, r.target_files) for r, start in zip(due, starts)],
            f"{spec.partition} string, _first bigint, _files bigint",
        )
        stored = lake.read_base(spark, at).where(F.col(spec.partition).isin([r.partition_value for r in due]))
        place = F.col(spec.key) if isinstance(stored.schema[spec.key].dataType, T.NumericType) else F.xxhash64(spec.key)
        steps = 4 * max(r.target_files for r in due)
        bounds = stored.groupBy(spec.partition).agg(
            F.percentile_approx(place, [step / steps for step in range(1, steps)]).alias("_bounds")
        )
        passed = F.size(F.filter("_bounds", lambda bound: bound < place))
        file_no = (F.col("_first") + F.floor(passed * F.col("_files") / steps)).cast("int")
        split = stored.join(slots.join(bounds, spec.partition), spec.partition)
        part = lake.write_part(split.repartitionById(sum(r.target_files for r in due), file_no), rebalance=False)
        lake.publish(spark, at.with_days(part, {r.partition_value for r in due}))
    return plan
