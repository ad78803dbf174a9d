"""The lake on disk: a day-partitioned base, pending change batches and a run ledger.

``root/versions``             one small row per published change; the newest says what the lake holds now
``root/base/part=<id>/...``   rows of one load or merge, partitioned by day, deletes applied
``root/pending/<id>``         change batches not yet folded into the base, delete flags kept
``root/merged/<id>``          keys whose pending rows before a run are in the base already
``root/ledger``               one row per committed run (append only)
``root/validations``          validation result of each run (append only)
``root/loads``                key ranges that an unfinished full load has written (append only)
``root/_staging``             extracted windows that a run reads more than once

Nothing stored is ever changed. A merge writes the days it touches to a new part, and one appended
row then makes readers take those days from there. So readers see the lake before or after a change,
never in between, and a run that stops anywhere leaves the lake as it was. Folders that no longer
belong to the newest version stay, for readers that still use them and to go back to; ``former_folders``
lists them for removal. One writer at a time is assumed. Every read declares its schema, so the day
stays a string and an emptied table still reads.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.operators.merge import merge_into
from lakesync.operators.versions import kept_in_days
from lakesync.sinks.partitions import write_partitioned
from lakesync.spec import BASE_BATCH, LEDGER_SCHEMA, ORDERS, TableSpec

VERSION_SCHEMA = (
    "number long, folded_run long, adopted string, parts array<struct<name: string, days: array<string>>>, pending array<string>, "
    "merged string"
)
LOAD_SCHEMA = (
    "load string, upper timestamp_ntz, bounds array<long>, range int, part string, rows long, deletes long, finished boolean"
)
VALIDATION_SCHEMA = "run_id long, status string, source_live_rows long, lake_rows long, checked_at timestamp"


class MissingLake(RuntimeError):
    """The lake has not been created by a full load."""


@dataclass(frozen=True)
class Version:
    """What the lake holds at one moment.

    ``parts`` are the base's folders, oldest first, each with the days that it took over from those
    before it; a full load took over none. ``adopted`` is the path of a base table that was not written
    here; it comes before all parts. ``folded_run`` is the greatest run whose changes are in the base.
    ``merged`` is the folder of keys whose pending rows are in the base too and no longer count as pending.
    """

    number: int = 0
    folded_run: int = 0
    adopted: str | None = None
    parts: tuple[tuple[str, list[str] | None], ...] = ()
    pending: tuple[str, ...] = ()
    merged: str | None = None

    def with_pending(self, *folders: str) -> Version:
        """The version whose pending rows are all those of ``folders``."""
        return dataclasses.replace(self, pending=folders, merged=None)

    def with_days(self, part: str, days: set[str]) -> Version:
        """The version in which ``part`` holds ``days``; parts left without any day are dropped."""
        parts, taken = [(part, sorted(days))], set(days)
        for name, own in reversed(self.parts):
            if own is None or not taken.issuperset(own):
                parts.insert(0, (name, own))
                taken.update(own or ())
        return dataclasses.replace(self, parts=tuple(parts))


@dataclass(frozen=True)
class Lake:
    root: str
    spec: TableSpec = ORDERS
    compression: str = "zstd"

    # -- versions -------------------------------------------------------------------------------

    def version(self, spark: SparkSession, last_run: int | None = None) -> Version:
        """The newest version, or the newest whose base holds no change after ``last_run``."""
        rows = self._read(spark, [f"{self.root}/versions"], VERSION_SCHEMA)
        if last_run is not None:
            rows = rows.where(F.col("folded_run") <= last_run)
        row = rows.orderBy(F.desc("number")).first()
        if row is None:
            raise MissingLake(f"no version of {self.root} without changes after run {last_run}")
        return Version(row.number, row.folded_run, row.adopted, tuple((p.name, p.days) for p in row.parts), tuple(row.pending),
                       row.merged)

    def publish(self, spark: SparkSession, new: Version) -> Version:
        """Let readers see ``new`` from now on, by appending one small file."""
        try:
            new = dataclasses.replace(new, number=self.version(spark).number + 1)
        except MissingLake:
            new = dataclasses.replace(new, number=1)
        parts = [{"name": name, "days": days} for name, days in new.parts]
        self._append(spark, f"{self.root}/versions", VERSION_SCHEMA, **dataclasses.asdict(new) | {"parts": parts})
        return new

    def _append(self, spark: SparkSession, path: str, schema: T.StructType | str, **values) -> None:
        """Append one row in one file, which readers see at once."""
        row = F.from_json(F.lit(json.dumps(values, default=dt.datetime.isoformat)), schema)
        spark.range(1, numPartitions=1).select(row.alias("row")).select("row.*").write.mode("append").parquet(path)

    def former_folders(self, spark: SparkSession, keep: int = 1) -> list[str]:
        """Folders that only versions before the newest ``keep`` ones use; remove them when nobody reads those."""
        rows = self._read(spark, [f"{self.root}/versions"], VERSION_SCHEMA).orderBy(F.desc("number")).collect()
        held = [{f"{self.root}/base/part={p.name}" for p in row.parts} | {*row.pending, row.merged} - {None} for row in rows]
        return sorted(set().union(*held[keep:]) - set().union(*held[:keep]))

    # -- reads ----------------------------------------------------------------------------------

    def _read(self, spark: SparkSession, paths: list[str], schema: T.StructType | str, base: str | None = None) -> DataFrame:
        try:
            reader = spark.read.schema(schema)
            return (reader.option("basePath", base) if base else reader).parquet(*paths)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e):
                raise MissingLake(f"no lake table at {paths[0]}; run a full load first") from e
            raise

    def exists(self, spark: SparkSession) -> bool:
        try:
            self.version(spark)
            return True
        except MissingLake:
            return False

    def base_scans(self, spark: SparkSession, at: Version) -> list[DataFrame]:
        """The base as one or two scans: an adopted table and the parts written here, each with its live days."""
        day, taken, live = F.col(self.spec.partition), set(), F.lit(False)
        for name, own in reversed(at.parts):
            live = live | (F.col("part") == name) & ~F.coalesce(day.isin(sorted(taken)), F.lit(False))
            taken.update(own or ())
        scans = []
        if at.adopted:
            rest = ~F.coalesce(day.isin(sorted(taken)), F.lit(False)) if taken else F.lit(True)
            scans.append(self._read(spark, [at.adopted], self.spec.lake_schema).where(rest))
        if at.parts:
            root, schema = f"{self.root}/base", T.StructType([*self.spec.lake_schema.fields, T.StructField("part", T.StringType())])
            scans.append(self._read(spark, [f"{root}/part={name}" for name, _ in at.parts], schema, root).where(live))
        return scans

    def read_base(self, spark: SparkSession, at: Version | None = None) -> DataFrame:
        """Rows of the base now, or in the given version."""
        columns = self.spec.lake_schema.fieldNames()
        scans = [scan.select(*columns) for scan in self.base_scans(spark, at or self.version(spark))]
        rows = scans[0] if scans else spark.createDataFrame([], self.spec.lake_schema)
        return rows.unionByName(scans[1]) if len(scans) > 1 else rows

    def read_pending(self, spark: SparkSession, at: Version | None = None) -> DataFrame:
        at = at or self.version(spark)
        if not at.pending:
            return spark.createDataFrame([], self.spec.pending_schema)
        rows = self._read(spark, list(at.pending), self.spec.pending_schema)
        if at.merged is None:
            return rows
        merged = self._read_merged(spark, at).select(F.col(self.spec.key).alias("_key"), "before_run")
        return rows.join(merged, (F.col(self.spec.key) == F.col("_key")) & (F.col(self.spec.batch) < F.col("before_run")), "left_anti")

    def _read_merged(self, spark: SparkSession, at: Version) -> DataFrame:
        return self._read(spark, [at.merged], T.StructType([self.spec.lake_schema[self.spec.key], T.StructField("before_run", T.LongType())]))

    def read_ledger(self, spark: SparkSession) -> DataFrame:
        """Ledger rows; runs validated after their commit carry the validation status."""
        ledger = self._read(spark, [self.ledger_path], LEDGER_SCHEMA)
        checks = self._read(spark, [self.validations_path], VALIDATION_SCHEMA).groupBy("run_id").agg(
            F.max_by("status", "checked_at").alias("_checked")
        )
        cols = [F.coalesce("status", "_checked").alias("status") if c == "status" else F.col(c)
                for c in ledger.columns]
        return ledger.join(checks, "run_id", "left").select(*cols)

    def snapshot(self, spark: SparkSession, at: Version | None = None) -> DataFrame:
        """Kept rows: the base merged with every pending batch of the same version, deletes applied.

        When the pending keys are small they are broadcast and the base is not shuffled. A stored row flagged deleted is dropped, whatever is pending.
        """
        at = at or self.version(spark)
        return merge_into(self.read_base(spark, at), self.read_pending(spark, at), self.spec)

    def checksum(self, spark: SparkSession, at: Version) -> tuple[int, int]:
        """Row count and an order-free checksum of a version's snapshot, to check that a job left it as it was."""
        columns = self.spec.columns.fieldNames()
        row = F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns]))
        return tuple(self.snapshot(spark, at).agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(row), F.lit(0))).first())

    def count_rows(self, spark: SparkSession) -> int:
        """Rows of the snapshot."""
        return int(self.snapshot(spark).count())

    def read_days(self, spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
        """Kept rows of the days ``[first_day, last_day]``; base partitions outside are not read."""
        at = self.version(spark)
        cols = self.spec.columns.fieldNames() + ["ingested_at"]
        rows = kept_in_days(self.read_base(spark, at), self.read_pending(spark, at), first_day, last_day, cols, self.spec)
        return rows.select(*self.spec.lake_schema.fieldNames())

    def read_snapshot(self, spark: SparkSession, at: Version | None = None) -> DataFrame:
        """The snapshot with the stored lake columns."""
        return self.snapshot(spark, at).select(*self.spec.lake_schema.fieldNames())

    def read_loads(self, spark: SparkSession) -> DataFrame:
        """Full loads in key ranges: a row for the plan of each, for each range written, and for its end."""
        try:
            return self._read(spark, [f"{self.root}/loads"], LOAD_SCHEMA)
        except MissingLake:
            return spark.createDataFrame([], LOAD_SCHEMA)

    # -- writes ---------------------------------------------------------------------------------

    def record_load(self, spark: SparkSession, load: str, **values) -> None:
        """Record the plan of a full load in key ranges, a range that it has written, or its end."""
        self._append(spark, f"{self.root}/loads", LOAD_SCHEMA, load=load, **values)

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def validations_path(self) -> str:
        return f"{self.root}/validations"

    def create(self, spark: SparkSession, ledger: DataFrame | None = None) -> None:
        """Start an empty lake, or one that carries on the given run ledger."""
        ledger = spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger.select(*LEDGER_SCHEMA.fieldNames())
        ledger.coalesce(1).write.parquet(self.ledger_path)
        spark.createDataFrame([], VALIDATION_SCHEMA).write.parquet(self.validations_path)
        self.publish(spark, Version())

    def adopt(self, spark: SparkSession, base_path: str, pending: DataFrame | None = None) -> None:
        """Take over a base table where it lies, and change batches that are not in it yet.

        The table at ``base_path`` is only read; days that later runs change are written here. The
        extraction time of change rows becomes their ingestion time.
        """
        batches = ()
        if pending is not None:
            day = F.col(self.spec.partition_source).cast("date").cast("string").alias(self.spec.partition)
            ingested = F.col("extracted_at").alias("ingested_at")
            batches = (self.write_pending(pending.select(*self.spec.columns.fieldNames(), ingested, day, self.spec.batch)),)
        self.publish(spark, Version(folded_run=BASE_BATCH, adopted=base_path, pending=batches))

    def stage(self, df: DataFrame, run_id: int) -> DataFrame:
        """Write what a run reads more than once to a folder of its own and read it back (lineage cut)."""
        path = f"{self.root}/_staging/run_id={run_id}-{uuid.uuid4().hex[:12]}"
        df.write.option("compression", self.compression).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def keep_issues(self, issues: DataFrame, run_id: int) -> DataFrame:
        """Record what a repair run found, and return it read back; it stays readable after the run."""
        path = f"{self.root}/repairs/run_id={run_id}-{uuid.uuid4().hex[:12]}"
        issues.write.option("compression", self.compression).parquet(path)
        return issues.sparkSession.read.schema(issues.schema).parquet(path)

    def write_part(self, rows: DataFrame, rebalance: bool = True) -> str:
        """Write base rows to a new part, which no version names yet; returns its name."""
        part = uuid.uuid4().hex[:12]
        write_partitioned(rows.select(*self.spec.lake_schema.fieldNames()), f"{self.root}/base/part={part}", self.spec.partition,
                          self.spec.key, self.compression, rebalance)
        return part

    def write_pending(self, rows: DataFrame) -> str:
        """Write change rows to a new folder, which no version names yet; returns its path."""
        path = f"{self.root}/pending/{uuid.uuid4().hex[:12]}"
        rows.select(*self.spec.pending_schema.fieldNames()).write.option("compression", self.compression).parquet(path)
        return path

    def settle_pending(self, at: Version, keys: DataFrame, run_id: int) -> Version:
        """The version in which pending rows of ``keys`` from before a run count as merged into the base.

        Only keys are written, however many rows are pending; the next compaction drops them.
        """
        path = f"{self.root}/merged/{uuid.uuid4().hex[:12]}"
        rows = keys.select(self.spec.key, F.lit(run_id).cast("long").alias("before_run"))
        if at.merged is not None:
            rows = rows.unionByName(self._read_merged(keys.sparkSession, at))
        rows = rows.groupBy(self.spec.key).agg(F.max("before_run").alias("before_run"))
        rows.write.option("compression", self.compression).parquet(path)
        return dataclasses.replace(at, merged=path)

    def replace_base(self, rows: DataFrame, run_id: int = BASE_BATCH) -> None:
        """Replace the whole lake, pending batches included, by ``rows``, which hold all changes up to a run."""
        self.publish(rows.sparkSession, Version(folded_run=run_id, parts=((self.write_part(rows), None),)))

    def commit_run(self, spark: SparkSession, run_id: int, mode: str, started_at: dt.datetime,
                   watermark: dt.datetime | None, status: str | None = None, overlap_minutes: int | None = None) -> None:
        """Append the run's ledger row: the watermark is committed from here on."""
        overlap = self.spec.overlap_minutes if overlap_minutes is None else overlap_minutes
        self._append(spark, self.ledger_path, LEDGER_SCHEMA, run_id=run_id, table_name=self.spec.table_name, mode=mode,
                     started_at=started_at, watermark=watermark, overlap_minutes=overlap, status=status,
                     committed_at=dt.datetime.now(dt.timezone.utc))

    def record_validation(self, spark: SparkSession, run_id: int, status: str, source_rows: int,
                          lake_rows: int) -> None:
        self._append(spark, self.validations_path, VALIDATION_SCHEMA, run_id=run_id, status=status, source_live_rows=source_rows,
                     lake_rows=lake_rows, checked_at=dt.datetime.now(dt.timezone.utc))
