"""Column roles and declared schemas of the replicated orders table and its companions."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns of the source table, in source order.
SOURCE_COLUMNS: tuple[str, ...] = (
    "order_id",
    "customer_id",
    "city",
    "category",
    "amount",
    "status",
    "is_deleted",
    "created_at",
    "updated_at",
)

# Source columns other than the key: the payload compared when two versions are diffed.
PAYLOAD_COLUMNS: tuple[str, ...] = SOURCE_COLUMNS[1:]

MONEY = T.DecimalType(12, 2)
# Sums of money keep two decimals; 22 digits is what Spark gives for sum(decimal(12,2)).
MONEY_SUM = T.DecimalType(22, 2)

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("is_deleted", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

CHANGES_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

# The source's own change log, without the values before each change.
SOURCE_LOG_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields
    + [
        T.StructField("log_pos", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("commit_time", T.TimestampNTZType()),
    ]
)

LAKE_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields
    + [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("order_date", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("watermark", T.TimestampNTZType()),
        T.StructField("overlap_minutes", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

LAKE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("partition_value", T.StringType()),
        T.StructField("file_size_bytes", T.LongType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("codec", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

COLUMN_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "source_orders": SOURCE_SCHEMA,
    "order_changes": CHANGES_SCHEMA,
    "lake_orders": LAKE_SCHEMA,
    "sync_ledger": LEDGER_SCHEMA,
    "lake_files": LAKE_FILES_SCHEMA,
    "column_catalog": COLUMN_CATALOG_SCHEMA,
}


@dataclass(frozen=True)
class TableSpec:
    """Names the column roles of a replicated table.

    ``key`` identifies a row, ``change_time`` is bumped by the source on every change and is the
    version, ``delete_flag`` marks soft deletes (deleted exactly when it equals 1 or is true), and
    ``partition`` is the day partition derived from the immutable ``partition_source``.

    ``columns`` are the source's columns with the types the lake stores. The source may lack those
    named in ``optional``, such as a column it gained later; rows read without them hold null there.

    A database is read in key slices of equal width, or with ``balanced_slices`` of about equal row
    counts, which suits sparse keys and costs a few more counts at the source.
    """

    table_name: str = "shop.orders"
    key: str = "order_id"
    change_time: str = "updated_at"
    delete_flag: str = "is_deleted"
    partition_source: str = "created_at"
    partition: str = "order_date"
    batch: str = "batch_id"
    overlap_minutes: int = 10
    max_slices: int = 8
    fetch_size: int = 10_000
    rows_per_slice: int = 1_000
    balanced_slices: bool = False
    compact_every: int = 3
    max_file_bytes: int = 128 * 1024 * 1024
    small_file_bytes: int = 100 * 1024 * 1024
    columns: T.StructType = field(default_factory=lambda: SOURCE_SCHEMA)
    optional: tuple[str, ...] = ()

    @property
    def lake_schema(self) -> T.StructType:
        """Columns of a stored row, partition last."""
        return T.StructType(
            [*self.columns.fields, T.StructField("ingested_at", T.TimestampType()), T.StructField(self.partition, T.StringType())]
        )

    @property
    def pending_schema(self) -> T.StructType:
        """Columns of a row of a change batch that is not yet in the base."""
        return T.StructType([*self.lake_schema.fields, T.StructField(self.batch, T.LongType())])


ORDERS = TableSpec()

# Batch number given to the rows of the base table when it is merged with change batches.
BASE_BATCH = 1
