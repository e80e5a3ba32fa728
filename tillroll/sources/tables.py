"""Parquet table abstractions with idempotent appends and upserts that are safe to retry after a failure."""

import logging
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.dates import month_start
from tillroll.operators.relational import null_safe_join, union_all
from tillroll.sources import parquet

log = logging.getLogger(__name__)

DEFAULT_CUSTOMER_BUCKETS = 16

# Names reserved for a table's initial load and its streaming delivery. Other writes must not use them.
FULL_LOAD = "full-load"
STREAM = "stream"

_FOLDER_SAFE_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def validate_name(name: str) -> str:
    """Validate that a delivery name or change ID is a safe directory name, to prevent path traversal."""
    if not _FOLDER_SAFE_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only letters, digits, '_', '.' and '-'"
        )
    return name


def validate_unreserved_name(name: str) -> str:
    """Validate a name and reject reserved ones, which would make a new write look already committed."""
    if name in (FULL_LOAD, STREAM):
        raise ValueError(f"{name!r} is reserved; give the delivery another name")
    return validate_name(name)


def _null_safe_isin(column: str, values: Collection) -> Column:
    """Like `isin`, but also match nulls when `values` contains `None`."""
    non_null_match = F.col(column).isin(
        [value for value in values if value is not None]
    )
    return non_null_match | F.col(column).isNull() if None in values else non_null_match


@dataclass(frozen=True)
class DeliveryTable:
    """A table loaded in named deliveries and partitioned as `delivery=<name>/sale_month=<month>`.

    A delivery is visible to `read` only after it is committed. Appends are idempotent: retrying a committed
    delivery is a no-op, and retrying a partially written one overwrites it. Writes do not shuffle.

    All streaming micro-batches share the `STREAM` delivery. It is read through the compacted metadata log of
    Spark's file sink, so neither the directory count nor the listing cost grows with the number of batches.
    """

    spark: SparkSession
    path: str
    schema: str
    day_column: str

    def put(self, delivery: str, df: DataFrame) -> None:
        if parquet.is_committed(
            self.spark, self.folder(validate_unreserved_name(delivery))
        ):
            log.warning(
                "%s already holds a delivery named %s, which is kept as it is",
                self.path,
                delivery,
            )
        else:
            parquet.write_table(
                self._by_month(df),
                self.folder(delivery),
                ["sale_month"],
                **parquet.COMPACT,
            )

    def stage_replacement(self, delivery: str, df: DataFrame) -> None:
        """Overwrite the table with a single delivery. Reads return no rows until the delivery is committed."""
        delivery_df = self._by_month(df).withColumn(
            "delivery", F.lit(validate_name(delivery))
        )
        parquet.write_table(
            delivery_df, self.path, ["delivery", "sale_month"], **parquet.COMPACT
        )

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each micro-batch to the `STREAM` delivery exactly once."""
        writer = (
            self._by_month(df).writeStream.format("parquet").partitionBy("sale_month")
        )
        return writer.option("path", self.folder(STREAM))

    def commit(self, delivery: str) -> None:
        parquet.write_marker(
            self.spark, f"{self.folder(delivery)}/{parquet.COMMIT_MARKER}"
        )

    def deliveries(self) -> list[str]:
        has_stream = parquet.exists(
            self.spark, f"{self.folder(STREAM)}/_spark_metadata"
        )
        return (
            parquet.list_committed_partitions(self.spark, self.path, "delivery")
            + [STREAM] * has_stream
        )

    def folder(self, delivery: str) -> str:
        return f"{self.path}/delivery={validate_name(delivery)}"

    def months(self, delivery: str) -> list[date | None]:
        """Return a delivery's month partitions, with `None` for rows with a null date."""
        values = parquet.list_partition_values(
            self.spark, self.folder(delivery), "sale_month"
        )
        return [
            None if value == parquet.NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def read(
        self,
        deliveries: Sequence[str] | None = None,
        months: Collection[date | None] | None = None,
    ) -> DataFrame:
        """Read the table, optionally pruning partitions to the given deliveries and months."""
        df = self._scan(self.deliveries() if deliveries is None else deliveries)
        if months is not None:
            df = df.where(_null_safe_isin("sale_month", months))
        return df.drop("delivery", "sale_month")

    def read_with_delivery(self) -> DataFrame:
        """Read all rows, including the `delivery` partition column."""
        return self._scan(self.deliveries()).drop("sale_month")

    def _scan(self, deliveries: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, delivery string, sale_month date"
        if not deliveries:
            return parquet.create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        # Spark uses the file sink's metadata log only when that directory is the sole input path.
        groups = [name for name in deliveries if name != STREAM], [
            name for name in deliveries if name == STREAM
        ]
        return union_all(
            reader.parquet(*map(self.folder, names)) for names in groups if names
        )

    def _by_month(self, df: DataFrame) -> DataFrame:
        return df.withColumn("sale_month", month_start(self.day_column))


@dataclass(frozen=True)
class KeyedTable:
    """A plain Parquet table with one row per key, updated by partition overwrite. Key matching is null-safe.

    `partition_sql` derives the partition column from the key. It is stored with the table, and upserts with a
    different expression are rejected. Requires a single writer and a file system with atomic directory renames.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition: str
    partition_sql: str

    def read(self, partitions: Collection[int | None] | None = None) -> DataFrame:
        """Read the table, optionally pruning to the given partitions."""
        df = self._scan(self.path)
        return (
            df
            if partitions is None
            else df.where(_null_safe_isin(self.partition, partitions))
        ).drop(self.partition)

    def is_stored(self) -> bool:
        """Return whether at least one write has completed."""
        return parquet.exists(self.spark, f"{self.path}/_applied")

    def partitions_of(self, df: DataFrame) -> list[int | None]:
        return [
            row[0] for row in df.selectExpr(self.partition_sql).distinct().collect()
        ]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table and reset its record of applied changes."""
        parquet.write_table(self._partitioned(df), self.path, [self.partition])
        self._record_first(FULL_LOAD)

    def upsert(
        self,
        change_id: str,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert `df` by key, unless `change_id` has already been applied.

        If given, `combine` receives the union of existing and new rows and must merge them into one row per key.
        In both cases, the affected partitions are read once and written once, and no extra copy is left behind.
        """
        validate_unreserved_name(change_id)
        if not self.is_stored():
            parquet.replace_partitions(
                self._partitioned(df), self.path, [self.partition]
            )
            self._record_first(change_id)
            return
        stored_partition_sql = parquet.read_metadata(self.spark, f"{self.path}/_layout")
        if stored_partition_sql != self.partition_sql:
            raise ValueError(
                f"{self.path} is partitioned by {stored_partition_sql}, not by {self.partition_sql}"
            )
        self._finish_stopped_change()
        if self._is_applied(change_id):
            return
        df = df.persist()
        try:
            partitions = self.partitions_of(df)
            existing_df = self.read(partitions)
            if combine is None:
                self._rewrite(
                    change_id,
                    partitions,
                    null_safe_join(existing_df, df, self.key, "left_anti").unionByName(
                        df
                    ),
                )
            else:
                self._rewrite(
                    change_id, partitions, combine(existing_df.unionByName(df))
                )
        finally:
            df.unpersist()

    def _rewrite(
        self, change_id: str, partitions: Sequence[int | None], df: DataFrame
    ) -> None:
        """Overwrite partitions, first recording the existing files so recovery can tell how far the write got."""
        dirs = [
            f"{self.partition}={parquet.NULL_PARTITION if value is None else value}"
            for value in partitions
        ]
        old_files = sorted(self._files(dirs) | self._staged())
        parquet.write_note(
            self.spark, f"{self.path}/_last_change", [change_id, dirs, old_files]
        )
        parquet.replace_partitions(self._partitioned(df), self.path, [self.partition])
        self._mark_applied(change_id)

    def _finish_stopped_change(self) -> None:
        """Recover a change that was interrupted during or after the rename of its staged partitions."""
        change_id, dirs, old_files = parquet.read_metadata(
            self.spark, f"{self.path}/_last_change"
        ) or (None, [], [])
        if change_id is None or self._is_applied(change_id):
            return
        for marker in self._staged().difference(old_files):
            staged_df = self._scan(f"{self.path}/{marker.partition('/')[0]}")
            parquet.replace_partitions(staged_df, self.path, [self.partition])
        current_files = self._files(dirs)
        replaced_dirs = {
            name.partition("/")[0] for name in current_files.difference(old_files)
        }
        if replaced_dirs == set(dirs):
            self._mark_applied(change_id)
        elif replaced_dirs or not (current_files | self._staged()).issuperset(
            old_files
        ):
            raise RuntimeError(
                f"the change {change_id!r} left {self.path} incomplete; load the table afresh"
            )

    def _files(self, dirs: Collection[str]) -> set[str]:
        names = parquet.list_entries(
            self.spark, self.path, f"{self.partition}=*", "part-*"
        )
        return {name for name in names if name.partition("/")[0] in dirs}

    def _staged(self) -> set[str]:
        return parquet.list_entries(
            self.spark, self.path, parquet.STAGING, parquet.COMMIT_MARKER
        )

    def _record_first(self, change_id: str) -> None:
        parquet.write_note(self.spark, f"{self.path}/_layout", self.partition_sql)
        parquet.write_marker(self.spark, f"{self.path}/{parquet.COMMIT_MARKER}")
        self._mark_applied(change_id)

    def _mark_applied(self, change_id: str) -> None:
        parquet.write_marker(self.spark, f"{self.path}/_applied/{change_id}")

    def _is_applied(self, change_id: str) -> bool:
        return parquet.exists(self.spark, f"{self.path}/_applied/{change_id}")

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition, F.expr(self.partition_sql))

    def _scan(self, path: str) -> DataFrame:
        schema = f"{self.schema}, {self.partition} int"
        if not parquet.exists(self.spark, path):
            return parquet.create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)


def customer_table(
    spark: SparkSession, path: str, schema: str, buckets: int = DEFAULT_CUSTOMER_BUCKETS
) -> KeyedTable:
    """Return a table keyed and hash-bucketed by customer. A bucket can span any number of files and tasks.

    An upsert rewrites only the affected buckets. Changing the bucket count requires a full table overwrite.
    """
    return KeyedTable(
        spark,
        path,
        schema,
        ["customer_id"],
        "bucket",
        f"pmod(hash(customer_id), {buckets})",
    )
