"""Parquet table I/O and Hadoop file system helpers."""

import hashlib
import json
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing, suppress
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COMMIT_MARKER = "_SUCCESS"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
STAGING = ".spark-staging-*"

# Writer options for tables dominated by long IDs. Snappy cannot compress hex strings, and the default 1 MB
# dictionary page fills up after 15,000 customers, at which point Parquet falls back to plain-encoding every ID.
COMPACT = {"compression": "zstd", "parquet.dictionary.page.size": str(32 << 20)}

# Matches the entries Spark writes to a table directory: data files, partition directories, metadata and staging.
_TABLE_ENTRY = re.compile(r"part-.*|\w+=.*|_\w+|\.spark-staging-.*|\..*\.crc")


def scan_parquet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet file or directory, optionally selecting a subset of columns."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def head_sample(spark: SparkSession, path: str, rows: int) -> DataFrame:
    """Return the first `rows` rows in storage order (file path, then row index), or all rows if `rows` is 0.

    `limit` is non-deterministic and moves all its rows through a single task. Instead, this finds the cutoff file
    from per-file row counts, then filters on file path and row index, so later files are pruned from subsequent scans.
    """
    if rows < 0:
        raise ValueError(f"the sample size must not be negative, got {rows}")
    df = scan_parquet(spark, path)
    if rows == 0:
        return df
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    cutoff = (
        df.groupBy(file_path.alias("file"))
        .agg(F.count("*").alias("size"))
        .withColumn(
            "before", F.sum("size").over(Window.orderBy("file")) - F.col("size")
        )
        .where((F.col("before") < rows) & (F.col("before") + F.col("size") >= rows))
        .first()
    )
    if cutoff is None:
        return df
    return df.where(
        (file_path <= cutoff.file)
        & ((file_path < cutoff.file) | (row_index < rows - cutoff.before))
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Overwrite the entire table at `path`, regardless of the session's overwrite mode and commit marker settings.

    An empty table is written as a schema-only file. Raises `FileExistsError` if `path` contains something other than
    a table, to prevent data loss from a mistyped path. `options` are passed to the Parquet writer.
    """
    _check_replaceable(rows.sparkSession, path)
    _overwrite(rows, path, partition_by, "static", **options)
    if partition_by and not list_partition_values(
        rows.sparkSession, path, partition_by[0]
    ):
        null_partition_dir = "/".join(
            f"{column}={NULL_PARTITION}" for column in partition_by
        )
        append_table(rows.drop(*partition_by).limit(0), f"{path}/{null_partition_dir}")


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite.

    `rows` may be derived from the target table: Spark writes all new partitions to a `STAGING` directory before
    renaming them into place one at a time.
    """
    _overwrite(rows, path, partition_by, "dynamic")


def append_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to the table at `path` without deduplicating."""
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the commit marker of a completed `write_table`."""
    return exists(spark, f"{path}/{COMMIT_MARKER}")


def read_committed(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the output of `write_table`. An uncommitted write raises `LookupError` instead of reading as empty."""
    if not is_committed(spark, path):
        raise LookupError(
            f"{path} is missing or was not written to its end; run the job that writes it again"
        )
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of a table's top-level partition column, parsed from its directory names."""
    return sorted(
        folder.getName().removeprefix(f"{column}=")
        for folder in _glob_paths(spark, f"{path}/{column}=*")
    )


def list_committed_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the top-level partition values whose directories contain a commit marker."""
    markers = _glob_paths(spark, f"{path}/{column}=*/{COMMIT_MARKER}")
    return sorted(
        marker.getParent().getName().removeprefix(f"{column}=") for marker in markers
    )


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def write_note(spark: SparkSession, path: str, content: object) -> None:
    """Write a small metadata value to a JSON sidecar file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(content).encode())


def read_metadata(spark: SparkSession, path: str):
    """Return the JSON value written by `write_note`, or `None` if the file is missing or incomplete."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream, suppress(json.JSONDecodeError):
        return json.loads(stream.readAllBytes())
    return None


def list_entries(spark: SparkSession, path: str, folders: str, files: str) -> set[str]:
    """Return the relative `folder/file` paths under `path` that match the `folders` and `files` globs."""
    matched_paths = _glob_paths(spark, f"{path}/{folders}/{files}")
    return {"/".join(entry.toString().split("/")[-2:]) for entry in matched_paths}


def folder_digest(spark: SparkSession, folder: str) -> str:
    """Return a 12-character hex digest of a directory's fully qualified path, so equivalent paths hash the same."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return hashlib.sha256(
        fs.makeQualified(hadoop_path).toString().encode()
    ).hexdigest()[:12]


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`, resolved the same way as in Spark's readers."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one `(table_name, row_count)` row per table, including empty tables."""
    count_dfs = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str, **options: str
) -> None:
    options |= {
        "partitionOverwriteMode": mode,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    rows.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        path
    )


def _check_replaceable(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) or is_committed(spark, path):
        return
    for file_status in fs.listStatus(hadoop_path):
        if not _TABLE_ENTRY.fullmatch(name := file_status.getPath().getName()):
            raise FileExistsError(
                f"{path} is not replaced because {name} is no part of a table"
            )


def _glob_paths(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [file_status.getPath() for file_status in fs.globStatus(hadoop_path)]
