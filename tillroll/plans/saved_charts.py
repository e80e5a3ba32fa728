"""Publish saved charts in a common long format, regardless of their titles and result schemas."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.metrics import MetricQuery, metric_query
from tillroll.operators.relational import union_all
from tillroll.plans.charts import Chart
from tillroll.plans.dashboard import (
    DEFAULT_ROW_LIMIT,
    DEFINITIONS_SCHEMA,
    Verification,
    count_groups,
    run_charts,
)
from tillroll.plans.datasets import open_datasets
from tillroll.sources import parquet
from tillroll.sources.warehouse import Warehouse
from tillroll.sources.workspace import materialize, shared_root

ROWS_SCHEMA = (
    "chart_id bigint, group_key string, metric_no int, metric string, value double"
)
MONTHLY_GRAIN = "P1M"


def publish_saved_charts(
    warehouse: Warehouse, definitions_df: DataFrame, folder: str
) -> Verification:
    """Run every saved chart against the warehouse and overwrite the three export tables in `folder`.

    Each successful chart gets the partitions `definitions/chart_id=<id>` and `rows/chart_id=<id>`, even if its
    result is empty. `report` records every chart's status and any failure reason, and is also returned. Results
    are materialized before anything is overwritten, so a failed chart leaves no partial output.
    """
    spark = warehouse.spark
    # Fail fast without shared storage, or every chart would fail and an empty export would overwrite the last one.
    shared_root(spark)
    results: dict[int, DataFrame] = {}

    def materialize_chart(chart_id: int, chart: Chart, dataset_df: DataFrame) -> int:
        results[chart_id] = materialize(
            _to_long_format(chart_id, dataset_df, _to_display_query(chart.query)),
            "chart",
        )
        return results[chart_id].count() // len(chart.query.metrics)

    empty_df = parquet.create_literal_df(spark, [], ROWS_SCHEMA)
    charts = sorted(
        definitions_df.select(
            "chart_id", "slice_name", "viz_type", "datasource_name", "params"
        ).collect()
    )
    report = run_charts(open_datasets(warehouse), charts, materialize_chart)
    row_counts = {
        check.chart_id: check.row_count
        for check in report.checks
        if check.status == "OK"
    }

    parquet.write_table(
        union_all([empty_df, *map(results.get, row_counts)]),
        f"{folder}/rows",
        ["chart_id"],
    )
    for chart_id in (chart_id for chart_id, count in row_counts.items() if count == 0):
        parquet.append_table(
            empty_df.drop("chart_id"), f"{folder}/rows/chart_id={chart_id}"
        )
    valid_df = parquet.create_literal_df(
        spark, [row for row in charts if row.chart_id in row_counts], DEFINITIONS_SCHEMA
    )
    parquet.write_table(valid_df, f"{folder}/definitions", ["chart_id"])
    parquet.write_table(report.table(spark).coalesce(1), f"{folder}/report")
    return report


def read_saved_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export, one row per chart, group and metric. `group_key` is a JSON array of group values as strings."""
    rows_df = parquet.read_committed(spark, f"{folder}/rows", ROWS_SCHEMA)
    return rows_df.select("chart_id", *rows_df.drop("chart_id").columns)


def _to_display_query(query: MetricQuery) -> MetricQuery:
    """Prepend the time column to the grouping keys of a monthly time series. Drop any other time grain."""
    if query.grain != MONTHLY_GRAIN:
        return query.without_grain()
    return replace(query, group_by=(query.time_column, *query.group_by))


def _to_long_format(
    chart_id: int, dataset_df: DataFrame, query: MetricQuery
) -> DataFrame:
    # A top-k allocates memory for k rows, so drop a large limit if it would not truncate the result.
    if (
        query.limit
        and query.limit > DEFAULT_ROW_LIMIT
        and count_groups(dataset_df, query) <= query.limit
    ):
        query = replace(query, limit=None)
    wide_df = metric_query(dataset_df, query)
    wide_df = wide_df.toDF(
        *(f"column_{index}" for index in range(len(wide_df.columns)))
    )
    key_cols = [
        _format_group_value(name, dtype)
        for name, dtype in wide_df.dtypes[: len(query.group_columns)]
    ]
    metric_structs = (
        F.struct(F.lit(index), F.lit(metric.label), F.col(name).cast("double"))
        for index, (metric, name) in enumerate(
            zip(query.metrics, wide_df.columns[len(key_cols) :]), 1
        )
    )
    group_key = F.to_json(F.array(*key_cols).cast("array<string>"))
    long_df = wide_df.select(
        F.lit(chart_id).cast("long"), group_key, F.inline(F.array(*metric_structs))
    )
    return long_df.toDF("chart_id", "group_key", "metric_no", "metric", "value")


def _format_group_value(name: str, dtype: str) -> Column:
    """Cast a grouping column to string, avoiding scientific notation for doubles where possible."""
    string_col = F.col(name).cast("string")
    if dtype != "double":
        return string_col
    fixed_point_col = F.regexp_replace(
        F.col(name).try_cast("decimal(38, 20)").cast("string"), r"(?<=\d)0+$", ""
    )
    return F.coalesce(fixed_point_col, string_col)
