"""Publish the dashboard data, and verify that saved charts still run against the warehouse."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.amounts import total
from tillroll.operators.metrics import MetricQuery, metric_query, resolve_column
from tillroll.operators.relational import union_all
from tillroll.plans.charts import Chart
from tillroll.plans.datasets import SQL_DATASETS
from tillroll.plans.standard_charts import STANDARD_CHARTS
from tillroll.session import run_concurrently
from tillroll.sources import parquet
from tillroll.sources.datasets import Datasets
from tillroll.sources.tables import validate_name

DEFINITIONS_SCHEMA = "chart_id bigint, slice_name string, viz_type string, datasource_name string, params string"
CHECKS_SCHEMA = (
    "chart_id bigint, slice_name string, status string, row_count bigint, detail string"
)

# The maximum number of rows the dashboard displays for a chart with no explicit limit.
DEFAULT_ROW_LIMIT = 1000


def publish_dashboard(
    datasets: Datasets,
    output_dir: str,
    charts: Iterable[Chart] = STANDARD_CHARTS.values(),
) -> DataFrame:
    """Store chart definitions in `<folder>/chart_definitions`, and each chart's rows in `<folder>/charts/<name>`.

    A definition that is already stored under its name is the one that runs, so analysts' edits survive.
    Returns each exported `chart` with its `row_count` and the `total` of its lead measure.
    """
    spark = datasets.spark

    def export_chart(chart: Chart) -> DataFrame:
        chart_df = chart.rows(datasets_by_name[chart.dataset])
        path = f"{output_dir}/charts/{chart.name}"
        parquet.write_table(chart_df, path)
        first_metric = resolve_column(chart_df, chart.query.metrics[0].label).cast(
            "double"
        )
        exported_df = spark.read.schema(chart_df.schema).parquet(path)
        return exported_df.agg(
            F.lit(chart.name).alias("chart"),
            F.count("*").alias("row_count"),
            total(first_metric).alias("total"),
        )

    saved_charts = store_definitions(spark, f"{output_dir}/chart_definitions", charts)
    dataset_names = list({chart.dataset for chart in saved_charts})
    datasets_by_name = dict(
        zip(dataset_names, run_concurrently(spark, datasets.__getitem__, dataset_names))
    )
    return union_all(run_concurrently(spark, export_chart, saved_charts))


def store_definitions(
    spark: SparkSession, path: str, charts: Iterable[Chart]
) -> list[Chart]:
    """Append the charts whose names are not stored yet, and return the stored version of every requested chart."""
    requested = {validate_name(chart.name): chart for chart in charts}
    saved_rows = []
    if parquet.exists(spark, path):
        saved_rows = spark.read.schema(DEFINITIONS_SCHEMA).parquet(path).collect()
    existing = {
        row.slice_name: _parse_saved_chart(row)
        for row in saved_rows
        if row.slice_name in requested
    }
    new_charts = [chart for name, chart in requested.items() if name not in existing]
    if new_charts:
        next_id = max((row.chart_id for row in saved_rows), default=0) + 1
        rows = [
            (i, chart.name, chart.viz_type, chart.dataset, chart.params())
            for i, chart in enumerate(new_charts, next_id)
        ]
        parquet.append_table(
            parquet.create_literal_df(spark, rows, DEFINITIONS_SCHEMA).coalesce(1), path
        )
    return list((requested | existing).values())


class ChartCheck(NamedTuple):
    chart_id: int
    slice_name: str | None
    status: str
    row_count: int | None
    detail: str | None


@dataclass(frozen=True)
class Verification:
    checks: list[ChartCheck]

    @property
    def passed(self) -> int:
        return sum(check.status == "OK" for check in self.checks)

    @property
    def ok(self) -> bool:
        return self.passed == len(self.checks)

    def summary(self) -> str:
        return f"{'OK' if self.ok else 'FAIL'}: {self.passed} of {len(self.checks)} charts passed"

    def table(self, spark: SparkSession) -> DataFrame:
        return parquet.create_literal_df(spark, self.checks, CHECKS_SCHEMA)


def verify_dashboard(
    datasets: Datasets,
    definitions: DataFrame,
    names: Collection[str] = (),
    ids: Collection[int] = (),
) -> Verification:
    """Run the saved charts, optionally filtered by name or id. A failing chart does not stop the others.

    Definitions are hand-written configuration, so they are collected to the driver; their queries run in Spark.
    """
    saved_rows = sorted(definitions.collect(), key=lambda row: row.chart_id)
    unknown_charts = {*names, *ids} - {
        key for row in saved_rows for key in (row.slice_name, row.chart_id)
    }
    if unknown_charts:
        raise ValueError(
            f"no such charts: {', '.join(sorted(map(str, unknown_charts)))}"
        )
    if names or ids:
        saved_rows = [
            row for row in saved_rows if row.slice_name in names or row.chart_id in ids
        ]

    def count_displayed_rows(_: int, chart: Chart, dataset: DataFrame) -> int:
        return min(
            count_groups(dataset, chart.query.without_grain()),
            chart.query.limit or DEFAULT_ROW_LIMIT,
        )

    return run_charts(datasets, saved_rows, count_displayed_rows)


def run_charts(
    datasets: Datasets,
    saved_rows: Sequence[Row],
    run_chart: Callable[[int, Chart, DataFrame], int],
) -> Verification:
    """Call `run_chart` with the id, definition and dataset of each saved chart, and report the row counts it returns.

    Any error in a chart or its dataset, including a corrupt file, fails only that chart.
    """

    def load_dataset(name: str | None) -> DataFrame | Exception:
        try:
            # The SQL datasets are small but join all buyers, so cache those used by more than one chart.
            return (
                datasets[name].persist()
                if name in SQL_DATASETS and usage_counts[name] > 1
                else datasets[name]
            )
        except Exception as error:
            return error

    def check_chart(row: Row) -> ChartCheck:
        try:
            chart = _parse_saved_chart(row)
            dataset = datasets_by_name[row.datasource_name]
            if isinstance(dataset, Exception):
                raise dataset
            return ChartCheck(
                row.chart_id,
                row.slice_name,
                "OK",
                run_chart(row.chart_id, chart, dataset),
                None,
            )
        except Exception as error:
            reason = (
                str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
            )
            return ChartCheck(
                row.chart_id,
                row.slice_name,
                "FAIL",
                None,
                reason or type(error).__name__,
            )

    usage_counts = Counter(row.datasource_name for row in saved_rows)
    datasets_by_name = dict(
        zip(usage_counts, run_concurrently(datasets.spark, load_dataset, usage_counts))
    )
    try:
        return Verification(run_concurrently(datasets.spark, check_chart, saved_rows))
    finally:
        for dataset in datasets_by_name.values():
            if isinstance(dataset, DataFrame) and dataset.is_cached:
                dataset.unpersist()


def count_groups(dataset: DataFrame, query: MetricQuery) -> int:
    """Count the groups a query returns, dropping its limit to avoid a sort."""
    groups = metric_query(dataset, replace(query, limit=None))
    # Reference every column so the optimiser cannot prune the metrics and hide their errors.
    return groups.agg(F.count("*"), F.max(F.hash("*"))).first()[0]


def _parse_saved_chart(row: Row) -> Chart:
    return Chart.from_params(
        row.slice_name, row.viz_type, row.datasource_name, row.params
    )
