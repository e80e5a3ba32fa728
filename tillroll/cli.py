"""Retail analytics on Apache Spark: build a warehouse from raw till exports, then publish, check and query it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import Period
from tillroll.operators.cleaning import fact_transaction
from tillroll.plans import (
    build,
    dashboard,
    deliveries,
    inspection,
    report,
    saved_charts,
)
from tillroll.plans.datasets import open_datasets, register_datasets, save_dataset
from tillroll.queries.calendar import FIRST_YEAR, DOWNTURN_HALF_YEAR
from tillroll.queries.catalog import discover_queries
from tillroll.session import apply_default_settings
from tillroll.sources import exports, parquet
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import marts
from tillroll.streaming.customers import StreamingCustomerTotals
from tillroll.streaming.ingest import start_fact_ingest
from tillroll.streaming.source import read_sales_stream

MAX_DISPLAY_ROWS = 100

LIVE_TABLES = {
    "daily_sales": marts.live_daily_sales,
    "monthly_metrics": marts.live_monthly_metrics,
    "customer_totals": StreamingCustomerTotals,
}

Command = Callable[[argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a check failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    return options.command(options) or 0


def _build(options: argparse.Namespace) -> None:
    """Clean the raw exports into a star schema and derive the five marts."""
    path_overrides = {
        exports.SALES: options.sales,
        exports.CUSTOMERS: options.customers,
        exports.ARTICLES: options.articles,
    }
    summary_df = build.build_warehouse(
        _get_spark_session(),
        options.raw,
        options.warehouse,
        sample=options.sample,
        marts_only=options.marts_only,
        as_of=options.as_of,
        paths={name: path for name, path in path_overrides.items() if path},
    )
    _show(summary_df)


def _merge(options: argparse.Namespace) -> None:
    """Append a late delivery to the fact table and update the days that it touches in the daily mart."""
    merged_df = deliveries.upsert_daily_sales(
        _open_warehouse(options), options.name, _read_sales_batch(options)
    )
    _show(merged_df.groupBy("action").count())


def _score(options: argparse.Namespace) -> None:
    """Keep value segments current from stored customer totals, without reading earlier sales again."""
    scores = deliveries.CustomerScores(_get_spark_session(), options.output)
    if options.name:
        changes_df = scores.merge(
            options.name, _read_sales_batch(options), options.as_of
        )
        _show(changes_df.groupBy("is_new", "old_segment", "new_segment").count())
    else:
        scores.load(_read_sales_batch(options), options.as_of)


def _inspect(options: argparse.Namespace) -> None:
    """Print the warehouse's headline figures."""
    _show(
        inspection.inspect_warehouse(_get_spark_session(), options.warehouse).orderBy(
            "figure", "label"
        )
    )


def _reconcile(options: argparse.Namespace) -> int:
    """Check that the marts account for every sale in the fact table."""
    spark = _get_spark_session()
    reconciliation_df = spark.createDataFrame(
        inspection.reconcile_marts(spark, options.warehouse).toArrow()
    )
    _show(reconciliation_df)
    return 0 if reconciliation_df.where("NOT balanced").isEmpty() else 1


def _report(options: argparse.Namespace) -> None:
    """Print the business report as Markdown."""
    downturn = Period(options.slump_start, options.slump_months)
    print(
        report.render_markdown(
            report.business_report(
                _open_warehouse(options), options.first_year, downturn
            )
        )
    )


def _publish(options: argparse.Namespace) -> None:
    """Store the standard chart definitions and export each chart's rows."""
    _show(
        dashboard.publish_dashboard(
            register_datasets(_open_warehouse(options)), options.output
        )
    )


def _export(options: argparse.Namespace) -> int:
    """Export the rows of every working chart that analysts have saved."""
    definitions_df = parquet.scan_parquet(_get_spark_session(), options.definitions)
    return _show_checks(
        saved_charts.publish_saved_charts(
            _open_warehouse(options), definitions_df, options.output
        )
    )


def _sql(options: argparse.Namespace) -> None:
    """Run SQL over the warehouse's datasets by name, and optionally keep it as a further dataset."""
    warehouse = _open_warehouse(options)
    if options.save_as:
        _show(save_dataset(warehouse, options.save_as, options.sql))
    else:
        _show(open_datasets(warehouse).sql(options.sql))


def _verify(options: argparse.Namespace) -> int:
    """Run saved chart definitions on the warehouse and report which of them work."""
    datasets = open_datasets(_open_warehouse(options))
    definitions_df = parquet.scan_parquet(_get_spark_session(), options.definitions)
    return _show_checks(
        dashboard.verify_dashboard(datasets, definitions_df, options.names, options.ids)
    )


def _ingest(options: argparse.Namespace) -> None:
    """Load the sales files that arrive in a folder into the fact table, each exactly once."""
    start_fact_ingest(
        _read_sales_stream(options), _open_warehouse(options), options.every
    ).awaitTermination()


def _follow(options: argparse.Namespace) -> None:
    """Keep one table current from the sales files that arrive in a folder."""
    spark = _get_spark_session()
    if options.table in LIVE_TABLES:
        table = LIVE_TABLES[options.table](spark, options.output)
    elif options.articles:
        table = marts.create_streaming_category_mart(
            spark, options.output, parquet.scan_parquet(spark, options.articles)
        )
    else:
        raise SystemExit(f"{options.table} needs --articles")
    table.start(_read_sales_stream(options), options.every).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on the raw exports."""
    queries = discover_queries()
    if options.name not in queries:
        raise SystemExit(
            f"there is no query {options.name!r}; `tillroll list` names them all"
        )
    result_df = queries[options.name].run(_get_spark_session(), options.raw)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def _list(_: argparse.Namespace) -> None:
    """Name the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:<28}{query.summary}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_help = {
        "raw": "folder of the raw Parquet exports",
        "warehouse": "folder of the warehouse",
        "sales": "Parquet file or folder of the delivered sales",
        "definitions": "Parquet table of chart definitions",
        "landing": "folder in which sales files arrive",
        "output": "folder to write to",
        "name": "name of the query",
        "sql": "a query such as 'SELECT * FROM rfm'",
    }

    def add_command(
        name: str, handler: Command, *arg_names: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        for arg_name in arg_names:
            command.add_argument(arg_name, help=arg_help[arg_name])
        return command

    command = add_command("build", _build, "raw", "warehouse")
    command.add_argument(
        "--sample", type=int, default=0, metavar="N", help="load only the first N sales"
    )
    command.add_argument(
        "--marts-only",
        action="store_true",
        help="keep a loaded star schema; also resumes a build",
    )
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="day to which recency runs (default: latest sale)",
    )
    for export in ("sales", "customers", "articles"):
        command.add_argument(
            f"--{export}", metavar="PATH", help=f"read the {export} from here instead"
        )

    command = add_command("merge", _merge, "sales", "warehouse")
    command.add_argument(
        "--name",
        required=True,
        help="name of the delivery; a name is only ever counted once",
    )

    command = add_command("score", _score, "sales", "output")
    mode_group = command.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--afresh",
        action="store_true",
        help="the sales are the whole history; replace the totals",
    )
    mode_group.add_argument(
        "--name",
        help="the sales are a further delivery of this name; add them to the totals",
    )
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="day to which recency runs (default: latest sale)",
    )

    add_command("inspect", _inspect, "warehouse")
    add_command("reconcile", _reconcile, "warehouse")

    command = add_command("report", _report, "warehouse")
    command.add_argument(
        "--first-year",
        type=date.fromisoformat,
        default=FIRST_YEAR.start,
        help="its first day",
    )
    command.add_argument(
        "--slump-start", type=date.fromisoformat, default=DOWNTURN_HALF_YEAR.start
    )
    command.add_argument("--slump-months", type=int, default=DOWNTURN_HALF_YEAR.months)

    add_command("publish", _publish, "warehouse", "output")
    add_command("export", _export, "warehouse", "definitions", "output")

    command = add_command("sql", _sql, "warehouse", "sql")
    command.add_argument(
        "--save-as",
        metavar="NAME",
        help="keep the query as a dataset; an existing name is kept",
    )

    command = add_command("verify", _verify, "warehouse", "definitions")
    command.add_argument(
        "--names", nargs="+", default=(), help="check only the charts with these titles"
    )
    command.add_argument(
        "--ids",
        nargs="+",
        type=int,
        default=(),
        help="check only the charts with these ids",
    )

    ingest = add_command("ingest", _ingest, "landing", "warehouse")
    follow = add_command("follow", _follow, "landing", "output")
    follow.add_argument(
        "--table", required=True, choices=[*LIVE_TABLES, "category_monthly"]
    )
    follow.add_argument(
        "--articles", metavar="PATH", help="the catalogue, for category_monthly"
    )
    for command in (ingest, follow):
        command.add_argument(
            "--every",
            help='polling interval such as "1 hour" (default: catch up, then end)',
        )
        limit_group = command.add_mutually_exclusive_group()
        limit_group.add_argument(
            "--max-files", type=int, metavar="N", help="most files in one batch"
        )
        limit_group.add_argument(
            "--max-bytes", type=int, metavar="N", help="most bytes in one batch"
        )

    command = add_command("query", _query, "name", "raw")
    command.add_argument(
        "--output",
        help="new Parquet folder for the whole result (default: print its first rows)",
    )

    add_command("list", _list)
    return parser


def _get_spark_session() -> SparkSession:
    return apply_default_settings(
        SparkSession.builder.appName("tillroll").getOrCreate()
    )


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), options.warehouse)


def _read_sales_batch(options: argparse.Namespace) -> DataFrame:
    return fact_transaction(parquet.scan_parquet(_get_spark_session(), options.sales))


def _read_sales_stream(options: argparse.Namespace) -> DataFrame:
    return read_sales_stream(
        _get_spark_session(),
        options.landing,
        options.max_files,
        max_bytes_per_batch=options.max_bytes,
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_checks(verification: dashboard.Verification) -> int:
    verification.table(_get_spark_session()).show(
        len(verification.checks), truncate=False
    )
    print(verification.summary())
    return 0 if verification.ok else 1
