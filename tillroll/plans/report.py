"""Business report covering product sales, channels, customers, retention and the revenue impact of a downturn.

It reads only marts and dimensions, so its cost does not depend on the size of the fact table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillroll.functions.amounts import total
from tillroll.functions.dates import Period
from tillroll.operators import audiences, categories, cohorts, overview, rfm, trends
from tillroll.operators.relational import union_all
from tillroll.session import run_concurrently
from tillroll.sources.warehouse import Warehouse
from tillroll.sources.workspace import materialize

REPORTED_MARTS = ("monthly_metrics", "rfm", "cohort_retention", "category_monthly")

MISSING_LABEL = "(none)"


@dataclass(frozen=True)
class ReportTable:
    """A small table in the report. The `keys` columns identify each row, and all other columns are metrics."""

    section: str
    name: str
    table: DataFrame
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class Finding:
    """A sentence template for the report table row with the highest metric value (lowest with `pick=min`)."""

    exhibit: str
    figure: str
    sentence: str
    pick: Callable = max

    def state(self, rows: Sequence[Row]) -> str | None:
        non_null_rows = [row for row in rows if row[self.figure] is not None]
        if not non_null_rows:
            return None
        row = self.pick(non_null_rows, key=itemgetter(self.figure))
        return self.sentence.format_map(
            {name: _cell(value) for name, value in row.asDict().items()}
        )


FINDINGS = (
    Finding(
        "missing_data",
        "estimated_gmv",
        "The largest data gap is channel {channel} in the month of {month_date}.",
    ),
    Finding(
        "peak_months", "gmv", "Revenue peaked at {gmv} in the month of {month_date}."
    ),
    Finding(
        "revenue_share", "share", "Channel {channel} brings in {share}% of the revenue."
    ),
    Finding(
        "spend_by_age",
        "spend_share",
        "The age group {age_group} spends most, at {spend_share}% of the total.",
    ),
    Finding(
        "subscriber_uplift",
        "uplift_pct",
        "Subscribers differ from other members by {uplift_pct}% in spend.",
    ),
    Finding(
        "profile",
        "spend_share",
        "Segment {segment} is {customer_share}% of buyers and {spend_share}% of spend.",
    ),
    Finding(
        "mature_cohorts",
        "avg_retention",
        "The most loyal mature cohort is {cohort_ym}, at {avg_retention}%.",
    ),
    Finding(
        "range_efficiency",
        "gmv",
        "{product_group} is the strongest product group, with {articles} articles.",
    ),
    Finding(
        "against_prior_year",
        "change_pct",
        "In the slump, revenue changed by {change_pct}% on the year.",
    ),
    Finding(
        "by_month",
        "yoy_pct",
        "The slump was deepest in the month of {month_date}, at {yoy_pct}%.",
        min,
    ),
)


def business_report(
    warehouse: Warehouse, first_year_start: date, downturn: Period
) -> list[ReportTable]:
    """Build the report tables in display order.

    Channel growth compares the twelve months from `first_year_start` with the next twelve, and `downturn` is
    compared with the same months of the prior year.
    """
    monthly_df, rfm_df, retention_df, category_df = map(warehouse.read, REPORTED_MARTS)
    customers_df = warehouse.read("dim_customer")
    articles_df = warehouse.read("dim_article")
    # Materialize these four rows: three report tables reuse them, and they require joining all buyers to customers.
    member_groups_df = materialize(
        audiences.member_news_value(rfm_df, customers_df), "member-groups"
    )
    yoy_df = trends.monthly_yoy(monthly_df)
    peak_seasons_df = (
        categories.category_seasonality(category_df).where("is_peak").drop("is_peak")
    )
    baseline = downturn.shifted(-12)
    month = ["month_date"]
    channel = ["channel"]
    group = ["product_group"]
    return [
        ReportTable("overview", "totals", _compute_totals(monthly_df)),
        ReportTable("overview", "buyers", rfm_df.agg(F.count("*").alias("buyers"))),
        ReportTable(
            "overview",
            "missing_data",
            trends.missing_periods(monthly_df),
            month + channel,
        ),
        ReportTable("trends", "monthly_revenue", yoy_df, month),
        ReportTable("trends", "peak_months", trends.peak_months(monthly_df), month),
        ReportTable(
            "trends", "items_per_customer", trends.items_per_customer(monthly_df), month
        ),
        ReportTable(
            "channels",
            "revenue_share",
            overview.channel_share(monthly_df).drop("channel_label"),
            channel,
        ),
        ReportTable(
            "channels",
            "yearly_growth",
            trends.channel_growth(monthly_df, first_year_start),
            channel,
        ),
        ReportTable(
            "age_groups",
            "spend_by_age",
            audiences.age_group_profile(rfm_df, customers_df),
            ["age_group"],
        ),
        ReportTable(
            "membership", "spend_by_group", member_groups_df, ["customer_group"]
        ),
        ReportTable(
            "membership",
            "subscriber_uplift",
            audiences.subscriber_uplift(member_groups_df),
        ),
        ReportTable(
            "membership",
            "subscription_rate",
            audiences.member_subscription_rate(member_groups_df),
        ),
        ReportTable("segments", "profile", rfm.segment_profile(rfm_df), ["segment"]),
        ReportTable(
            "retention", "curve", cohorts.retention_curve(retention_df), ["month_index"]
        ),
        ReportTable(
            "retention",
            "mature_cohorts",
            cohorts.mature_cohort_ranking(retention_df),
            ["cohort_ym"],
        ),
        ReportTable(
            "categories",
            "range_efficiency",
            categories.sku_efficiency(category_df, articles_df),
            group,
        ),
        ReportTable("categories", "peak_season", peak_seasons_df, group),
        ReportTable(
            "slump",
            "against_prior_year",
            trends.period_comparison(monthly_df, baseline, downturn),
        ),
        ReportTable(
            "slump",
            "by_channel",
            trends.period_comparison(monthly_df, baseline, downturn, channel),
            channel,
        ),
        ReportTable(
            "slump", "by_month", yoy_df.where(downturn.contains("month_date")), month
        ),
    ]


def to_long_table(exhibits: Sequence[ReportTable]) -> DataFrame:
    """Unpivot the report to `(section, exhibit, figure, label, value)` rows for storage or comparison across runs."""

    def unpivot_table(exhibit: ReportTable) -> DataFrame:
        key_cols = [
            F.coalesce(F.col(key).cast("string"), F.lit(MISSING_LABEL))
            for key in exhibit.keys
        ]
        metrics = {
            name: name for name in exhibit.table.columns if name not in exhibit.keys
        }
        long_df = overview.unpivot_metrics(
            exhibit.table, metrics, F.concat_ws(" / ", *key_cols) if key_cols else None
        )
        return long_df.select(
            F.lit(exhibit.section).alias("section"),
            F.lit(exhibit.name).alias("exhibit"),
            "*",
        )

    return union_all(map(unpivot_table, exhibits))


def render_markdown(exhibits: Sequence[ReportTable]) -> str:
    """Render the report as Markdown, with the key findings followed by each report table."""
    collected = run_concurrently(
        exhibits[0].table.sparkSession, _collect_sorted_rows, exhibits
    )
    rows = {
        exhibit.name: table_rows
        for exhibit, table_rows in zip(exhibits, collected, strict=True)
    }
    sentences = filter(
        None, (finding.state(rows.get(finding.exhibit, ())) for finding in FINDINGS)
    )
    blocks = ["# Business report", "\n".join(f"- {sentence}" for sentence in sentences)]
    for section, section_exhibits in groupby(
        exhibits, key=lambda exhibit: exhibit.section
    ):
        blocks.append(f"## {_format_title(section)}")
        for exhibit in section_exhibits:
            blocks += [
                f"### {_format_title(exhibit.name)}",
                _render_markdown_table(exhibit.table.columns, rows[exhibit.name]),
            ]
    return "\n\n".join(blocks) + "\n"


def _compute_totals(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.agg(
        total("gmv").alias("gmv"),
        F.sum("items").alias("items"),
        F.try_divide(total("gmv"), F.sum("items")).alias("unit_price"),
        F.avg("repurchase_rate").alias("avg_repurchase_rate"),
    )


def _collect_sorted_rows(exhibit: ReportTable) -> list[Row]:
    df = exhibit.table
    return (
        df.orderBy(*map(F.asc_nulls_last, exhibit.keys)) if exhibit.keys else df
    ).collect()


def _render_markdown_table(columns: Sequence[str], rows: Sequence[Row]) -> str:
    lines = [
        columns,
        ["---"] * len(columns),
        *([_cell(value) for value in row] for row in rows),
    ]
    return "\n".join(f"| {' | '.join(line)} |" for line in lines)


def _cell(value: object) -> str:
    if value is None:
        return MISSING_LABEL
    if isinstance(value, float):
        return f"{value:,.2f}"
    return str(value).replace("|", "\\|").replace("\n", " ")


def _format_title(name: str) -> str:
    return name.replace("_", " ").capitalize()
