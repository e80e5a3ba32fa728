from datetime import date

import pytest

from tests.support import sorted_rows, run_sql
from tillroll.functions.dates import Period
from tillroll.plans import report
from tillroll.queries import audiences, reports, sales
from tillroll.session import run_concurrently

SECTIONS = "overview trends channels age_groups membership segments retention categories slump".split()


def test_report_matches_standalone_queries(
    spark, sample_folder, awkward_folder, empty_folder
):
    def validate_and_get_sections(folder: str) -> set[str]:
        rows = sorted_rows(reports.business_report(spark, folder))
        metrics = {row[:4]: row[4] for row in rows}
        assert len(metrics) == len(rows)
        for section, exhibit, sql in [
            ("slump", "against_prior_year", sales.PERIOD_COMPARISON_SQL),
            ("membership", "subscriber_uplift", audiences.SUBSCRIBER_UPLIFT_SQL),
        ]:
            for metric, expected in run_sql(sql, folder).to_pylist()[0].items():
                assert metrics[section, exhibit, metric, None] == pytest.approx(
                    expected
                )
        return {row[0] for row in rows}

    assert run_concurrently(
        spark, validate_and_get_sections, [sample_folder, awkward_folder, empty_folder]
    )[0] == set(SECTIONS)


def test_markdown_includes_all_sections_and_omits_unsupported_findings(shop_warehouse):
    exhibits = report.business_report(
        shop_warehouse, date(2019, 1, 1), Period(date(2020, 3, 1), 1)
    )
    lines = report.render_markdown(exhibits).splitlines()
    assert [
        line[3:].lower().replace(" ", "_") for line in lines if line.startswith("## ")
    ] == SECTIONS
    assert "| member/subscribed | 2 | 110.00 | 75.86 | 55.00 |" in lines
    assert "- Segment high_value is 14.29% of buyers and 63.75% of spend." in lines
    assert not [line for line in lines if line.startswith("- ") and "slump" in line]
