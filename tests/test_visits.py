"""Test that visits bucketed by customer give the same results as sales, without a shuffle by customer."""

from functools import partial

import pytest

from tests.support import assert_same_rows, executed_operators
from tillroll.models.newsletter_effect import subscription_effect
from tillroll.operators import activity, cohorts, profiles, rfm, sales, segment_history
from tillroll.queries.calendar import AS_OF_DATE, FIRST_YEAR
from tillroll.sources.bucketed import save_bucketed_by_customer
from tillroll.sources.exports import Exports

SALES_TRANSFORMS = {
    "monthly metrics": sales.monthly_metrics,
    "channel factors": partial(sales.channel_change_factors, base=FIRST_YEAR),
    "value scores": rfm.rfm,
    "segment history": partial(segment_history.segment_history, last=AS_OF_DATE),
    "segment migration": partial(
        segment_history.segment_migration, start=FIRST_YEAR.start, end=AS_OF_DATE
    ),
    "retention": cohorts.retention_by_first_channel,
    "repurchase": activity.repurchase_by_purchase_day,
    "rolling buyers": activity.rolling_active_customers,
}
SALES_AND_CUSTOMER_TRANSFORMS = {
    "cohort composition": cohorts.cohort_composition,
    "profiles": partial(profiles.customer_profiles, as_of=AS_OF_DATE),
    "newsletter effect": partial(subscription_effect, as_of=AS_OF_DATE),
}


@pytest.fixture(scope="module")
def exports(spark, awkward_folder) -> Exports:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Exports(session, awkward_folder)


@pytest.fixture(scope="module")
def stored(exports, tmp_path_factory):
    tables = {
        "visits": sales.customer_visits(exports.sales),
        "customers": exports.customers,
    }
    yield [
        save_bucketed_by_customer(df, name, str(tmp_path_factory.mktemp(name)), 3)
        for name, df in tables.items()
    ]
    for name in tables:
        exports.spark.sql(f"DROP TABLE {name}")


@pytest.mark.parametrize("name", SALES_TRANSFORMS | SALES_AND_CUSTOMER_TRANSFORMS)
def test_bucketed_visits_match_sales_results_without_customer_shuffle(
    exports, stored, name
):
    transform, num_inputs = (
        (SALES_TRANSFORMS[name], 1)
        if name in SALES_TRANSFORMS
        else (SALES_AND_CUSTOMER_TRANSFORMS[name], 2)
    )
    result = transform(*stored[:num_inputs])
    assert_same_rows(
        result, transform(*[exports.sales, exports.customers][:num_inputs])
    )
    shuffles = executed_operators(result, "ShuffleExchangeExec")
    assert not [
        node
        for node in shuffles
        if "customer_id" in node.outputPartitioning().toString()
    ]
