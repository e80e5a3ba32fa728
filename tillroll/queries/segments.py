"""Customer value queries: RFM scores and segments, segment history and spend concentration."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quantiles
from tillroll.operators import rfm as scoring
from tillroll.operators import segment_history as history
from tillroll.queries.calendar import AS_OF_DATE, FIRST_YEAR
from tillroll.queries.warehouse_sql import WAREHOUSE_CTES, scored_sql
from tillroll.sources.exports import Exports


def _with_snapshots_sql(days: str) -> str:
    return f"""{WAREHOUSE_CTES}, measures AS (
  SELECT as_of, customer_id, max(t_dat) AS last_purchase, as_of - max(t_dat) AS recency_days, count(*) AS frequency,
         round(sum(price), 2) AS monetary
  FROM ({days} UNION SELECT DATE '2020-09-22') AS days (as_of) JOIN purchases ON t_dat <= as_of
  GROUP BY as_of, customer_id
), snapshots AS ({scored_sql("measures")}
)"""


def rfm_base(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, frequency and monetary value for each buyer."""
    return scoring.rfm_base(Exports(spark, folder).sales, AS_OF_DATE)


RFM_BASE_SQL = f"{WAREHOUSE_CTES} SELECT customer_id, recency_days, frequency, monetary::DOUBLE AS monetary FROM buyers"


def rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each buyer's RFM measures, scores and segment using exact quartiles."""
    return scoring.score_customers(rfm_base(spark, folder))


RFM_SQL = f"""{WAREHOUSE_CTES}
SELECT customer_id, recency_days, frequency, monetary::DOUBLE AS monetary, r_score, f_score, m_score, rfm_score, segment
FROM rfm"""


def approx_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RFM scores and segments using approximate quartiles, with a relative rank error of at most 0.1%."""
    return scoring.score_customers(
        rfm_base(spark, folder), quantiles.approximate_quartiles
    ).drop("rfm_score")


def quartile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact quartiles of recency, frequency and monetary value."""
    thresholds_df = quantiles.quartile_thresholds(
        rfm_base(spark, folder), scoring.MEASURES
    )
    return thresholds_df.withColumnRenamed("size", "customers")


QUARTILE_THRESHOLDS_SQL = WAREHOUSE_CTES + " UNION ALL ".join(f"""
SELECT '{measure}' AS measure, count({measure}) AS customers, quantile_cont({measure}::DOUBLE, 0.25) AS q1,
       quantile_cont({measure}::DOUBLE, 0.5) AS q2, quantile_cont({measure}::DOUBLE, 0.75) AS q3
FROM buyers""" for measure in ("recency_days", "frequency", "monetary"))


def quartile_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's spend and spend quartile, for targeting on spend alone."""
    return quantiles.quartile_score(
        rfm_base(spark, folder).select("customer_id", "monetary"), "monetary"
    )


QUARTILE_SCORE_SQL = f"{WAREHOUSE_CTES} SELECT customer_id, monetary::DOUBLE AS monetary, m_score AS score FROM rfm"


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each segment's share of buyers with its share of spend."""
    profile_df = scoring.segment_profile(rfm(spark, folder))
    return profile_df.select(
        "segment", "customer_share", "avg_frequency", "spend_share"
    )


SEGMENT_PROFILE_SQL = f"""{WAREHOUSE_CTES}
SELECT segment, 100 * count(*) / (SELECT count(*) FROM buyers) AS customer_share, avg(frequency) AS avg_frequency,
       100 * sum(monetary) / (SELECT nullif(sum(monetary), 0) FROM buyers) AS spend_share
FROM rfm GROUP BY segment"""


def spend_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute spend and cumulative spend share for each percentile of buyers."""
    return scoring.spend_concentration(rfm_base(spark, folder))


SPEND_CONCENTRATION_SQL = f"""{WAREHOUSE_CTES}, placed AS (
  SELECT monetary, ceil(100 * row_number() OVER (ORDER BY monetary DESC) / count(*) OVER ())::INT AS top_percent
  FROM buyers WHERE monetary IS NOT NULL
)
SELECT top_percent, count(*) AS customers, sum(monetary)::DOUBLE AS spend, min(monetary)::DOUBLE AS min_spend,
       100 * sum(sum(monetary)) OVER (ORDER BY top_percent) / nullif(sum(sum(monetary)) OVER (), 0) AS running_share
FROM placed GROUP BY top_percent"""


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time customer counts and spend per segment at each month end."""
    return history.segment_history(
        Exports(spark, folder).sales, last=AS_OF_DATE, first=FIRST_YEAR.start
    )


SEGMENT_HISTORY_SQL = f"""
{_with_snapshots_sql("SELECT last_day(unnest(range(DATE '2018-09-01', DATE '2020-09-01', INTERVAL 1 MONTH)))")}
SELECT as_of, segment, count(*) AS customers, sum(monetary)::DOUBLE AS spend FROM snapshots GROUP BY ALL"""


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer transitions between segments over the last year."""
    prior_year_date = AS_OF_DATE.replace(year=AS_OF_DATE.year - 1)
    return history.segment_migration(
        Exports(spark, folder).sales, prior_year_date, AS_OF_DATE
    )


SEGMENT_MIGRATION_SQL = f"""{_with_snapshots_sql("SELECT DATE '2019-09-22'")}, moves AS (
  SELECT if(earlier.customer_id IS NULL, 'new', earlier.segment) AS from_segment, later.segment AS to_segment,
         count(*) AS customers
  FROM (FROM snapshots WHERE as_of = '2020-09-22') later
  LEFT JOIN (FROM snapshots WHERE as_of = '2019-09-22') earlier ON earlier.customer_id = later.customer_id
  GROUP BY ALL
)
SELECT *, 100 * customers / sum(customers) OVER (PARTITION BY from_segment) AS share FROM moves"""


def win_back_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return churn-risk customers with the segment they were in before they stopped buying."""
    return history.win_back_tiers(Exports(spark, folder).sales, AS_OF_DATE)


WIN_BACK_TIERS_SQL = f"""{_with_snapshots_sql("SELECT last_day(t_dat) FROM purchases WHERE t_dat < '2020-09-01'")}
SELECT later.customer_id, later.last_purchase, later.frequency, later.monetary::DOUBLE AS monetary,
       earlier.segment AS prior_segment
FROM snapshots later JOIN snapshots earlier
  ON earlier.customer_id = later.customer_id AND earlier.as_of = least(last_day(later.last_purchase), later.as_of)
WHERE later.as_of = '2020-09-22' AND later.segment = 'churn_risk'"""
