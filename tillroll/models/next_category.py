"""Predict the product groups that each customer is most likely to buy next.

A customer's preferences are their item counts per group, smoothed with population shares (a Dirichlet prior) and
adjusted by each group's seasonal lift in the same period last year. The prior weight is tuned by holding out the
last horizon of the history and predicting it from the earlier data.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.models.customer_outlook import HORIZON_DAYS
from tillroll.operators.cleaning import purchases
from tillroll.operators.relational import with_category
from tillroll.sources.workspace import materialize

# Candidate prior weights, as pseudo-counts of the customer's own purchases.
PRIOR_WEIGHTS = (1, 2, 4, 8, 16, 32, 64, 128, 256)
DEFAULT_PRIOR_WEIGHT = 16

# Pseudo-count that smooths last year's seasonal shares towards overall shares, the fallback without seasonal data.
SEASON_SMOOTHING = 100


def next_category_prediction(
    sales: DataFrame,
    articles: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    top_k: int = 3,
) -> DataFrame:
    """Predict the `top_k` product groups per customer, ranked by `place`, from sales through `cutoff`.

    Candidates are limited to the customer's purchased groups and the season's `top_k` most popular groups. This is
    lossless: any other group scores only its prior, which the popular groups match or exceed.
    """
    features = materialize(
        _build_preference_features(sales, articles, cutoff, horizon_days),
        "customer-tastes",
    )
    item_sums = (
        F.sum(name).alias(name) for name in features.columns if name.endswith("items")
    )
    totals = materialize(
        features.groupBy("product_group").agg(*item_sums), "group-totals"
    )
    prior_weight = _select_prior_weight(
        features, _compute_seasonality(totals, "earlier_items", "earlier_season_items")
    )
    seasonality = _compute_seasonality(totals, "items", "season_items")

    def candidate(items: Column) -> Column:
        """Build a candidate struct that sorts by descending score."""
        return F.struct(
            (-_score(items, prior_weight)).alias("order"), "product_group"
        ).alias("offer")

    popular = (
        seasonality.select(candidate(F.lit(0)))
        .orderBy("offer")
        .limit(top_k)
        .agg(F.collect_list("offer"))
        .scalar()
    )
    ranked_groups = F.sort_array(F.concat("own_offers", popular))["product_group"]
    return (
        features.join(seasonality, "product_group")
        .groupBy("customer_id")
        .agg(F.collect_list(candidate(F.col("items"))).alias("own_offers"))
        .withColumn("best", F.slice(F.array_distinct(ranked_groups), 1, top_k))
        .select("customer_id", F.posexplode("best").alias("place", "product_group"))
        .withColumn("place", F.col("place") + 1)
    )


def _build_preference_features(
    sales: DataFrame, articles: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Count total and prior-year seasonal items per customer and group, as of `cutoff` and one horizon earlier."""
    sale_date = F.col("t_dat")
    earlier_cutoff = cutoff - timedelta(horizon_days)

    def in_prior_year_season(as_of: date) -> Column:
        return F.datediff(sale_date, F.lit(as_of - timedelta(365))).between(
            1, horizon_days
        ) & (sale_date <= as_of)

    return (
        with_category(purchases(sales).where(sale_date <= cutoff), articles)
        .where(F.col("product_group").isNotNull())
        .groupBy("customer_id", "product_group")
        .agg(
            F.count("*").alias("items"),
            F.count_if(in_prior_year_season(cutoff)).alias("season_items"),
            F.count_if(sale_date <= earlier_cutoff).alias("earlier_items"),
            F.count_if(in_prior_year_season(earlier_cutoff)).alias(
                "earlier_season_items"
            ),
        )
    )


def _compute_seasonality(
    group_totals: DataFrame, items_col: str, season_items_col: str
) -> DataFrame:
    """Compute each group's expected `season_share` of purchases and its `lift` over the group's overall share."""
    global_window = Window.partitionBy()
    overall_share = F.col(items_col) / F.sum(items_col).over(global_window)
    season_share = (F.col(season_items_col) + overall_share * SEASON_SMOOTHING) / (
        F.sum(season_items_col).over(global_window) + SEASON_SMOOTHING
    )
    return group_totals.where(F.col(items_col) > 0).select(
        "product_group",
        season_share.alias("season_share"),
        (season_share / overall_share).alias("lift"),
    )


def _score(items: Column, prior_weight: int) -> Column:
    return items * F.col("lift") + F.col("season_share") * prior_weight


def _select_prior_weight(features: DataFrame, earlier_seasonality: DataFrame) -> int:
    """Select the prior weight that maximises the likelihood of the held-out last horizon, in a single pass."""
    customer_weight = F.sum(F.col("earlier_items") * F.col("lift")).over(
        Window.partitionBy("customer_id")
    )
    held_out_items = F.col("items") - F.col("earlier_items")

    def log_likelihood(weight: int) -> Column:
        return F.sum(
            held_out_items
            * F.log(
                _score(F.col("earlier_items"), weight) / (F.col("own_weight") + weight)
            )
        )

    log_likelihoods = (
        features.join(earlier_seasonality, "product_group")
        .withColumn("own_weight", customer_weight)
        .where((F.col("own_weight") > 0) & (held_out_items > 0))
        .agg(*map(log_likelihood, PRIOR_WEIGHTS))
        .first()
    )
    if log_likelihoods[0] is None:
        return DEFAULT_PRIOR_WEIGHT
    return max(zip(log_likelihoods, PRIOR_WEIGHTS, strict=True))[1]
