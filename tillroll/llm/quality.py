"""A quality classifier that combines a document's text score with a site-level prior.

A logistic regression on text statistics gives each document a probability of being good. These probabilities are
summed per host and per path to fit a hierarchical beta model: a host's rate is drawn around the corpus rate, and a
path's rate around its host's. Prior strengths are estimated from the corpus by the method of moments, so sparse
sites shrink toward their parent, and the hierarchy has no effect when sites do not differ.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import addresses
from tillroll.llm.rows import join_on_row_key, materialize_aggregates, row_key
from tillroll.llm.statistics import FEATURES, feature, feature_matrix, with_counts
from tillroll.llm.training import MAX_EXAMPLES, fit_logistic, labelled_sample
from tillroll.sources.workspace import materialize

# Bounds on prior strength, as a pseudo-count of documents. At the upper bound a level has no influence.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e12

# The site prior's log-odds are clipped to this many nats, so strong text evidence can always override it.
_MAX_PRIOR_LOG_ODDS = 5.0


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on `log(1 + feature)`, with the base log-odds of the good class in its training set."""

    intercept: float
    weights: dict[str, float]
    base_log_odds: float

    def log_odds(self) -> Column:
        """Return the log-odds that a document is good. Requires the columns added by `with_counts`."""
        return sum(
            (F.log1p(feature(name)) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit on at most `max_examples` documents labelled 1 (good) or 0. Return a neutral model if there are none."""
    features, is_good = feature_matrix(
        labelled_sample(docs, labels, label, max_examples)
    )
    if len(is_good) == 0:
        return QualityModel(0.0, {}, 0.0)
    log_features = np.log1p(features)
    means = log_features.mean(axis=0)
    stds = np.maximum(log_features.std(axis=0), 0.01)
    intercept, weights = fit_logistic(
        (log_features - means) / stds, is_good, penalty=0.1
    )
    weights = weights / stds
    base_log_odds = math.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
    return QualityModel(
        intercept - float(weights @ means),
        dict(zip(FEATURES, weights.tolist())),
        base_log_odds,
    )


def site_from_url(url_col: str = "url") -> tuple[Column, Column]:
    """Extract the host and path levels of the site hierarchy from a URL column."""
    return addresses.host(F.col(url_col)), addresses.section(F.col(url_col))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    site: Sequence[Column | str],
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, the text-only `text_score`, `host_rate`, `path_rate`, the final `score` and `kept` per row.

    `site` gives the host and the path within it, such as `site_from_url()` or a source and a subset. Both rates are
    leave-one-out posterior proportions of good documents. A null host or path is treated as its own group, and
    duplicate rows are counted separately. A text without words scores 0 and does not affect its site's rates.
    """
    scored = _compute_scores(docs, model, site)
    return scored.select(
        "key.doc_id",
        *scored.drop("key").columns,
        (F.col("score") >= threshold).alias("kept")
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    site: Sequence[Column | str],
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with their columns unchanged.

    Rows with the same `doc_id` and `text` are all kept if any of them passes, even if their sites differ.
    """
    return join_on_row_key(
        docs,
        _compute_scores(docs, model, site)
        .where(F.col("score") >= threshold)
        .select("key"),
        "left_semi",
    )


def prior_strength(groups: DataFrame, parent: Column) -> float:
    """Estimate the strength of a parent's rate as the prior for its groups, as a pseudo-count of documents.

    `groups` holds each group's document count `n`, and the sum (`total`) and sum of squares (`squares`) of their
    probabilities. An ANOVA within each parent splits the variance into between-group and within-group components.
    In a beta-binomial model, the prior strength is the ratio of within-group to between-group variance.
    """
    n = F.col("n").cast("double")
    total = F.col("total")
    anova_terms = (
        groups.where(n > 0)
        .groupBy(parent.alias("parent"))
        .agg(
            (F.count("*") - 1).alias("between_freedom"),
            (F.sum(n) - F.count("*")).alias("within_freedom"),
            (F.sum(total * total / n) - F.sum(total) ** 2 / F.sum(n)).alias("between"),
            F.sum(F.col("squares") - total * total / n).alias("within"),
            (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("leverage"),
        )
        .drop("parent")
    )
    dof_between, dof_within, ss_between, ss_within, n_eff = anova_terms.agg(
        *map(F.sum, anova_terms.columns)
    ).first()
    if not dof_between or not dof_within:
        return _MAX_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / n_eff
    return (
        min(max(var_within / var_between, _MIN_STRENGTH), _MAX_STRENGTH)
        if var_between > 1e-12
        else _MAX_STRENGTH
    )


def _compute_scores(
    docs: DataFrame, model: QualityModel, site: Sequence[Column | str]
) -> DataFrame:
    host, path = (F.col(level) if isinstance(level, str) else level for level in site)
    levels = F.struct(host.alias("host")).alias("host"), F.struct(
        path.alias("path")
    ).alias("path")
    log_odds = F.when(F.col("n_words") > 0, model.log_odds())
    text_stats = with_counts(docs.select(row_key(), "text", *levels))
    evidence = materialize(
        text_stats.select("key", "host", "path", log_odds.alias("log_odds")),
        "quality-evidence",
    )

    prob = _sigmoid(F.col("log_odds"))
    aggs = (
        F.count(prob).alias("n"),
        F.zeroifnull(F.sum(prob)).alias("total"),
        F.sum(prob * prob).alias("squares"),
    )
    paths = materialize_aggregates(evidence, ["host", "path"], *aggs)
    hosts = materialize_aggregates(
        paths,
        ["host"],
        *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
    )
    corpus_rate = hosts.agg((F.sum("total") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    host_strength = prior_strength(hosts, F.lit("corpus"))
    path_strength = prior_strength(paths, F.col("host"))

    def posterior_mean(
        total: Column, n: Column, prior: Column | float, strength: float
    ) -> Column:
        return (F.greatest(total, F.lit(0.0)) + prior * strength) / (n + strength)

    n, total, host_n, host_total = map(F.col, ("n", "total", "host_n", "host_total"))
    doc_total = F.zeroifnull(prob)
    doc_n = F.isnotnull(prob).cast("int")
    # A path's prior comes from the host's other paths, so that no document is counted at both levels.
    path_prior = posterior_mean(
        host_total - total, host_n - n, corpus_rate, host_strength
    )
    path_rate = posterior_mean(total - doc_total, n - doc_n, path_prior, path_strength)
    min_prior = 1 / (1 + math.exp(_MAX_PRIOR_LOG_ODDS))
    prior = F.least(F.greatest(path_rate, F.lit(min_prior)), F.lit(1 - min_prior))
    score = _sigmoid(
        F.log(prior / (1 - prior)) + F.col("log_odds") - model.base_log_odds
    )
    sites = paths.join(
        hosts.select("host", n.alias("host_n"), total.alias("host_total")), "host"
    )
    results = {
        "text_score": doc_total,
        "host_rate": posterior_mean(
            host_total - doc_total, host_n - doc_n, corpus_rate, host_strength
        ),
        "path_rate": path_rate,
        "score": F.zeroifnull(score),
    }
    # Round off floating-point differences that depend on Spark's summation order.
    rounded = (F.round(value, 9).alias(name) for name, value in results.items())
    return evidence.join(sites, ["host", "path"]).select("key", *rounded)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
