"""Training utilities: bounded sampling of labelled documents and a small logistic regression solver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import sanitized_text

# Default maximum number of labelled documents used to train a model.
MAX_EXAMPLES = 30_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_examples` documents, sampled by a hash of their ID.

    Null labels and null IDs are ignored. Rows are deduplicated by ID, keeping the maximum label and the maximum text.
    """
    valid_labels = labels.where(F.isnotnull("doc_id") & F.isnotnull(label_col))
    # Prefilter by hash so that only about twice the required labels reach the top-k, regardless of input size.
    fraction = min(1.0, (2 * max_examples + 100) / max(valid_labels.count(), 1))
    id_hash = F.xxhash64("doc_id")
    candidates = valid_labels.where(
        id_hash <= min(int(fraction * 2**64), 2**64 - 1) - 2**63
    )
    sampled_labels = (
        candidates.groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
        .orderBy(id_hash)
        .limit(max_examples)
    )
    sample = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression by Newton's method. Return the intercept and weights, all 0 for empty input."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    # The intercept is only weakly regularized, which is enough to keep it finite when all labels are the same.
    l2_penalties = np.array([0.01, *[penalty] * (design_matrix.shape[1] - 1)])

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + l2_penalties @ weights**2 / 2

    weights = np.zeros(design_matrix.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (probs - labels) + l2_penalties * weights
        step = np.linalg.solve(
            (design_matrix.T * (probs * (1 - probs))) @ design_matrix
            + np.diag(l2_penalties),
            gradient,
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-9:
            return float(weights[0]), weights[1:]
        weights -= step
