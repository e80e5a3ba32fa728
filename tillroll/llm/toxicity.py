"""Detect toxic passages as maximal-scoring segments of a text.

Each word is scored by its log-odds in toxic versus clean text. The counts are smoothed with two levels of Dirichlet
priors: a word is shrunk toward words with the same prefix, and those toward the corpus. Ordinary words score slightly
below zero, so a segment's score grows only where toxic words cluster, regardless of document length. One linear
scan finds all maximal segments (Ruzzo and Tompa, 1999).

The top segment score of a clean text follows an extreme-value distribution: about `rate * words * exp(-decay * score)`
segments reach a given score by chance (Karlin and Altschul, 1990). Both parameters are estimated on held-out clean
examples. A document's evidence is the sum of how far its segments exceed chance, and is calibrated to a probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import unique_column_name
from tillroll.llm.similarity import drop_lsh_duplicates
from tillroll.llm.text import (
    Tokens,
    iter_chunks,
    distinct_pairs,
    map_texts,
    offsets,
    split_words,
    sanitized_text,
)
from tillroll.llm.training import MAX_EXAMPLES, fit_logistic, labelled_sample
from tillroll.sources.workspace import materialize

# Lengths of the prefixes used as a word's stems, longest first.
STEM_LENGTHS = (7, 6, 5, 4, 3)

# The weight of each Dirichlet prior, in documents.
_PRIOR_WEIGHT = 2.0

# Minimum toxic-to-clean frequency ratio and minimum G statistic for a term to be included in the lexicon.
_MIN_RATIO, _MIN_G = 4.0, 16.0

_NUM_FOLDS = 4
_CLASS_LABELS = ("clean", "toxic")
_FOLD_COUNT_COLUMNS = [
    f"{class_label}_{fold}"
    for class_label in _CLASS_LABELS
    for fold in range(_NUM_FOLDS)
]

# Scores are summed as integer thousandths, so rounding error from preceding texts cannot affect a segment's score.
_SCORE_SCALE = 1000

_SCAN_SCHEMA = "struct<n_words: long, segments: array<struct<start: long, end: long, score: double>>>"
_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)


class Lexicon(NamedTuple):
    """Log-odds scores of words and stems. Stems are marked with a trailing space.

    An out-of-vocabulary word falls back to the score of its longest known stem, or else to `background`.
    """

    terms: pa.Array
    scores: np.ndarray
    background: float


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity lexicon and its calibration parameters.

    `decay` and `rate` parameterize the extreme-value distribution. `intercept` and `slope` map evidence to a
    probability. `floor` is the lower bound of that probability: the share of zero-evidence examples that are toxic.
    """

    lexicon: Lexicon
    decay: float
    rate: float
    intercept: float
    slope: float
    floor: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Train a model of at most `max_terms` terms on at most `max_examples` documents labelled 1 (toxic) or 0.

    Near-duplicates are removed first; otherwise every rare word of a heavily duplicated toxic text would look toxic.
    With no training examples, the model scores every document 0.5.
    """
    sample = materialize(
        labelled_sample(docs, labels, label_col, max_examples), "toxicity-sample"
    )
    examples = drop_lsh_duplicates(sample).select(
        "text",
        F.xxhash64("doc_id").alias("draw"),
        (F.col("label").cast("int") > 0).alias("toxic"),
        F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).alias("fold"),
    )
    examples = materialize(examples, "toxicity-examples")
    *fold_lexicons, lexicon = _train_lexicons(examples, max_terms)
    return _calibrate_model(
        lexicon,
        _scan_out_of_fold(examples, fold_lexicons)
        .toArrow()
        .sort_by("draw")
        .combine_chunks(),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and an array of toxic `passages` to each document.

    Each passage has zero-based word offsets `start` and `end` (exclusive), a `score`, and a `p_value`: the probability
    that a clean text of the same length contains a segment scoring at least as high. All passages with a p-value up
    to `significance` are returned. Rows are scored independently, and a null or empty text scores the same as a text
    with no toxic words.
    """
    scan_col = unique_column_name(docs, "scan")

    def log_e_value(segment: Column) -> Column:
        return (
            F.log(model.rate * F.col(scan_col)["n_words"])
            - model.decay * segment["score"]
        )

    def add_evidence(acc: Column, segment: Column) -> Column:
        return acc + F.greatest(-log_e_value(segment), F.lit(0.0))

    def with_p_value(segment: Column) -> Column:
        return segment.withField("p_value", -F.expm1(-F.exp(log_e_value(segment))))

    segments = F.col(scan_col)["segments"]
    evidence = F.aggregate(segments, F.lit(0.0), add_evidence)
    output_columns = {
        "toxicity": 1
        - (1 - model.floor)
        / (1 + F.exp(model.intercept + model.slope * F.log1p(evidence))),
        "passages": F.filter(
            F.transform(segments, with_p_value),
            lambda passage: passage["p_value"] <= significance,
        ),
    }
    return (
        docs.withColumn(scan_col, _scan(docs, model.lexicon))
        .withColumns(output_columns)
        .drop(scan_col)
    )


def maximal_segments(
    positions: Sequence[int], start_sums: Sequence[int], end_sums: Sequence[int]
) -> list[tuple[int, int, int]]:
    """Return all maximal-scoring segments of a sequence as `(start, end, score)`, in linear time.

    The arguments describe the positive entries only: their positions, and the cumulative sum before and after each.
    """
    # Each entry links to the nearest earlier one with a lower start sum, so the search never passes an entry twice.
    stack: list[tuple[int, int, int, int, int]] = []
    for position, start_sum, end_sum in zip(positions, start_sums, end_sums):
        start, prev_index = position, len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= start_sum:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= end_sum:
                break
            merge_index = prev_index
            start, _, start_sum, _, prev_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, position + 1, start_sum, end_sum, prev_index))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]


def _tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words with punctuation removed."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN\pM]+", ""
    ).dictionary_encode()
    return words._replace(
        codes=normalized.indices.to_numpy()[words.codes],
        vocabulary=normalized.dictionary,
    )


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """Return each `term` with its `stems` and its document frequency per class and fold (`_FOLD_COUNT_COLUMNS`)."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                words = _tokenize(batch["text"][chunk])
                codes, text_indices = distinct_pairs(words.codes, words.owners)
                bin_indices = (
                    codes * len(_FOLD_COUNT_COLUMNS)
                    + batch["cell"][chunk].to_numpy()[text_indices]
                )
                counts = np.bincount(
                    bin_indices,
                    minlength=len(words.vocabulary) * len(_FOLD_COUNT_COLUMNS),
                ).reshape(-1, len(_FOLD_COUNT_COLUMNS))
                yield pa.record_batch(
                    [words.vocabulary, *counts.T], ["term", *_FOLD_COUNT_COLUMNS]
                )

    stems = (
        F.concat(F.left("term", F.lit(length)), F.lit(" ")) for length in STEM_LENGTHS
    )
    return (
        examples.select(
            "text",
            (F.col("toxic").cast("int") * _NUM_FOLDS + F.col("fold")).alias("cell"),
        )
        .mapInArrow(
            count_terms,
            ", ".join(
                ["term string", *(f"{column} long" for column in _FOLD_COUNT_COLUMNS)]
            ),
        )
        .where("term != ''")
        .groupBy("term")
        .agg(*(F.sum(column).alias(column) for column in _FOLD_COUNT_COLUMNS))
        .withColumn("stems", F.array_distinct(F.array(*stems)))
    )


def _counts_per_lexicon(counts: DataFrame) -> DataFrame:
    """Return each term's `clean` and `toxic` document counts per `lexicon`, where lexicon i excludes fold i."""

    def sum_excluding_fold(held_out_fold: int) -> Column:
        folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out_fold]
        sums = (
            sum(F.col(f"{class_label}_{fold}") for fold in folds).alias(class_label)
            for class_label in _CLASS_LABELS
        )
        return F.struct(F.lit(held_out_fold).alias("lexicon"), *sums)

    return counts.select(
        "term", F.inline(F.array(*map(sum_excluding_fold, range(_NUM_FOLDS + 1))))
    ).where("clean + toxic > 0")


def _train_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Train one lexicon per held-out fold, followed by a final lexicon on all examples."""
    word_counts = materialize(_document_frequencies(examples), "toxicity-counts")
    totals = {
        row[0]: row[1:]
        for row in _counts_per_lexicon(word_counts)
        .groupBy("lexicon")
        .sum(*_CLASS_LABELS)
        .collect()
    }
    totals = (
        np.array(
            [totals.get(lexicon_id, (0, 0)) for lexicon_id in range(_NUM_FOLDS + 1)]
        )
        + 1
    )
    base_rate = F.lit((totals[:, 1] / totals.sum(axis=1)).tolist())[F.col("lexicon")]

    word_stems = word_counts.withColumn("stem", F.explode("stems"))
    stem_counts = word_stems.groupBy(F.col("stem").alias("term")).agg(
        *(F.sum(column).alias(column) for column in _FOLD_COUNT_COLUMNS)
    )
    stems = materialize(
        _counts_per_lexicon(stem_counts).where(_is_significant(base_rate)),
        "toxicity-stems",
    )
    stems = stems.select(
        "lexicon",
        "term",
        _toxic_share(base_rate).alias("share"),
        F.col("toxic").alias("support"),
    )
    priors = (
        word_stems.join(stems.withColumnRenamed("term", "stem"), "stem")
        .groupBy("lexicon", "term")
        .agg(F.max_by("share", F.length("stem")).alias("prior"))
    )
    selected_terms = (
        _counts_per_lexicon(word_counts)
        .join(materialize(priors, "toxicity-priors"), ["lexicon", "term"], "left")
        .where(F.isnotnull("prior") | _is_significant(base_rate))
        .withColumns(
            {
                "share": _toxic_share(F.coalesce("prior", base_rate)),
                "support": F.col("toxic"),
            }
        )
        .unionByName(stems, allowMissingColumns=True)
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("lexicon").orderBy(F.desc("support"), "term")
            ),
        )
        .where(F.col("rank") <= max_terms)
        .withColumn(
            "score",
            F.log(F.col("share") / (1 - F.col("share")) * (1 - base_rate) / base_rate),
        )
        .toArrow()
    )
    lexicons = []
    for lexicon_id, class_totals in enumerate(totals):
        entries = selected_terms.filter(pc.equal(selected_terms["lexicon"], lexicon_id))
        clean_oov_rate, toxic_oov_rate = (
            1
            - np.array(
                [
                    pc.sum(entries[class_label], min_count=0).as_py()
                    for class_label in _CLASS_LABELS
                ]
            )
            / class_totals
        )
        background = min(math.log(toxic_oov_rate / clean_oov_rate), -1 / _SCORE_SCALE)
        lexicons.append(
            Lexicon(
                entries["term"].combine_chunks(),
                entries["score"].to_numpy(),
                background,
            )
        )
    return lexicons


def _toxic_share(prior: Column) -> Column:
    """Return the posterior share of a term's occurrences that are in toxic documents."""
    return (F.col("toxic") + _PRIOR_WEIGHT * prior) / (
        F.col("toxic") + F.col("clean") + _PRIOR_WEIGHT
    )


def _is_significant(base: Column) -> Column:
    toxic, clean = F.col("toxic"), F.col("clean")
    classes = (toxic, base), (clean, 1 - base)
    g_terms = (
        F.zeroifnull(
            observed * F.log(F.try_divide(observed, toxic + clean) / expected_share)
        )
        for observed, expected_share in classes
    )
    return (2 * sum(g_terms) >= _MIN_G) & (
        toxic * (1 - base) >= _MIN_RATIO * clean * base
    )


def _calibrate_model(lexicon: Lexicon, scan_results: pa.Table) -> ToxicityModel:
    """Fit the extreme-value distribution on the clean examples, then calibrate the probability on all examples."""
    is_toxic = scan_results["toxic"].to_numpy().astype(bool)
    word_counts = scan_results["n_words"].to_numpy()
    text_indices = pc.list_parent_indices(scan_results["scores"]).to_numpy()
    scores = pc.list_flatten(scan_results["scores"]).to_numpy()
    # Log-odds have a theoretical decay of 1. Add one matching pseudo-observation in case clean texts have no segments.
    clean_scores = np.append(scores[~is_toxic[text_indices]], 1.0)
    decay = 1 / clean_scores.mean()
    rate = len(clean_scores) / (word_counts[~is_toxic].sum() + 1)
    segment_evidence = np.maximum(
        decay * scores - np.log(rate * word_counts[text_indices]), 0
    )
    evidence = np.log1p(np.bincount(text_indices, segment_evidence, len(word_counts)))
    is_undetected = is_toxic & (evidence == 0)
    intercept, (slope,) = fit_logistic(
        evidence[~is_undetected], is_toxic[~is_undetected], penalty=0.02
    )
    floor = is_undetected.sum() / ((evidence == 0).sum() + 1)
    return ToxicityModel(lexicon, *map(float, (decay, rate, intercept, slope, floor)))


def _scan_out_of_fold(examples: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Return each example's word count and segment scores, using the lexicon trained without its fold."""
    fold_scans = (
        examples.where(F.col("fold") == fold).select(
            "draw", "toxic", _scan(examples, lexicon).alias("scan")
        )
        for fold, lexicon in enumerate(lexicons)
    )
    scores = F.col("scan.segments.score").alias("scores")
    return reduce(DataFrame.union, fold_scans).select(
        "draw", "toxic", "scan.n_words", scores
    )


def _scan(docs: DataFrame, lexicon: Lexicon) -> Column:
    scaled_scores = np.round(
        np.append(lexicon.scores, lexicon.background) * _SCORE_SCALE
    ).astype(np.int64)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        (lexicon.terms, scaled_scores)
    )

    def scan(texts: pa.Array) -> pa.Array:
        terms, scaled_scores = broadcast_lexicon.value
        words = _tokenize(texts)
        vocabulary = words.vocabulary.cast(pa.string())
        stems = (
            pc.utf8_replace_slice(vocabulary, length, 2**31, " ")
            for length in STEM_LENGTHS
        )
        term_indices = pc.coalesce(
            *(pc.index_in(form, terms) for form in (vocabulary, *stems))
        ).fill_null(-1)
        scores = scaled_scores[term_indices.to_numpy()][words.codes]
        positive_indices = np.flatnonzero(scores > 0)
        end_sums = np.cumsum(scores)[positive_indices]
        text_offsets = offsets(words.counts)
        positions = positive_indices - text_offsets[words.owners[positive_indices]]
        columns = (
            positions.tolist(),
            (end_sums - scores[positive_indices]).tolist(),
            end_sums.tolist(),
        )
        bounds = np.searchsorted(positive_indices, text_offsets).tolist()
        scaled_segments = (
            maximal_segments(*(column[low:high] for column in columns))
            for low, high in zip(bounds, bounds[1:])
        )
        segments = [
            [(start, end, score / _SCORE_SCALE) for start, end, score in text_segments]
            for text_segments in scaled_segments
        ]
        return pa.StructArray.from_arrays(
            [words.counts, pa.array(segments, _SEGMENTS_ARROW_TYPE)],
            ["n_words", "segments"],
        )

    return map_texts(scan, _SCAN_SCHEMA, sanitized_text())
