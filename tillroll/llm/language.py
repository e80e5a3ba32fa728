"""Language identification for web pages, using Bayesian fusion of text, markup and URL signals.

The posterior of a language is the product of three factors:

- the likelihood of the visible text under a byte n-gram model;
- the likelihood of the declared language, estimated from the agreement of declarations and texts across the corpus;
- a hierarchical prior from the page's host, where each level is smoothed toward its parent: host, domain, URL
  suffix, corpus.

The last two are computed from leave-one-out grouped sums of the text-only posteriors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import addresses
from tillroll.llm.rows import materialize_aggregates
from tillroll.llm.text import (
    iter_chunks,
    flatten_text_bytes,
    map_texts,
    offsets,
    concat_ranges,
    sanitized_text,
)
from tillroll.llm.training import MAX_EXAMPLES, labelled_sample
from tillroll.session import run_concurrently
from tillroll.sources.workspace import materialize

UNDETERMINED = "und"

# Byte 4-grams are hashed into 2 ** 16 buckets. Together with MAX_LANGUAGES, this caps the model size at 64 MB.
_HASH_BITS = 16
MAX_LANGUAGES = 256

# Country-code TLDs with one dominant language. These only seed the prior, which is then updated from the corpus.
SUFFIX_LANGUAGES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Matches comments, scripts, styles and boilerplate elements with their content, then any other tag, then entities.
_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)(?=[\s>]).*?(?:</\1\s*>|\z)|<[a-z/!?][^<>]*>|&#?\w{1,8};"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_GROUPING_COLUMNS = ("declared", "suffix", "domain", "host")


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_likelihoods: np.ndarray  # one row per language and one column per hash bucket


@dataclass(frozen=True)
class FusionConfig:
    """`smoothing` is each prior's pseudo-count, in pages. `trust` is the prior belief in a declaration or suffix."""

    smoothing: float = 10.0
    trust: float = 0.8


def train_languages(
    docs: DataFrame, label: str = "lang", max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Train a byte n-gram model on at most `max_examples` documents, with their language in the `label` column."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in pc.unique(batch["label"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                for chunk in iter_chunks(texts):
                    bucket_counts = np.bincount(
                        _hash_ngrams(texts[chunk])[0], minlength=1 << _HASH_BITS
                    )
                    totals[language] = totals.get(language, 0) + bucket_counts
        for language, bucket_counts in totals.items():
            row = languages.index(language)
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "row": np.full(len(nonzero), row),
                    "cell": nonzero,
                    "n": bucket_counts[nonzero],
                }
            )

    sample = materialize(
        labelled_sample(docs, docs, label, max_examples), "language-examples"
    )
    languages = tuple(
        sorted(row.label for row in sample.select("label").distinct().collect())
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} names {len(languages)} languages, and a model holds at most {MAX_LANGUAGES}"
        )
    counts_df = (
        sample.mapInArrow(count_ngrams, "row long, cell long, n long")
        .groupBy("row", "cell")
        .sum("n")
    )
    rows, buckets, values = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    counts = np.zeros((len(languages), 1 << _HASH_BITS))
    counts[rows, buckets] = values
    # Smooth every language with the same uniform component, so that languages with few examples are not favoured.
    probs = (
        0.95 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.05 / counts.shape[1]
    )
    return LanguageModel(languages, np.log(probs).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: LanguageModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return `page_id`, `language`, `confidence`, `text_language` and `declared` for each `(page_id, url, html)` row.

    Missing signals are ignored: a page without text is classified from its markup and site, and its `text_language`
    is `UNDETERMINED`. If a page has no text, declaration or host, or the model has no languages, `language` is also
    `UNDETERMINED`, with confidence 0. Ties are broken alphabetically. Duplicate rows are counted separately.
    """
    languages = model.languages or (UNDETERMINED,)
    signals = materialize(_extract_signals(pages, model), "language-evidence")
    sums = F.array(
        *(F.zeroifnull(F.sum(F.col("text")[index])) for index in range(len(languages)))
    )

    def aggregate_by(group_col: str) -> DataFrame:
        return materialize_aggregates(
            signals.where(F.isnotnull(group_col)),
            [group_col],
            sums.alias(f"{group_col}_counts"),
        )

    joined = signals.withColumn(
        "own", F.coalesce("text", F.array_repeat(F.lit(0.0), len(languages)))
    )
    for group_col, counts in zip(
        _GROUPING_COLUMNS,
        run_concurrently(pages.sparkSession, aggregate_by, _GROUPING_COLUMNS),
    ):
        joined = joined.join(counts, group_col, "left")

    corpus_counts = _leave_one_out_counts(F.lit(signals.agg(sums).first()[0]))
    prior = _apply_likelihoods(
        _site_prior(corpus_counts, languages, config),
        _markup_likelihood(corpus_counts, languages, config),
    )
    has_signal = (
        F.isnotnull("text") | F.isnotnull("declared") | F.isnotnull("host")
    ) & F.lit(bool(model.languages))
    return joined.withColumn(
        "posterior",
        F.when(has_signal, _l1_normalize(_apply_likelihoods(prior, F.col("text")))),
    ).select(
        "page_id",
        _most_likely_language("posterior", languages).alias("language"),
        F.round(F.zeroifnull(F.array_max("posterior")), 9).alias("confidence"),
        _most_likely_language("text", languages).alias("text_language"),
        "declared",
    )


def visible_text(html: Column) -> Column:
    """Strip markup, scripts, menus and footers from the page and collapse whitespace."""
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(html, _MARKUP_PATTERN, " "), r"\s{2,}|[\t-\r]", " "
        )
    )


def declared_language(html: Column) -> Column:
    """Extract the primary language tag from the root element, falling back to a Content-Language meta element."""
    tags = (
        F.get(F.regexp_extract_all(html, F.lit(pattern), 1), 0)
        for pattern in _DECLARATION_PATTERNS
    )
    return F.lower(F.coalesce(*tags))


def _extract_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each page's `_GROUPING_COLUMNS`, and its text-only posterior as `text`."""
    url, html = F.col("url"), sanitized_text("html")
    return pages.select(
        "page_id",
        declared_language(html).alias("declared"),
        addresses.suffix(url).alias("suffix"),
        addresses.domain(url).alias("domain"),
        addresses.host(url).alias("host"),
        _text_posterior(pages, model, visible_text(html)).alias("text"),
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each byte 4-gram in the lowercased, space-padded texts, and the count per text."""
    data, bounds = flatten_text_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    counts = np.maximum(np.diff(bounds) - 3, 0)
    ngrams = np.ndarray(max(len(data) - 3, 0), "<u4", data, strides=1)
    buckets = ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _HASH_BITS)
    return buckets[concat_ranges(bounds[:-1], counts)], counts


def _text_posterior(pages: DataFrame, model: LanguageModel, text: Column) -> Column:
    """Return each language's probability given only the text, or null if there is no text."""
    if not model.languages:
        return F.lit(None).cast("array<double>")
    model_bc = pages.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    def predict_proba(texts: pa.Array) -> pa.Array:
        buckets, counts = _hash_ngrams(texts)
        buckets, non_empty = buckets.astype(np.intp), counts > 0
        starts = offsets(counts)[:-1][non_empty]
        scores = np.column_stack(
            [
                np.add.reduceat(row[buckets], starts, dtype=np.float64)
                for row in model_bc.value
            ]
        )
        # Overlapping n-grams are highly correlated, so divide the log-likelihoods by the square root of their count.
        odds = np.exp(
            (scores - scores.max(axis=1, keepdims=True))
            / np.sqrt(counts[non_empty, None])
        )
        probs = odds / odds.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            offsets(non_empty * probs.shape[1]),
            probs.ravel(),
            mask=pa.array(~non_empty),
        )

    return map_texts(predict_proba, "array<double>", text)


def _site_prior(
    corpus_counts: Column, languages: tuple[str, ...], config: FusionConfig
) -> Column:
    """Estimate the host's language distribution, using each level's distribution as the next one's Dirichlet prior."""
    hint = F.coalesce(
        *(
            F.when(F.col("suffix").isin(*suffixes), lang)
            for lang, suffixes in SUFFIX_LANGUAGES.items()
        )
    )
    prior = _l1_normalize(
        _apply_likelihoods(
            F.transform(corpus_counts, lambda count: count + 1),
            _prior_from_hint(hint, languages, config),
        )
    )
    for group_col in ("suffix", "domain", "host"):
        prior = _l1_normalize(_smoothed_counts(group_col, prior, config))
    return prior


def _markup_likelihood(
    corpus_counts: Column, languages: tuple[str, ...], config: FusionConfig
) -> Column:
    """Return the likelihood of the page's declaration under each language, or null if there is no declaration."""
    declared_counts = _smoothed_counts(
        "declared", _prior_from_hint(F.col("declared"), languages, config), config
    )
    likelihoods = F.zip_with(
        declared_counts,
        corpus_counts,
        lambda count, total: count / (total + config.smoothing),
    )
    return F.when(F.isnotnull("declared"), likelihoods)


def _smoothed_counts(group_col: str, prior: Column, config: FusionConfig) -> Column:
    counts = _leave_one_out_counts(F.col(f"{group_col}_counts"))
    return F.zip_with(
        counts, prior, lambda count, prob: count + config.smoothing * prob
    )


def _leave_one_out_counts(counts: Column) -> Column:
    """Subtract the page's `own` posterior from its group's per-language counts. Return zeros if it has no group."""
    return F.zip_with(
        F.coalesce(counts, "own"),
        "own",
        lambda count, own: F.greatest(count - own, F.lit(0.0)),
    )


def _prior_from_hint(
    hint: Column, languages: tuple[str, ...], config: FusionConfig
) -> Column:
    other_prob = (1 - config.trust) / len(languages)
    return F.transform(
        F.lit(list(languages)),
        lambda lang: F.when(lang == hint, config.trust).otherwise(other_prob),
    )


def _apply_likelihoods(prior: Column, likelihoods: Column) -> Column:
    """Multiply the prior element-wise by the likelihoods, treating a null vector or element as 1."""
    return F.zip_with(
        prior,
        F.nvl(likelihoods, F.array()),
        lambda weight, factor: weight * F.nvl(factor, F.lit(1.0)),
    )


def _l1_normalize(weights: Column) -> Column:
    """Scale a vector to sum to 1. The outer transform binds it to a lambda variable so it is evaluated only once."""

    def normalize(vector: Column) -> Column:
        def divide(total: Column) -> Column:
            return F.transform(vector, lambda weight: weight / total)

        return F.aggregate(vector, F.lit(0.0), lambda acc, weight: acc + weight, divide)

    return F.transform(F.array(weights), normalize)[0]


def _most_likely_language(probs_col: str, languages: tuple[str, ...]) -> Column:
    index = F.zeroifnull(F.array_position(probs_col, F.array_max(probs_col)))
    return F.lit([UNDETERMINED, *languages])[index]
