"""Language-agnostic text statistics (counts and ratios) used as features by the quality models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import (
    Tokens,
    distinct_pairs,
    map_texts,
    ngram_hashes,
    offsets,
    concat_ranges,
    split_lines,
    split_words,
    sanitized_text,
)

REPEAT_WINDOW = 8
SHORT_WORD_LENGTH = 3

# Regex character class for each character count column.
CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_letters": r"\pL",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\pN",
}

COUNT_COLUMNS = (
    "n_words",
    "word_chars",  # code points in words
    *CHARACTER_CLASSES,
    "n_short_words",
    "n_distinct_words",
    "n_echoes",  # words equal to the previous word
    "n_repeat_words",  # words in an n-gram of REPEAT_WINDOW words that occurs more than once in the text
    "n_lines",  # lines containing at least one word
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
)

# Each feature is a ratio of two counts: (numerator, denominator).
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "lines_per_word": ("n_lines", "n_words"),
}


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`, computed over the whole text. All counts are 0 for a null text."""
    counts = map_texts(
        _compute_counts,
        f"struct<{', '.join(f'{name}: long' for name in COUNT_COLUMNS)}>",
        sanitized_text(),
    )
    return docs.withColumns({name: counts[name] for name in COUNT_COLUMNS})


def feature(name: str) -> Column:
    """Compute one of the `FEATURES` from the columns added by `with_counts`. It is 0 if there is nothing to count."""
    numerator, denominator = FEATURES[name]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def feature_matrix(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the `FEATURES` and binary labels of a bounded `labelled_sample`, in an order that depends only on the ids."""
    label = F.col("label").cast("int") > 0
    features_df = with_counts(examples).select(
        F.xxhash64("doc_id"), label, *map(feature, FEATURES)
    )
    id_hashes, labels, *features = (
        column.to_numpy() for column in features_df.toArrow().columns
    )
    order = np.argsort(id_hashes)
    return np.column_stack(features)[order], labels[order].astype(bool)


def _compute_counts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = split_lines(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    vocabulary_stats = {
        "word_chars": lengths,
        "n_short_words": lengths <= SHORT_WORD_LENGTH,
    } | _count_character_classes(words.vocabulary, lengths)
    equals_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    counts = {
        name: words.sum_by_text(values[words.codes])
        for name, values in vocabulary_stats.items()
    } | {
        "n_words": words.counts,
        "n_distinct_words": _count_distinct_tokens(words),
        "n_echoes": words.sum_by_text(equals_previous),
        "n_repeat_words": words.sum_by_text(_in_repeated_window(words)),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts - _count_distinct_tokens(lines),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_character_classes(
    vocabulary: pa.Array, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Count the characters in each class for every vocabulary word. Each distinct character is classified once."""
    joined = "".join(vocabulary.to_numpy(zero_copy_only=False))
    code_points = pa.array(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ).dictionary_encode()
    alphabet = pa.array(map(chr, code_points.dictionary.to_pylist()), pa.string())
    characters = Tokens(
        code_points.indices.to_numpy(),
        np.repeat(np.arange(len(lengths)), lengths),
        lengths,
        alphabet,
    )
    return {
        name: characters.sum_by_text(
            pc.count_substring_regex(alphabet, pattern).to_numpy()[characters.codes]
        )
        for name, pattern in CHARACTER_CLASSES.items()
    }


def _count_distinct_tokens(tokens: Tokens) -> np.ndarray:
    return np.bincount(
        distinct_pairs(tokens.owners, tokens.codes)[0], minlength=len(tokens.counts)
    )


def _in_repeated_window(words: Tokens) -> np.ndarray:
    hashes, counts = ngram_hashes(words, REPEAT_WINDOW)
    hashes += np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    ).to_numpy(zero_copy_only=False)
    starts = concat_ranges(offsets(words.counts)[:-1], counts)[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[starts + shift] = True
    return is_covered
