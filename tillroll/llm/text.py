"""Word tokenization and n-gram utilities, as Spark expressions and as array operations for use inside tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate amount of text a task processes at a time. Keeps arrays small regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Tokens(NamedTuple):
    """The flattened, dictionary-encoded words or lines of a batch of texts."""

    codes: np.ndarray  # index of each token in `vocabulary`
    owners: np.ndarray  # index of the text each token belongs to
    counts: np.ndarray  # number of tokens in each text
    vocabulary: pa.Array

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(prefix_sums[offsets(self.counts)])


def sanitized_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def word_count() -> Column:
    return F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")


def map_texts(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `function` to chunks of a text column in an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in iter_chunks(texts)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(text)


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about `CHUNK_BYTES` each, without splitting any text."""
    starts = offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(starts // CHUNK_BYTES, prepend=-1)).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the `offsets` of the texts within it."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array) -> Tokens:
    return _build_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts into lines, dropping blank ones."""
    return _build_tokens(pc.split_pattern(texts, "\n"))


def ngram_hashes(
    words: Tokens, size: int, word_hashes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every n-gram of `size` words, and the n-gram count per text.

    A text with fewer than `size` words produces a single n-gram of all its words. Hashes are comparable across calls
    only if `word_hashes` provides a stable hash for each vocabulary entry.
    """
    if word_hashes is None:
        word_hashes = mix64(np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64))
    padded_lengths = np.maximum(words.counts, size)
    starts = offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum() + size, np.uint64)
    padded[concat_ranges(starts, words.counts)] = word_hashes[words.codes]
    hashes = padded[:-size].copy()
    for shift in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift - size]
    ngram_counts = padded_lengths - size + 1
    return mix64(hashes[concat_ranges(starts, ngram_counts)]), ngram_counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs of non-negative 32-bit integers and return them in ascending order."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to their start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def _build_tokens(token_lists: pa.ListArray) -> Tokens:
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[codes]
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_nonblank]
    return Tokens(
        codes[is_nonblank],
        text_indices,
        np.bincount(text_indices, minlength=len(token_lists)),
        encoded.dictionary,
    )
