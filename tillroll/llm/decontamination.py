"""Detect benchmark contamination in training documents using approximate string matching.

If an item is split into k + 1 segments, any match within k edits contains at least one segment unchanged. Each task
searches for all segments at once with an Aho-Corasick automaton, then verifies the text around each hit with Myers'
bit-parallel edit distance. Hierarchical verification expands from the segment to the whole item (Navarro and
Baeza-Yates, 1999), so false positives are rejected after a few characters. The documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import sanitized_text
from tillroll.sources.workspace import materialize

_LEAKS_SCHEMA = "array<struct<item_id: long, edits: int>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for approximate matching of benchmark items.

    An item matches if its edit distance to some substring is at most `error_rate` times its length, rounded down.
    Case and whitespace are normalized. The benchmark is broadcast in blocks of about `block_chars` characters, and
    each block requires one pass over the documents.
    """

    error_rate: float = 0.1
    block_chars: int = 4_000_000

    def __post_init__(self):
        if not 0 <= self.error_rate < 1:
            raise ValueError(
                f"the error rate must be at least 0 and below 1, got {self.error_rate}"
            )


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `leaks` column with the `item_id` and minimum `edits` of each matched benchmark item, sorted by `item_id`.

    `benchmark_df` has `item_id` and `text` columns. Blank items are ignored and duplicates count once. Each row of
    `docs_df` is matched independently, so null IDs and duplicate rows have no effect. Empty text never matches.
    """

    def search_block(
        result_df: DataFrame, indexed_block: tuple[int, list]
    ) -> DataFrame:
        block_idx, items = indexed_block
        # Materialize between passes so that an executor holds at most one block at a time.
        result_df = materialize(result_df, "leaks") if block_idx else result_df
        return result_df.withColumn(
            "leaks",
            F.concat(
                "leaks", _match_benchmark_items(result_df, items, config.error_rate)
            ),
        )

    initial_df = docs_df.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    return reduce(
        search_block,
        enumerate(_iter_benchmark_blocks(benchmark_df, config.block_chars)),
        initial_df,
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a benchmark item, leaving the columns unchanged."""
    leaks_df = find_leaks(
        docs_df.select("text", F.struct("*").alias("row")), benchmark_df, config
    )
    return leaks_df.where(F.size("leaks") == 0).select("row.*")


def normalize(text: str) -> str:
    return " ".join(text.casefold().split())


def character_masks(pattern: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in `pattern`."""
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    return masks


def fewest_edits(masks: dict[str, int], start: int, end: int, text: str) -> int:
    """Return the minimum edit distance between `pattern[start:end]` and any substring of `text` (Myers, 1999)."""
    min_distance = distance = end - start
    all_rows_mask = (1 << distance) - 1
    last_row_mask = 1 << distance - 1
    vertical_pos, vertical_neg = all_rows_mask, 0
    for character in text:
        match_mask = masks.get(character, 0) >> start & all_rows_mask
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        if horizontal_pos & last_row_mask:
            distance += 1
        elif horizontal_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        horizontal_pos <<= 1
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)
        ) & all_rows_mask
        vertical_neg = horizontal_pos & diagonal_zero & all_rows_mask
    return min_distance


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    pattern: str
    cuts: list[
        int
    ]  # start offset of each segment, followed by the end offset of the last
    masks: dict[str, int]


class _Matcher:
    """Approximate matcher that indexes the segments of one block of benchmark items."""

    def __init__(self, items: Sequence[tuple[int | None, str]], error_rate: float):
        self.items = []
        self.pieces = ahocorasick.Automaton()
        for item_id, text in items:
            if pattern := normalize(text):
                num_segments = math.floor(round(len(pattern) * error_rate, 6)) + 1
                boundaries = [
                    segment_idx * len(pattern) // num_segments
                    for segment_idx in range(num_segments + 1)
                ]
                for segment_idx in range(num_segments):
                    segment = pattern[
                        boundaries[segment_idx] : boundaries[segment_idx + 1]
                    ]
                    postings = self.pieces.get(segment, [])
                    postings.append((len(self.items), segment_idx))
                    self.pieces.add_word(segment, postings)
                self.items.append(
                    _BenchmarkItem(
                        item_id, pattern, boundaries, character_masks(pattern)
                    )
                )
        self.pieces.make_automaton()

    def leaks(self, text: str) -> list[tuple[int | None, int]]:
        text, hits = normalize(text), defaultdict(list)
        # Once an item has this many hits, one scan of the whole text is cheaper than verifying each hit.
        max_hits = 100 + len(text) // 20
        for last_char_idx, postings in self.pieces.iter(text) if self.items else ():
            for item_idx, segment_idx in postings:
                if len(hits[item_idx]) < max_hits:
                    hits[item_idx].append((segment_idx, last_char_idx + 1))
        matches = []
        for item_idx, item_hits in sorted(hits.items()):
            item = self.items[item_idx]
            distance = (
                _verify_hits(item, item_hits, text)
                if len(item_hits) < max_hits
                else fewest_edits(item.masks, 0, item.cuts[-1], text)
            )
            if distance < len(item.cuts) - 1:
                matches.append((item.item_id, distance))
        return matches


def _verify_hits(
    item: _BenchmarkItem, hits: Sequence[tuple[int, int]], text: str
) -> int:
    """Return the minimum edit distance of a match around any `(segment index, end offset)` hit.

    Returns the item's length if no match is within the edit threshold.
    """
    min_distance = len(item.pattern)
    boundaries = item.cuts
    visited = set()
    for segment_idx, end in hits:
        match_start = end - boundaries[segment_idx + 1]
        if match_start >= 0 and text.startswith(item.pattern, match_start):
            return 0
        for low, high in _enclosing_halves(segment_idx, len(boundaries) - 1):
            if (match_start, low, high) in visited:
                break
            visited.add((match_start, low, high))
            max_edits = high - low - 1
            candidate = text[
                max(0, match_start + boundaries[low] - max_edits) : match_start
                + boundaries[high]
                + max_edits
            ]
            if (
                distance := fewest_edits(
                    item.masks, boundaries[low], boundaries[high], candidate
                )
            ) > max_edits:
                break
        else:
            min_distance = min(min_distance, distance)
    return min_distance


def _enclosing_halves(segment_idx: int, num_segments: int) -> list[tuple[int, int]]:
    """Return the segment ranges visited when bisecting down to `segment_idx`, smallest first.

    If a range has fewer edits than segments, so does one of its halves. A valid match therefore has an unchanged
    segment that passes verification at every level.
    """
    ranges, low, high = [], 0, num_segments
    while high - low > 1:
        ranges.append((low, high))
        middle = (low + high) // 2
        low, high = (low, middle) if segment_idx < middle else (middle, high)
    return ranges[::-1]


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield sorted, deduplicated benchmark items, collecting one block at a time to the driver.

    A block may exceed `block_chars` by less than the length of one item.
    """
    length = F.length("text").cast("long") + 1
    start_offset = F.sum(length).over(Window.orderBy("item_id", "text")) - length
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    items_df = items_df.withColumn("block", F.floor(start_offset / block_chars))
    for (block_id,) in sorted(items_df.select("block").distinct().collect()):
        block_df = (
            items_df.where(F.col("block") == block_id)
            .orderBy("item_id", "text")
            .select("item_id", "text")
        )
        yield [tuple(row) for row in block_df.collect()]


def _match_benchmark_items(
    docs_df: DataFrame, items: list[tuple[int | None, str]], error_rate: float
) -> Column:
    broadcast_items = docs_df.sparkSession.sparkContext.broadcast(items)

    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(broadcast_items.value, error_rate)
        for texts in batches:
            yield pa.array(
                [matcher.leaks(text.as_py()) for text in texts], _LEAKS_ARROW_TYPE
            )

    return F.arrow_udf(match, _LEAKS_SCHEMA)(sanitized_text())
