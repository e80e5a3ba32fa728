"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

Removes every long byte string that occurs more than once in a corpus. A single corpus-wide merge would end in one
task, so the suffixes are first partitioned into independent buckets:

1. A window is a substring of the minimum length. Its anchor is its minimizer: the smallest hash among its fixed-size
   substrings. Consecutive windows with the same anchor form a piece. Equal windows have equal anchors, so a
   non-periodic piece with a unique anchor contains no repeat and is filtered out. This step shuffles only hashes.
2. The remaining pieces are deduplicated, keeping a copy count, and bucketed by anchor. Each bucket is split into
   shards, and a BWT is built for each shard.
3. One task merges the BWTs of a bucket. A run of rows whose longest common prefixes reach the minimum length is a
   repeated interval, and its windows are mapped back to the documents.

Pieces with a hot anchor, one too frequent for a single bucket, are reprocessed with longer anchors, up to the whole
window. This keeps buckets small however often a passage occurs, without missing any repeat.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm import bwt
from tillroll.llm.rows import (
    join_on_row_key,
    materialize_aggregates,
    materialize_and_release,
    row_key,
)
from tillroll.llm.text import (
    GOLDEN_GAMMA,
    iter_chunks,
    flatten_text_bytes,
    concat_ranges,
)
from tillroll.sources.workspace import materialize

# Anchors are computed for this many windows at a time, which keeps the arrays in the CPU cache.
_WINDOWS_PER_STEP = 1 << 14


@dataclass(frozen=True)
class RepeatConfig:
    """Repeat removal settings. `min_bytes` is the minimum repeat length. Shard and bucket sizes only affect task memory."""

    min_bytes: int = 400
    shard_bytes: int = 1 << 16
    shards_per_bucket: int = 4

    def __post_init__(self):
        if min(self.min_bytes, self.shard_bytes, self.shards_per_bucket) < 1:
            raise ValueError(f"{self} must be positive throughout")

    @property
    def bucket_bytes(self) -> int:
        return self.shard_bytes * self.shards_per_bucket

    @property
    def anchor_sizes(self) -> list[int]:
        """Anchor sizes to try, in ascending order.

        Short anchors give fewer, longer pieces. Long anchors distinguish the contexts of a frequent passage.
        """
        return sorted(
            {
                self.min_bytes // 6 + 1,
                self.min_bytes - self.min_bytes // 10,
                self.min_bytes,
            }
        )


def remove_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return the documents with the removed `spans` and the remaining content as `kept_bytes` and `kept_text`.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones, and no substring crosses a
    document boundary. `spans` lists the maximal removed ranges by byte offset, with `end` exclusive. Where a span
    splits a character, `kept_text` has U+FFFD. Nothing is removed from null, empty or short texts, and duplicate rows
    count as copies of each other.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(row_key(), data.alias("data"), F.lit(1).alias("copies"))
    runs = _find_repeated_windows(texts, config, config.anchor_sizes)
    kept_bytes = F.arrow_udf(_remove_spans, "binary")(
        F.when(F.isnotnull("spans"), data), "spans"
    )
    return (
        join_on_row_key(docs, _runs_to_spans(runs, config.min_bytes), "left")
        .withColumns(
            {
                "kept_bytes": F.coalesce(kept_bytes, data),
                "spans": F.coalesce("spans", F.array()),
            }
        )
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
    )


def _find_repeated_windows(
    texts: DataFrame, config: RepeatConfig, anchor_sizes: Sequence[int]
) -> DataFrame:
    """Return `(key, first, count)` runs of repeated windows. `texts` has the columns `key`, `data` and `copies`."""
    anchor_size, *remaining_sizes = anchor_sizes
    occurrences = materialize(
        _index_pieces(texts, config.min_bytes, anchor_size), "places"
    )
    shared_anchors = materialize_aggregates(
        occurrences, ["anchor"], F.sum("uses").alias("uses"), having=F.col("uses") > 1
    )
    occurrences = materialize(
        occurrences.drop("uses").join(shared_anchors, "anchor", "left_semi"),
        "shared-places",
    )
    pieces = materialize_and_release(
        _deduplicate_pieces(texts, occurrences, config.min_bytes), "pieces"
    )

    anchor_loads = materialize_aggregates(
        pieces,
        ["anchor"],
        F.sum(F.col("windows") + (config.min_bytes - 1)).alias("load"),
    )
    is_hot = (F.col("load") > config.bucket_bytes) & F.lit(bool(remaining_sizes))
    non_hot_bytes, has_hot_anchors = anchor_loads.agg(
        F.sum(F.when(~is_hot, F.col("load"))), F.bool_or(is_hot)
    ).first()
    hot_anchors = materialize(anchor_loads.where(is_hot), "crowded-anchors")
    num_buckets = (non_hot_bytes or 0) // config.bucket_bytes + 1
    runs = _merge_buckets(
        pieces.join(hot_anchors, "anchor", "left_anti"), num_buckets, config
    )
    if has_hot_anchors:
        hot_pieces = pieces.join(hot_anchors, "anchor", "left_semi").select(
            F.col("digest").alias("key"), "data", "copies"
        )
        hot_runs = _find_repeated_windows(
            materialize(hot_pieces, "crowded-pieces"), config, remaining_sizes
        )
        runs = runs.unionByName(
            _merge_adjacent_runs(hot_runs, gap=0).withColumnRenamed("key", "digest")
        )
    occurrence_runs = occurrences.join(
        materialize_and_release(runs, "repeated-windows"), "digest"
    )
    return occurrence_runs.select(
        "key", (F.col("start") + F.col("first")).alias("first"), "count"
    )


def _index_pieces(texts: DataFrame, window_size: int, anchor_size: int) -> DataFrame:
    """Return one row per piece of every text, with its position and hashes but without its bytes."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["data"]):
                data, bounds = flatten_text_bytes(batch["data"][chunk])
                text_indices, starts, window_counts, anchors = _find_piece_boundaries(
                    data, bounds, window_size, anchor_size
                )
                digests, is_periodic = [], []
                for piece in _slices(data, starts, window_counts + (window_size - 1)):
                    digests.append(xxhash.xxh3_128_digest(piece))
                    is_periodic.append(_may_have_internal_repeats(piece, window_size))
                copies = batch["copies"][chunk].to_numpy()[text_indices]
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk].take(text_indices),
                        "copies": copies,
                        "uses": copies + is_periodic,
                        "start": (starts - bounds[text_indices]).astype(np.int32),
                        "windows": window_counts.astype(np.int32),
                        "anchor": anchors,
                        "digest": pa.array(digests, pa.binary()),
                    }
                )

    piece_schema = StructType.fromDDL(
        "copies int, uses int, start int, windows int, anchor long, digest binary"
    )
    eligible_texts = texts.where(F.length("data") >= window_size)
    return eligible_texts.mapInArrow(
        index_batches, StructType([texts.schema["key"], *piece_schema])
    )


def _slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    view = memoryview(data)
    return (
        view[start:end].tobytes()
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )


def _may_have_internal_repeats(piece: bytes, window_size: int) -> bool:
    """Check whether two windows of the piece could be equal.

    All windows of a piece contain its middle bytes. If two windows are equal, those bytes recur at a later offset.
    """
    last_start = len(piece) - window_size
    return piece.find(piece[last_start:window_size], last_start + 1) >= 0


def _find_piece_boundaries(
    data: np.ndarray, bounds: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start offset, window count and anchor of each piece of the concatenated texts in `data`."""
    change_offsets = []
    change_anchors = []
    previous_anchor = None
    for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_STEP):
        anchors = _compute_minimizers(
            data[offset : offset + _WINDOWS_PER_STEP + window_size - 1],
            window_size,
            anchor_size,
        )
        changed = np.flatnonzero(
            np.concatenate(
                [[anchors[0] != previous_anchor], anchors[1:] != anchors[:-1]]
            )
        )
        change_offsets.append(changed + offset)
        change_anchors.append(anchors[changed])
        previous_anchor = anchors[-1]
    change_offsets = np.concatenate(change_offsets)
    change_anchors = np.concatenate(change_anchors)
    starts = np.union1d(change_offsets, bounds[:-1])
    text_indices = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), bounds[text_indices + 1] - window_size + 1
    )
    # The anchor never changes in periodic text, so cap each piece at `window_size` windows.
    piece_counts = np.maximum(-((starts - ends) // window_size), 0)
    run_indices = np.repeat(np.arange(len(starts)), piece_counts)
    starts = starts[run_indices] + window_size * concat_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    anchors = change_anchors[np.searchsorted(change_offsets, starts, side="right") - 1]
    return (
        text_indices[run_indices],
        starts,
        np.minimum(ends[run_indices] - starts, window_size),
        anchors,
    )


def _compute_minimizers(
    data: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return the anchor of every window. The hashes and their sliding minimum both double in width at each step."""
    width = min(8, anchor_size)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = (
        np.ndarray(len(data) - width + 1, "<u8", padded, strides=1)
        << np.uint64(64 - 8 * width)
    ) * GOLDEN_GAMMA
    while width < anchor_size:
        shift = min(width, anchor_size - width)
        hashes = (
            (hashes[:-shift] >> np.uint64(29) ^ hashes[:-shift]) + hashes[shift:]
        ) * GOLDEN_GAMMA
        width += shift
    minima = hashes.view(np.int64)
    width = 1
    hashes_per_window = window_size - anchor_size + 1
    while width < hashes_per_window:
        shift = min(width, hashes_per_window - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width += shift
    return minima


def _deduplicate_pieces(
    texts: DataFrame, occurrences: DataFrame, window_size: int
) -> DataFrame:
    """Return one row per distinct piece, with its bytes and its copy count capped at 2."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flatten_text_bytes(batch["data"])
            metadata = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts = (
                bounds[pc.list_parent_indices(batch["wanted"]).to_numpy()]
                + metadata["start"].to_numpy()
            )
            lengths = metadata["windows"].to_numpy() + (window_size - 1)
            for offset in range(0, len(metadata), _WINDOWS_PER_STEP):
                chunk = slice(offset, offset + _WINDOWS_PER_STEP)
                pieces = list(_slices(data, starts[chunk], lengths[chunk]))
                yield metadata[chunk].drop_columns("start").append_column(
                    "data", pa.array(pieces, pa.binary())
                )

    copies = F.least(F.sum("copies"), F.lit(2)).cast("int")
    piece = F.struct("at.start", "anchor", "digest", "windows", "copies")
    pieces_by_text = (
        occurrences.groupBy("anchor", "digest", "windows")
        .agg(copies.alias("copies"), F.min(F.struct("key", "start")).alias("at"))
        .groupBy(F.col("at.key").alias("key"))
        .agg(F.sort_array(F.collect_list(piece)).alias("wanted"))
    )
    source_texts = (
        texts.select("key", "data")
        .join(pieces_by_text.hint("shuffle_hash"), "key")
        .dropDuplicates(["key"])
    )
    return source_texts.drop("key").mapInArrow(
        extract_pieces,
        "anchor long, digest binary, windows int, copies int, data binary",
    )


def _merge_buckets(
    pieces: DataFrame, num_buckets: int, config: RepeatConfig
) -> DataFrame:
    """Build and merge the BWTs of each bucket, returning `(digest, first, count)` runs of repeated windows."""

    def merge_shards(shards: pa.Table) -> pa.Table:
        return _find_repeated_intervals(shards, config.min_bytes)

    return (
        pieces.withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(num_buckets)))
        .withColumn("shard", F.pmod(F.hash("digest"), F.lit(config.shards_per_bucket)))
        .drop("anchor")
        .groupBy("bucket", "shard")
        .applyInArrow(
            _build_shard_bwt,
            "bucket long, transform binary, pieces array<struct<digest: binary, windows: int, copies: int, row: int>>",
        )
        .groupBy("bucket")
        .applyInArrow(merge_shards, "digest binary, first int, count int")
    )


def _build_shard_bwt(pieces: pa.Table) -> pa.Table:
    data, bounds = flatten_text_bytes(pieces["data"].combine_chunks())
    bwt_bytes, start_rows = bwt.transform(data, bounds[:-1])
    metadata = pieces.select(["digest", "windows", "copies"]).append_column(
        "row", pa.array(start_rows)
    )
    return pa.table(
        {
            "bucket": pieces["bucket"][:1],
            "transform": [bwt_bytes.tobytes()],
            "pieces": pa.ListArray.from_arrays(
                [0, len(pieces)], metadata.to_struct_array().combine_chunks()
            ),
        }
    )


def _find_repeated_intervals(shards: pa.Table, window_size: int) -> pa.Table:
    """Merge a bucket's BWTs and return the runs of windows that lie in an interval with two or more occurrences."""
    bwt_bytes, bounds = flatten_text_bytes(shards["transform"].combine_chunks())
    merged = bwt.merge(np.split(bwt_bytes, bounds[1:-1]), window_size)
    interval_by_row = np.empty(len(bwt_bytes), np.int32)
    interval_by_row[merged.order] = np.cumsum(
        merged.common < window_size, dtype=np.int32
    )

    metadata = shards["pieces"].combine_chunks()
    digests, window_counts, copies, start_rows = metadata.flatten().flatten()
    window_counts = window_counts.to_numpy()
    copies = copies.to_numpy()
    rows = [start_rows.to_numpy() + bounds[pc.list_parent_indices(metadata).to_numpy()]]
    for _ in range(1, window_counts.max()):
        rows.append(merged.successors[rows[-1]])
    is_window = np.arange(len(rows)) < window_counts[:, None]
    intervals = interval_by_row[np.array(rows).T[is_window]]
    is_repeated = np.zeros_like(is_window)
    is_repeated[is_window] = (
        np.bincount(intervals, np.repeat(copies, window_counts))[intervals] > 1
    )

    piece_indices, edges = np.nonzero(
        np.diff(is_repeated, axis=1, prepend=False, append=False)
    )
    edges = edges.astype(np.int32)
    return pa.table(
        {
            "digest": digests.take(piece_indices[::2]),
            "first": edges[::2],
            "count": edges[1::2] - edges[::2],
        }
    )


def _merge_adjacent_runs(runs: DataFrame, gap: int) -> DataFrame:
    """Merge runs with the same `key` that are separated by at most `gap` windows."""
    start = F.col("first")
    end = F.col("first") + F.col("count")
    window_spec = Window.partitionBy("key").orderBy("first")
    return (
        runs.withColumn("apart", start > F.lag(end).over(window_spec) + gap)
        .withColumn("run", F.count_if("apart").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min(start).alias("first"), (F.max(end) - F.min(start)).alias("count"))
        .drop("run")
    )


def _runs_to_spans(runs: DataFrame, window_size: int) -> DataFrame:
    """Convert runs of windows to sorted byte `spans` per `key`, merging overlapping or adjacent spans."""
    span = F.struct(
        F.col("first").alias("start"),
        (F.col("first") + F.col("count") + (window_size - 1)).alias("end"),
    )
    return (
        _merge_adjacent_runs(runs, gap=window_size - 1)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(data: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(data)]
        return b"".join(data[start:end] for start, end in zip(starts, ends))

    kept_bytes = [
        text_spans and remove_from_text(data.as_py(), text_spans)
        for data, text_spans in zip(texts, spans.to_pylist())
    ]
    return pa.array(kept_bytes, pa.binary())
