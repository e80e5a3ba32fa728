"""Reproducibly shuffle a corpus into shards using a Feistel permutation of its row numbers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import PrefixSums, content_hash, range_count, unique_column_name
from tillroll.llm.text import GOLDEN_GAMMA, mix64

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A bijection on `range(size)` that can be evaluated or inverted for any index without a lookup table.

    A Feistel network permutes a domain rounded up to the next power of four. Cycle walking reapplies it to any
    out-of-range value until the value is back in range (Black and Rogaway, 2002).
    """

    size: int
    seed: int = 0

    def position(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, self._keys())

    def row_number(self, positions: np.ndarray) -> np.ndarray:
        """Map positions back to row numbers. This is the inverse of `position`."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        mixed_seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            mixed_seed
            + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices, np.int64, ndmin=1).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        half_bits = np.uint64(((self.size - 1).bit_length() + 1) // 2)
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add `row_number`, `shard` and `slot` columns. Shard sizes differ by at most one row.

    Rows are numbered from 0 in `doc_id` order, nulls last. A row that the `Permutation` maps to `position` goes to
    shard `position % num_shards` and slot `position // num_shards`, so a loader can locate any row, and tell which
    row comes next, from the row count and the seed. Rows that share an id are ordered by content hash, and each
    duplicate gets its own slot. The result does not depend on how the input is partitioned.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, got {num_shards}")
    numbered_docs, row_count = _add_row_numbers(docs)
    permutation = Permutation(row_count, seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position(row_numbers.to_numpy()))

    return numbered_docs.withColumn(
        "slot", F.arrow_udf(permute, "long")("row_number")
    ).withColumns(
        {
            "shard": (F.col("slot") % num_shards).cast("int"),
            "slot": F.expr(f"slot DIV {num_shards}"),
        }
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 250_000
) -> None:
    """Write the output of `assign_shards` to `shard=S/block=B/` in slot order, one file and task per block of slots.

    `path` must not exist. A training run may be reading existing shards, so they are never overwritten.
    """
    partition_cols = ["shard", unique_column_name(sharded_docs, "block")]
    docs_with_block = sharded_docs.withColumn(
        partition_cols[1], F.expr(f"slot DIV {rows_per_file}")
    )
    sorted_docs = docs_with_block.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_docs.write.mode("errorifexists").partitionBy(*partition_cols).parquet(path)


def _add_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Add `row_number` and count the rows. Approximate id quantiles only determine which rows are sorted together."""
    value_col = unique_column_name(docs, "id_value")
    range_col = unique_column_name(docs, "id_range")
    num_ranges = range_count(docs)
    docs_with_value = docs.withColumn(
        value_col, F.coalesce(F.col("doc_id").cast("double"), F.lit(np.inf))
    )
    quantiles = docs_with_value.approxQuantile(
        value_col, [i / num_ranges for i in range(1, num_ranges)], 1 / num_ranges
    )
    bucketed_docs = Bucketizer(
        splits=sorted({-np.inf, 0.0, *quantiles, np.inf}),
        inputCol=value_col,
        outputCol=range_col,
    ).transform(docs_with_value)
    prefix_sums = PrefixSums(
        bucketed_docs.drop(value_col),
        amount=F.lit(1),
        group=F.lit(0),
        part=F.col(range_col).cast("int"),
    )
    numbered_docs = prefix_sums.before(
        F.struct(F.isnull("doc_id"), "doc_id", content_hash(docs)), "row_number"
    )
    return numbered_docs.drop(range_col), sum(
        row.total for row in prefix_sums.totals().collect()
    )
