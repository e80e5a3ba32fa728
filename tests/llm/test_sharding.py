import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_edge_case_documents_df,
)
from tests.support import sorted_rows
from tillroll.llm.sharding import Permutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-3)
    row_numbers = np.arange(size)
    positions = permutation.position(row_numbers)
    assert (
        sorted(positions)
        == list(row_numbers)
        == list(permutation.row_number(positions))
    )


def test_large_permutation_supports_random_access_without_lookup_table():
    permutation = Permutation(10**15 + 7)
    row_numbers = np.array([0, 12345, 10**15 + 6])
    assert list(permutation.row_number(permutation.position(row_numbers))) == list(
        row_numbers
    )
    with pytest.raises(ValueError):
        permutation.position(row_numbers + 1)


def test_positions_are_uncorrelated_with_input_order_other_seeds_and_adjacent_rows():
    row_numbers = np.arange(20_000)
    first, second = (
        Permutation(len(row_numbers), seed).position(row_numbers) for seed in (0, 1)
    )
    for x, y in ((row_numbers, first), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.03


@pytest.mark.parametrize("partitions", [1, 7])
def test_shard_and_slot_depend_only_on_id_rank(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    docs_df = session.range(1003, numPartitions=partitions).selectExpr(
        "id * id * id - 500 AS doc_id"
    )
    positions = Permutation(1003, seed=5).position(np.arange(1003))
    assert sorted_rows(
        assign_shards(docs_df, 16, seed=5).select(
            "doc_id", "row_number", "shard", "slot"
        )
    ) == [
        (rank**3 - 500, rank, position % 16, position // 16)
        for rank, position in enumerate(positions)
    ]


def test_edge_case_rows_get_unique_slots_independent_of_input_order(spark):
    docs_df = make_edge_case_documents_df(spark)
    sharded_df, resharded_df = (
        assign_shards(df, 4) for df in (docs_df, docs_df.repartition(3, "lang"))
    )
    assert sorted_rows(sharded_df.select("slot", "shard")) == [
        divmod(position, 4) for position in range(len(EDGE_CASE_ROWS))
    ]
    assert sorted_rows(sharded_df.select("shard", "slot", "text")) == sorted_rows(
        resharded_df.select("shard", "slot", "text")
    )
    assert_columns_pass_through(sharded_df, docs_df, "row_number", "shard", "slot")


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), 2),
        str(tmp_path / "shards"),
        rows_per_file=10,
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/block=*/*.parquet"))
        assert len(files) == 3
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(25))


def test_write_shards_does_not_overwrite_existing_output(spark, tmp_path):
    sharded_df = assign_shards(spark.range(10).toDF("doc_id"), 2)
    path = str(tmp_path / "shards")
    write_shards(sharded_df, path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df.where("slot = 0"), path)
    assert spark.read.parquet(path).count() == 10
