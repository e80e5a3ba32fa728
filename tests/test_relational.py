from tests.support import sorted_rows
from tillroll.operators.relational import fill_gaps, null_safe_join
from tillroll.sources.parquet import create_literal_df


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_literal_df(
        spark, [(1, "a"), (None, "b"), (2, "c")], "key int, name string"
    )
    right_df = create_literal_df(spark, [(1, 10), (None, 20)], "key int, pieces int")
    assert sorted_rows(null_safe_join(left_df, right_df, ["key"], "left")) == [
        (1, "a", 10),
        (2, "c", None),
        (None, "b", 20),
    ]


def test_gaps_are_filled_from_each_series_start_to_global_end(spark):
    series_df = create_literal_df(
        spark,
        [("a", 1, 5), ("a", 3, 6), (None, 2, 7)],
        "name string, step int, items int",
    )
    assert sorted_rows(fill_gaps(series_df, "step", ["name"])) == [
        ("a", 1, 5),
        ("a", 2, 0),
        ("a", 3, 6),
        (None, 2, 7),
        (None, 3, 0),
    ]
