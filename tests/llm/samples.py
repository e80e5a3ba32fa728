"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.parquet import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "si", "té", "vo", "zü", "an", "el")

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row_key data label score kept rule size taken target epoch shard slot row_number spans leaks row scan "
    "n_words range_cell id_value rest count copies host path"
).split()


def prose(seed: int, count: int = 80) -> str:
    """Generate `count` synthetic words. Texts from different seeds share no 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)
    )


def replace_words(text: str, *indices: int, word: str = "changed") -> str:
    return " ".join(
        word if index in indices else original
        for index, original in enumerate(text.split(" "))
    )


# Nulls in every column, blank and very long texts, a duplicate row, a duplicate ID and unusual whitespace.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n\x0b\x0c\r ", "en", None),
    (None, prose(1), "en", "web"),
    (None, prose(2), None, None),
    (4, prose(3), "en", "books"),
    (4, prose(3), "en", "books"),
    (5, prose(4), "de", "books"),
    (5, prose(5), "de", "web"),
    (6, "one", "en", "web"),
    (7, "ONE ", "en", "web"),
    (8, "a b c \U0001f600 d\x00e\x85f\n\nx\r\nx\r\nx", "fr", ""),
    (9, prose(6, 250_000), "en", "books"),
    (10, "z" * 30_000, "en", "web"),
    (11, "again " * 5_000, "en", "web"),
    (-(2**63), prose(1), "en", "Web"),
    (2**63 - 1, replace_words(prose(3), 79), "en", "web"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows in `DOCUMENTS_SCHEMA` column order. Omitted trailing columns are null."""
    return create_literal_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from `EDGE_CASE_ROWS`, adding columns with conflicting names, a dotted name and a map type."""
    extra_columns = {
        name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")
    }
    return make_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        extra_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def make_labels_df(
    spark: SparkSession, label_column: str, rows: Iterable[Sequence]
) -> DataFrame:
    return create_literal_df(spark, rows, f"doc_id long, {label_column} int")


def assert_columns_pass_through(
    result_df: DataFrame, docs: DataFrame, *added_columns: str
) -> None:
    """Assert that the result has the input columns plus `added_columns`, and that pass-through values are unchanged.

    `docs` must come from `make_edge_case_documents_df`.
    """
    assert sorted(result_df.columns) == sorted({*docs.columns, *added_columns})
    pass_through_columns = [
        f"`{name}`"
        for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")
        if name not in added_columns
    ]
    assert {
        value
        for row in result_df.select(*pass_through_columns).collect()
        for value in row
    } == {"mine"}
