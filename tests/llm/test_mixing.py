from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_documents_df,
    make_edge_case_documents_df,
    prose,
)
from tests.support import assert_same_rows, sorted_rows
from tillroll.llm.mixing import Budget, mix_sources, plan_mix, source_targets
from tillroll.sources.parquet import create_literal_df

WEIGHTS = {"web": 3, "books": 1, None: 2, "": 5, "Web": 1}


def make_weights_df(spark, weights: dict):
    return create_literal_df(spark, weights.items(), "source string, weight double")


@pytest.mark.parametrize("volume", [0, 0.5, 1.5, 1.99, 2, 5])
def test_source_targets_match_iterative_reallocation(spark, volume):
    sizes = {"web": 100, "books": 9000, None: 700, "": 0, "Web": 350}
    sources_df = create_literal_df(
        spark, sizes.items(), "source string, source_size long"
    )
    expected = brute_force.targets(sizes, WEIGHTS, Fraction(volume), Fraction(2))
    assert_same_rows(
        source_targets(sources_df, make_weights_df(spark, WEIGHTS), Budget(volume, 2)),
        [(source, sizes[source], float(target)) for source, target in expected.items()],
    )


@pytest.mark.parametrize("partitions", [1, 9])
def test_sampling_cutoff_matches_sequential_scan_in_hash_order(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    rows = [
        (doc_id, prose(doc_id, doc_id % 23), "en", "books" if doc_id % 3 else "web")
        for doc_id in range(400)
    ]
    plan_df = plan_mix(
        make_documents_df(session, rows),
        make_weights_df(session, WEIGHTS),
        Budget(volume=1.1, seed=4),
    )
    plan_rows = plan_df.orderBy(F.xxhash64("doc_id", F.lit(4))).collect()
    for source in ("web", "books"):
        source_rows = [row for row in plan_rows if row.source == source]
        full_epochs, remaining = divmod(
            int(source_rows[0].target + 0.5), source_rows[0].source_size
        )
        assert full_epochs == (2 if source == "web" else 0)
        for row in source_rows:
            assert row.taken == full_epochs * row.size + min(remaining, row.size)
            remaining -= min(remaining, row.size)


def test_mix_meets_exact_word_targets_on_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    input_word_counts = Counter()
    output_word_counts = Counter()
    mixed_df = mix_sources(docs, make_weights_df(spark, WEIGHTS), Budget(1.5, 2))
    for _, text, _, source in EDGE_CASE_ROWS:
        input_word_counts[source] += len(brute_force.split_words(text))
    for source, text in sorted_rows(mixed_df.select("source", "text")):
        output_word_counts[source] += len(brute_force.split_words(text))
        assert any((row[1] or "").startswith(text) for row in EDGE_CASE_ROWS)
    targets = brute_force.targets(
        input_word_counts, WEIGHTS, Fraction(3, 2), Fraction(2)
    )
    assert output_word_counts == {
        source: int(target + Fraction(1, 2)) for source, target in targets.items()
    }
    assert_columns_pass_through(mixed_df, docs, "epoch")


def test_plan_skips_zero_or_missing_weights_and_accepts_custom_size_column(spark):
    rows = [(1, "web", 10), (2, "spam", 5), (3, "ads", 5), (4, "web", None)]
    docs = create_literal_df(spark, rows, "doc_id long, source string, tokens int")
    plan_df = plan_mix(
        docs, make_weights_df(spark, {"web": 1, "ads": 0}), size=F.col("tokens")
    )
    assert sorted_rows(plan_df.select("doc_id", "target", "taken")) == [
        (1, 20.0, 20),
        (2, 0.0, 0),
        (3, 0.0, 0),
        (4, 20.0, 0),
    ]
