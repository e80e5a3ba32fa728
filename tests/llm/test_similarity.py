import random

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_documents_df,
    make_edge_case_documents_df,
    prose,
    replace_words,
)
from tests.support import assert_same_rows, sorted_rows
from tillroll.llm.components import connected_components
from tillroll.llm.similarity import (
    SimilarityConfig,
    _find_isolated_nodes,
    drop_near_duplicates,
    jaccard_join,
    similar_pairs,
)
from tillroll.sources.parquet import create_literal_df


def make_near_duplicate_corpus() -> list[tuple[int, str]]:
    """Build a corpus of pairs above and below the threshold, exact duplicates, a transitive chain and unique texts."""
    rng = random.Random(0)
    near_duplicates = [
        replace_words(prose(0, 150), *rng.sample(range(150), 2), word=f"w{i}")
        for i in range(60)
    ]
    chain = [
        " ".join(prose(1, 400).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    texts = [
        *near_duplicates,
        *near_duplicates[:1] * 70,
        *chain,
        *map(prose, range(100, 140)),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "rule",
    [SimilarityConfig(), SimilarityConfig(block_texts=7)],
    ids=["one tile", "many tiles"],
)
def test_clusters_and_edge_counts_match_brute_force(spark, rule):
    assert_same_rows(
        jaccard_join(make_documents_df(spark, make_near_duplicate_corpus()), rule),
        brute_force.duplicate_clusters(make_near_duplicate_corpus()),
    )


@pytest.mark.parametrize("block_texts", [2, 9])
def test_skipping_connected_pairs_preserves_cluster_membership(spark, block_texts):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, make_near_duplicate_corpus()),
        SimilarityConfig(block_texts=block_texts),
    )
    assert sorted_rows(deduplicated_df.select("doc_id")) == sorted(
        {
            row[1:2]
            for row in brute_force.duplicate_clusters(make_near_duplicate_corpus())
        }
    )


def test_similar_pairs_lists_each_pair_once_with_inclusive_threshold(spark):
    words = prose(0, 104).split()
    texts = [" ".join(words[:count]) for count in (104, 84, 83)] + sorted(
        {text for _, text in make_near_duplicate_corpus()}
    )
    expected = brute_force.links(texts)
    assert expected[0, 1] == 0.8 and (0, 2) not in expected
    pairs_df = similar_pairs(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(block_bytes=9000)
    )
    assert_same_rows(pairs_df, [(*pair, jaccard) for pair, jaccard in expected.items()])


def test_prunes_texts_sharing_only_boilerplate_without_losing_matches(spark):
    texts = [
        f"{prose(0, 84)} page-{seed} {prose(seed, 20 + seed % 9)}"
        for seed in range(1, 120)
    ]
    texts += [
        prose(0, 84),
        f"{prose(0, 84)} {prose(500, 20)}",
        replace_words(texts[0], 100),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    config = SimilarityConfig(block_texts=8)
    assert_same_rows(
        jaccard_join(docs_df, config),
        brute_force.duplicate_clusters(list(enumerate(texts))),
    )
    assert sorted_rows(
        _find_isolated_nodes(docs_df.withColumnRenamed("doc_id", "node"), config)
    ) == [(node,) for node in range(1, 119)]


def test_edge_case_rows_match_brute_force(spark):
    assert_same_rows(
        jaccard_join(make_edge_case_documents_df(spark)),
        brute_force.duplicate_clusters([row[:2] for row in EDGE_CASE_ROWS]),
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs_df = make_edge_case_documents_df(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert [doc_id for (doc_id,) in sorted_rows(deduplicated_df.select("doc_id"))] == [
        -(2**63),
        1,
        4,
        5,
        5,
        6,
        8,
        9,
        10,
        11,
        None,
    ]
    assert_columns_pass_through(deduplicated_df, docs_df)


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.99)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows_per_band = SimilarityConfig(
        threshold=threshold, recall=recall
    ).banding()
    miss_prob = 1 - threshold**rows_per_band
    assert (
        bands * rows_per_band <= 192
        and 1 - miss_prob**bands >= recall > 1 - miss_prob ** (bands - 1)
    )


def test_banding_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="recall"):
        SimilarityConfig(threshold=0.1, max_hashes=8).banding()


def test_path_and_star_graphs_form_two_connected_components(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50, 60)), (70, 70)]
    components_df = connected_components(
        create_literal_df(spark, edges, "a long, b long")
    )
    assert sorted_rows(components_df) == [
        (node, 0 if node < 40 else 50) for node in (*range(1, 40), *range(51, 60), 99)
    ]
