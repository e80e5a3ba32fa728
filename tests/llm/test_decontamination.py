import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_documents_df,
    make_edge_case_documents_df,
    prose,
)
from tests.support import executed_operators, sorted_rows
from tillroll.llm.decontamination import (
    MatchConfig,
    character_masks,
    decontaminate,
    fewest_edits,
    find_leaks,
)
from tillroll.sources.parquet import create_literal_df


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def leaks_by_id(leaks_df) -> dict:
    return {
        row.doc_id: list(map(tuple, row.leaks))
        for row in leaks_df.select("doc_id", "leaks").collect()
    }


@settings(deadline=None, database=None)
@given(
    st.text("abé", max_size=9),
    st.text("abé", min_size=1, max_size=90),
    st.text("abé\U0001f600", max_size=120),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(padding, pattern, text):
    masks = character_masks(padding + pattern + padding)
    assert fewest_edits(
        masks, len(padding), len(padding + pattern), text
    ) == brute_force.min_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "block_chars", [4_000_000, 120], ids=["one block", "several blocks"]
)
def test_leaks_match_brute_force_with_many_spurious_candidates(spark, block_chars):
    rng = random.Random(0)
    items = ["".join(rng.choices("abc", k=length)) for length in range(3, 27, 2)]
    texts = ["".join(rng.choices("abc", k=rng.randrange(90))) for _ in range(150)]
    config = MatchConfig(0.25, block_chars)
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
        config,
    )
    distances = [
        [brute_force.min_edit_distance(item, text) for item in items] for text in texts
    ]
    assert leaks_by_id(leaks_df) == {
        doc_id: [
            (item_id, distance)
            for item_id, distance in enumerate(doc_distances)
            if distance <= len(items[item_id]) // 4
        ]
        for doc_id, doc_distances in enumerate(distances)
    }


def test_detects_leaks_up_to_max_edit_distance(spark):
    item = prose(0).replace(" ", "")[:200]

    # Spread the synthetic edits so that as few pieces of the item as possible still match exactly.
    def corrupt_item(n_edits: int) -> str:
        return "".join(
            "#" if index % 9 == 4 and index < 9 * n_edits else char
            for index, char in enumerate(item)
        )

    texts = [
        corrupt_item(20) + prose(1),
        prose(2) + corrupt_item(21),
        prose(3) + item.upper(),
        item[5:-5],
        item[:150],
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(7, item)]),
    )
    assert leaks_by_id(leaks_df) == {
        0: [(7, 20)],
        1: [],
        2: [(7, 0)],
        3: [(7, 10)],
        4: [],
    }


def test_text_with_many_candidate_matches_is_fully_scanned(spark):
    item, filler = "ab" * 80 + "c" * 40, "ab" * 50_000
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate([filler, filler + "c" * 37])),
        make_benchmark_df(spark, [(1, item)]),
    )
    assert leaks_by_id(leaks_df) == {0: [], 1: [(1, 3)]}


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = EDGE_CASE_ROWS[12][1][-150:].replace(" ", " \n ")
    benchmark_df = make_benchmark_df(
        spark, [(1, None), (2, " "), (None, prose(3, 20)), (3, suffix), (3, suffix)]
    )
    docs = make_edge_case_documents_df(spark)
    contaminated = {
        doc_id: leaks
        for doc_id, leaks in leaks_by_id(find_leaks(docs, benchmark_df)).items()
        if leaks
    }
    assert contaminated == {4: [(None, 0)], 9: [(3, 0)], 2**63 - 1: [(None, 0)]}
    clean_df = decontaminate(docs, benchmark_df)
    assert sorted_rows(clean_df.select("doc_id")) == sorted_rows(
        [row[:1] for row in EDGE_CASE_ROWS if row[0] not in contaminated]
    )
    assert_columns_pass_through(clean_df, docs)


def test_empty_benchmark_keeps_all_documents(spark):
    assert decontaminate(
        make_edge_case_documents_df(spark), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_decontaminate_uses_one_udf_pass_and_no_shuffle(spark):
    clean_df = decontaminate(
        make_documents_df(spark, [(1, prose(1))]),
        make_benchmark_df(spark, [(1, prose(2))]),
    )
    assert len(executed_operators(clean_df, "ArrowEvalPythonExec")) == 1
    assert not executed_operators(clean_df, "ShuffleExchangeExec")
