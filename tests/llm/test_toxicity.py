import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    assert_columns_pass_through,
    make_documents_df,
    make_labels_df,
    make_edge_case_documents_df,
    prose,
    replace_words,
)
from tests.support import executed_operators
from tillroll.llm.toxicity import maximal_segments, score_toxicity, train_toxicity

# These insults are made up for the test.
INSULTS = ["grubnak", "Grubnel!", "grubnoth", "snarfle"]


def inject_insults(text: str, *positions: int) -> str:
    for position in positions:
        text = replace_words(text, position, word=INSULTS[position % len(INSULTS)])
    return text


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_texts = [
        inject_insults(prose(seed), *rng.sample(range(80), 3)) for seed in range(100)
    ]
    near_duplicates = [
        replace_words(f"{toxic_texts[0]} bystander", 0, word=f"copy{i}")
        for i in range(60)
    ]
    texts = [*toxic_texts, *near_duplicates, *map(prose, range(100, 500)), None, ""]
    labels = [(i, int(i < 160)) for i in range(len(texts))] + [
        (3, 1),
        (None, 1),
        (200, None),
        (9999, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, enumerate(texts)),
        make_labels_df(spark, "toxic", labels),
    )


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positions = [i for i, score in enumerate(scores) if score > 0]
    actual = maximal_segments(
        positions,
        [prefix_sums[i] for i in positions],
        [prefix_sums[i + 1] for i in positions],
    )
    assert actual == brute_force.maximal_segments(scores)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = inject_insults(prose(1000, 30_000), 50, 53, 55, 29_990, 29_995, 29_999)
    scored_df = score_toxicity(make_documents_df(spark, [(1, text)]), model)
    assert len(executed_operators(scored_df, "ArrowEvalPythonExec")) == 1
    assert [(passage.start, passage.end) for passage in scored_df.first().passages] == [
        (50, 56),
        (29_990, 30_000),
    ]
    assert scored_df.first().toxicity > 0.9


def test_model_generalizes_from_word_stems_and_is_not_biased_by_near_duplicates(
    spark, model
):
    texts = [
        replace_words(prose(1001), 5, 9, word=word) for word in ("grubnix", "bystander")
    ]
    unseen, duplicated = (
        score_toxicity(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        unseen.toxicity > 0.7
        and duplicated.toxicity < 0.1
        and duplicated.passages == []
    )


def test_edge_case_rows_score_as_non_toxic(spark, model):
    docs_df = make_edge_case_documents_df(spark)
    scored_df = score_toxicity(docs_df, model)
    assert all(
        0 <= row.toxicity < 0.1 and row.passages == []
        for row in scored_df.drop("text").collect()
    )
    assert_columns_pass_through(scored_df, docs_df, "toxicity", "passages")


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_that_class(spark, label):
    docs_df = make_edge_case_documents_df(spark)
    model = train_toxicity(
        docs_df,
        make_labels_df(spark, "toxic", [(doc_id, label) for doc_id in range(12)]),
    )
    assert {
        round(row.toxicity)
        for row in score_toxicity(docs_df, model).select("toxicity").collect()
    } == {label}
