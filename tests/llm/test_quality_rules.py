import random

import numpy as np

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_documents_df,
    make_labels_df,
    make_edge_case_documents_df,
    prose,
)
from tests.support import assert_same_rows, executed_operators, sorted_rows
from tillroll.llm.quality_rules import (
    Condition,
    DecisionList,
    apply_rules,
    fit_decision_list,
    learn_rules,
)
from tillroll.llm.statistics import COUNT_COLUMNS, FEATURES, with_counts

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    tokens = ["a ", "a ", "b ", "a\n", "é\U0001f600\t", "<#>", "\r\n", "\n", " "]
    texts = [
        "".join(rng.choices(tokens[: rng.randint(3, 9)], k=rng.randrange(60)))
        for _ in range(400)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    counts_df = with_counts(make_documents_df(spark, rows)).select(
        "doc_id", *BASE_COUNTS
    )
    assert_same_rows(
        counts_df, [(row[0], *brute_force.base_counts(row[1])) for row in rows]
    )


def test_decision_list_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = rng.random((6000, len(FEATURES)))
    is_low_quality = (features[:, 1] > 0.8) | (features[:, 2] < 0.3) & (
        features[:, 3] > 0.6
    )
    rules = fit_decision_list(
        features,
        is_low_quality ^ (rng.random(len(is_low_quality)) < 0.02),
        min_support=10,
    ).rules
    rounded_rules = {
        frozenset(
            (feature, operator, round(threshold, 1))
            for feature, operator, threshold in rule
        )
        for rule in rules
    }
    assert rounded_rules == {
        frozenset({("symbols_per_word", ">", 0.8)}),
        frozenset({("letter_share", "<", 0.3), ("capital_share", ">", 0.6)}),
    }


def test_reports_first_matching_rule_and_applies_exact_base_check_thresholds(spark):
    rules = DecisionList(
        (
            (Condition("capital_share", ">", 0.5),),
            (Condition("symbols_per_word", ">", 0.5),),
        )
    )
    repeated_text = f"{prose(1, 15)} {prose(1, 15)} "
    texts = [
        prose(2, 19),
        prose(2, 20),
        repeated_text + prose(2, 70),
        repeated_text + prose(2, 69),
        prose(3).replace(" ", "# "),
    ]
    result_df = apply_rules(
        make_documents_df(spark, enumerate([*texts, texts[-1].upper()])), rules
    )
    assert sorted_rows(result_df.select("doc_id", "base_failed", "rule", "kept")) == [
        (0, True, None, False),
        (1, False, None, True),
        (2, False, None, True),
        (3, True, None, False),
        (4, False, "symbols_per_word > 0.5", False),
        (5, False, "capital_share > 0.5", False),
    ]
    assert [
        operator.udfs().size()
        for operator in executed_operators(result_df, "ArrowEvalPythonExec")
    ] == [1]


def test_only_base_check_applies_to_edge_case_rows_when_all_examples_are_positive(
    spark,
):
    docs = make_edge_case_documents_df(spark)
    rules = learn_rules(
        docs,
        make_labels_df(
            spark, "quality", [(1, 1), (4, 1), (4, 1), (5, None), (None, 0), (77, 0)]
        ),
    )
    assert rules.rules == ()
    result_df = apply_rules(docs, rules)
    assert {
        row.doc_id for row in result_df.where("NOT kept").select("doc_id").collect()
    } == {1, 2, 3, 6, 7, 8, 10, 11}
    assert_columns_pass_through(
        result_df, docs, *COUNT_COLUMNS, "base_failed", "rule", "kept"
    )
