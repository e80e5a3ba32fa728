import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    make_labels_df,
    make_edge_case_documents_df,
)
from tests.support import sorted_rows
from tillroll.llm import addresses
from tillroll.llm.quality import (
    QualityModel,
    filter_by_quality,
    prior_strength,
    score_quality,
    train_quality,
    site_from_url,
)
from tillroll.llm.training import fit_logistic, labelled_sample
from tillroll.sources.parquet import create_literal_df

# This model's decision boundary (probability 0.5) is at one symbol per word.
SYMBOL_RATIO_MODEL = QualityModel(
    10 * float(np.log(2)), {"symbols_per_word": -10.0}, base_log_odds=0.0
)
GOOD, DOUBTFUL, BAD = "word", "word#", "word###"


def test_site_prior_decides_borderline_texts_and_sparse_sites_shrink_to_corpus_mean(
    spark,
):
    # The sites are synthetic test data.
    texts_by_site = {
        "good.example/a": [GOOD] * 40,
        "good.example/b": [GOOD] * 40 + [BAD],
        "good.example/new": [],
        "good.example/forum": [BAD] * 20,
        "bad.example/a": [BAD] * 60 + [GOOD],
        "bad.example/new": [],
        "tiny.example/a": [GOOD],
        "new.example/a": [],
    }
    rows = [
        (f"https://{site}/page", text)
        for site, texts in texts_by_site.items()
        for text in [*texts, DOUBTFUL]
    ]
    pages_df = create_literal_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, url string, text string",
    )
    scored_rows = {
        rows[row.doc_id]: row
        for row in score_quality(
            pages_df, SYMBOL_RATIO_MODEL, site_from_url()
        ).collect()
    }
    borderline_scores = {
        site: scored_rows[f"https://{site}/page", DOUBTFUL].score
        for site in texts_by_site
    }

    assert borderline_scores["new.example/a"] == pytest.approx(0.5, abs=0.01)
    assert (
        borderline_scores["new.example/a"]
        < borderline_scores["tiny.example/a"]
        < 0.7
        < borderline_scores["good.example/new"]
        < 0.9
    )
    assert (
        borderline_scores["good.example/a"] > 0.95
        and borderline_scores["good.example/forum"]
        < 0.2
        > borderline_scores["bad.example/new"]
    )
    assert all(
        row.kept == (text == GOOD)
        for (_, text), row in scored_rows.items()
        if text != DOUBTFUL
    )


@pytest.mark.parametrize("strength", [5, 40])
def test_estimates_prior_strength_from_group_statistics(spark, strength):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 3000)
    successes = rng.binomial(
        sizes, rng.beta(0.7 * strength, 0.3 * strength, len(sizes))
    ).tolist()
    groups_df = create_literal_df(
        spark,
        zip(sizes.tolist(), successes, successes),
        "n long, total double, squares double",
    )
    assert prior_strength(groups_df, F.lit("corpus")) == pytest.approx(
        strength, rel=0.15
    )


def test_training_sample_selects_first_labelled_ids_in_hash_order(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "if(id % 2 = 0, 1, NULL) AS quality"
    )
    expected_df = (
        docs.where("quality = 1")
        .orderBy(F.xxhash64("doc_id"))
        .limit(30)
        .select("doc_id", "quality", "text")
    )
    assert sorted_rows(
        labelled_sample(docs, docs, "quality", max_examples=30)
    ) == sorted_rows(expected_df)


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.logistic(size=len(features)) < features @ [2.0, -1.0] + 0.5
    intercept, weights = fit_logistic(features, labels, penalty=1.0)
    assert [intercept, *weights] == pytest.approx([0.5, 2.0, -1.0], abs=0.1)


def test_drops_only_blank_edge_case_rows_when_all_examples_are_positive(spark):
    docs = make_edge_case_documents_df(spark)
    site_columns = ("source", "lang")
    model = train_quality(
        docs,
        make_labels_df(
            spark, "quality", [(4, 1), (4, 1), (5, 1), (9, 1), (6, None), (None, 0)]
        ),
    )
    scored_rows = score_quality(docs, model, site_columns).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id: row.score for row in scored_rows if not row.kept} == {
        1: 0.0,
        2: 0.0,
        3: 0.0,
    }
    filtered_df = filter_by_quality(docs, model, site_columns)
    assert sorted_rows(filtered_df.select("doc_id")) == sorted_rows(
        [row[:1] for row in EDGE_CASE_ROWS[3:]]
    )
    assert_columns_pass_through(filtered_df, docs)


def test_parses_url_components(spark):
    # The URLs, including the password in one of them, are synthetic test data.
    expected = [
        (
            "HTTPS://me:pw@WWW.Shop.Example.co.uk:8080/News/1?a=/b/",
            "shop.example.co.uk",
            "example.co.uk",
            "uk",
            "News",
        ),
        (
            "http://a.b.example.com./page.html",
            "a.b.example.com",
            "example.com",
            "com",
            None,
        ),
        ("example.de/x/y", "example.de", "example.de", "de", "x"),
        ("http://localhost", "localhost", "localhost", None, None),
        ("http:///nowhere/", None, None, None, "nowhere"),
        ("", None, None, None, None),
        (None, None, None, None, None),
    ]
    components = (
        extract(F.col("url"))
        for extract in (
            addresses.host,
            addresses.domain,
            addresses.suffix,
            addresses.section,
        )
    )
    urls_df = create_literal_df(spark, [row[:1] for row in expected], "url string")
    assert sorted_rows(urls_df.select("url", *components)) == sorted_rows(expected)
