import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    make_edge_case_documents_df,
)
from tests.support import sorted_rows
from tillroll.llm.language import (
    UNDETERMINED,
    declared_language,
    identify_languages,
    train_languages,
    visible_text,
)
from tillroll.llm.queries import held_out, read_table
from tillroll.sources.parquet import create_literal_df

# The sentences and sites below are synthetic test data.
ENGLISH = "the weather was good and we walked through the old town together"
GERMAN = "das wetter war schön und wir gingen zusammen durch die alte stadt"
NON_LINGUISTIC_TEXT = "12345"


def make_html_page(text: str, declared_lang: str | None = None) -> str:
    return f"<html{f' lang={declared_lang}' if declared_lang else ''}><body><p>{text}</p></body></html>"


def make_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return create_literal_df(
        spark, rows_with_ids, "page_id long, url string, html string"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_languages(
        make_documents_df(
            spark,
            [(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, None, "de"), (4, "x", None)],
        )
    )


def test_ambiguous_text_falls_back_to_markup_host_domain_and_suffix(spark, model):
    corpus = [("http://news.english.com/", make_html_page(ENGLISH, "en"))] * 60 + [
        ("http://de.english.com/", make_html_page(GERMAN))
    ] * 20
    corpus += [("http://www.deutsch.com/", make_html_page(GERMAN, "de"))] * 20
    cases = {
        ("http://a.org/", make_html_page(NON_LINGUISTIC_TEXT)): "en",
        ("http://b.net/", make_html_page(NON_LINGUISTIC_TEXT, "de-AT")): "de",
        ("http://de.english.com/", make_html_page(NON_LINGUISTIC_TEXT)): "de",
        ("http://new.deutsch.com/", make_html_page(NON_LINGUISTIC_TEXT)): "de",
        ("http://unseen.at/", make_html_page(NON_LINGUISTIC_TEXT)): "de",
        ("http://news.english.com/", make_html_page(GERMAN, "en")): "de",
    }
    predictions = sorted_rows(
        identify_languages(make_pages_df(spark, [*cases, *corpus]), model).select(
            "page_id", "language"
        )
    )
    assert predictions[: len(cases)] == list(enumerate(cases.values()))


def test_ignores_declared_language_shared_by_all_pages(spark, model):
    corpus = [(None, make_html_page(GERMAN, "en"))] * 200 + [
        (None, make_html_page(ENGLISH, "en"))
    ] * 50
    predictions_df = identify_languages(
        make_pages_df(
            spark, [(None, make_html_page(NON_LINGUISTIC_TEXT, "en")), *corpus]
        ),
        model,
    ).where("page_id = 0")
    assert (
        predictions_df.first().language,
        round(predictions_df.first().confidence, 1),
    ) == ("de", 0.8)


def test_handles_edge_case_pages(spark, model):
    rows = [
        (None, None),
        ("", ""),
        (None, make_html_page("", "xx")),
        ("http://x.de", None),
        ("::", make_html_page(f"{GERMAN} " * 30_000)),
    ]
    rows += [(None, "<" * 50_000 + ENGLISH + "<script>" * 20_000)] * 2
    pages_df = make_pages_df(spark, rows).withColumns(
        {name: F.lit(0) for name in (*CONFLICTING_COLUMN_NAMES, "text", "declared")}
    )
    predictions = sorted_rows(identify_languages(pages_df, model))
    assert [row[1:] for row in predictions[:2]] == [
        (UNDETERMINED, 0.0, UNDETERMINED, None)
    ] * 2
    assert predictions[2][3:] == (UNDETERMINED, "xx") and [
        row[1] for row in predictions[3:]
    ] == ["de", "de", "en", "en"]


def test_trains_on_edge_cases_and_empty_model_predicts_undetermined(spark):
    assert train_languages(make_edge_case_documents_df(spark)).languages == (
        "de",
        "en",
        "fr",
    )
    predictions_df = identify_languages(
        make_pages_df(spark, [("http://x.de", make_html_page(GERMAN))]),
        train_languages(make_documents_df(spark, [])),
    )
    assert sorted_rows(predictions_df) == [(0, UNDETERMINED, 0.0, UNDETERMINED, None)]


def test_extracts_declared_language_and_visible_text(spark):
    html = [
        "<HTML xml:lang='PT-br'><script>a='</p>'</script><nav><a>menu</a></nav><!-- <p>no</p> -->one&nbsp;<b>two",
        '<html data-slang="no"><meta content="fr" http-equiv="Content-Language">1 < 2\n<style>p{}',
    ]
    parsed_df = make_pages_df(spark, [(None, text) for text in html]).select(
        declared_language("html"), visible_text("html")
    )
    assert sorted_rows(parsed_df) == [("fr", "1 < 2"), ("pt", "one two")]


def test_text_only_accuracy_on_holdout_set(spark, sample_folder):
    docs = read_table(spark, sample_folder, "documents")
    pages_df = docs.where(held_out()).selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html", "lang"
    )
    predictions_df = identify_languages(
        pages_df, train_languages(docs.where(~held_out()))
    ).join(pages_df, "page_id")
    assert (
        predictions_df.agg(
            F.avg((F.col("language") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.98
    )
