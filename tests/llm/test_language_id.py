"""Test language identification on held-out documents and on each signal in isolation."""

import pytest
from pyspark.sql.functions import col, lit

from salesops.llm import language_id
from salesops.llm.language_id import identify_languages, train_trigram_model
from salesops.llm.queries import languages
from tests.llm.support import EDGE_CASE_ROWS, read_column_by_id
from tests.support import values

ENGLISH = "the quick brown fox"
GERMAN = "der wald ist schoen"


@pytest.fixture(scope="module")
def two_languages(spark):
    """An English/German model in which the word "taxi" is equally likely in both languages."""
    rows = [
        (f"{ENGLISH} taxi", "en-GB"),
        (f"{GERMAN} taxi", "DE"),
        ("ohne", None),
        (None, "fr"),
    ]
    return train_trigram_model(spark.createDataFrame(rows, "text string, lang string"))


def test_identifies_held_out_documents_from_text_only(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    model = train_trigram_model(docs.where("doc_id % 2 = 0"))
    result_df = identify_languages(docs.where("doc_id % 2 = 1"), model)
    assert (
        min(
            result_df.selectExpr(
                "avg(int(language = lang))", "avg(int(accepted))"
            ).first()
        )
        > 0.99
    )


def test_page_language_matches_url_path(spark, sample):
    rows = languages(spark, sample).collect()
    urls = read_column_by_id(sample, "pages", "url")
    assert len(rows) == len(urls) + len(read_column_by_id(sample))
    assert sorted(row.doc_id for row in rows if row.page_id is None) == sorted(
        read_column_by_id(sample)
    )
    pages = [row for row in rows if row.page_id is not None]
    assert {row.doc_id for row in pages} == {None}
    assert sum(f"/{row.language}/" in urls[row.page_id] for row in pages) >= 0.99 * len(
        urls
    )


def test_markup_tld_host_and_domain_each_resolve_ambiguous_text(spark, two_languages):
    context_rows = [
        (GERMAN, "https://a.wald.com/x", None),
        (ENGLISH, "http://a.fox.com", None),
    ] * 30
    cases = {
        ("taxi", "new1.org", "en-US"): ("en", True),
        ("taxi", "https://new2.de:8080/", None): ("de", True),
        ("taxi", "https://me@new3.co.uk", None): ("en", True),
        ("taxi", "https://A.WALD.com/y", None): ("de", True),
        ("taxi", "https://b.fox.com/y", None): ("en", True),
        (ENGLISH, "https://c.wald.com", "de"): ("en", True),
        ("совсем другой язык, которого модель не знает", "new4.com", None): (
            "und",
            False,
        ),
        ("123 ?!", "https://a.wald.com", "de"): ("und", False),
    }
    rows = [(n, *row) for n, row in enumerate([*cases, *context_rows])]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, url string, markup string"
    )
    result_df = identify_languages(docs, two_languages, col("url"), col("markup"))
    predictions = [
        row[1:] for row in values(result_df, "doc_id", "language", "accepted")
    ]
    assert dict(zip(cases, predictions)) == cases


def test_tie_resolves_to_first_language_and_is_not_accepted(spark, two_languages):
    prediction = identify_languages(
        spark.sql("SELECT 1 AS doc_id, 'taxi' AS text"), two_languages
    ).first()
    assert two_languages.languages == ("de", "en")
    assert prediction[2:] == ("de", pytest.approx(0.5, abs=0.01), False)


def test_extracts_declared_language_and_visible_text_from_html(spark):
    page = "<HTML class=a xml:lang='de-AT'><script>x='</p>'</script>a&amp;<!-- c --><b>b<style>open"
    html = lit(page)
    declared_language, text = (
        spark.range(1)
        .select(
            language_id.extract_declared_language(html),
            language_id.extract_visible_text(html),
        )
        .first()
    )
    assert (declared_language, text.split()) == ("de", ["a", "b"])


def test_handles_edge_case_rows_with_salted_host_and_empty_input(
    odd_docs, no_docs, two_languages, small_keys_are_hot
):
    result_df = identify_languages(odd_docs, two_languages, col("host"))
    rows = result_df.collect()
    assert result_df.columns == [*odd_docs.columns, "confidence", "accepted"]
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.confidence <= 1 for row in rows
    )
    blank_text_predictions = {
        (row.language, row.confidence, row.accepted)
        for row in rows
        if row.doc_id in (1, 2, 3)
    }
    assert blank_text_predictions == {("und", 0, False)}
    assert identify_languages(no_docs, two_languages).isEmpty()
    untrained_model = train_trigram_model(no_docs, label="text")
    assert set(values(identify_languages(odd_docs, untrained_model), "language")) == {
        "und"
    }
