"""Test language identification against held-out labels, and test each signal in isolation.

The pages and URLs here are synthetic.
"""

import pytest
from pyspark.sql.functions import avg, expr, lit

from logsieve.llm import queries
from logsieve.llm.corpus import read_table
from logsieve.llm.language import (
    extract_document_signals,
    fit_text_model,
    identify_languages,
    filter_by_language,
    extract_page_signals,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    make_dirty_documents_df,
)
from tests.support import collect_sorted_values

EVIDENCE_SCHEMA = "doc_id bigint, text string, declared string, host string"
# Two synthetic languages that share one word.
GERMAN = "zug zug hotel"
FRENCH = "eau eau hotel"
EITHER = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (GERMAN, "de"),
        (FRENCH, "FR-ca"),
        ("noise", None),
        ("noise", "no code"),
        (None, "de"),
    ]
    return fit_text_model(
        make_df(spark, "text string, lang string", examples), ["de", "fr"]
    )


def run_language_id(spark, model, rows):
    predictions_df = identify_languages(
        make_df(
            spark, EVIDENCE_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
        ),
        model,
    )
    return predictions_df.orderBy("doc_id").collect()


def test_identifies_language_of_held_out_documents(corpus):
    documents_df = read_table(corpus.spark, corpus.path, "documents")
    trained_model = fit_text_model(documents_df.where("doc_id % 2 = 0"))
    predictions_df = identify_languages(
        extract_document_signals(documents_df.where("doc_id % 2 = 1")), trained_model
    )
    assert (
        predictions_df.join(documents_df, "doc_id")
        .agg(avg(expr("int(language = lang)")))
        .first()[0]
        > 0.98
    )


def test_query_classifies_and_keeps_documents_and_pages(corpus):
    labels = corpus.select(
        "SELECT doc_id, lang FROM documents UNION ALL SELECT -1 - page_id, split_part(url, '/', 4) FROM pages"
    )
    predictions = {row["doc_id"]: row for row in corpus.run(queries.language_id)}
    correct = [
        row
        for row in labels
        if predictions[row["doc_id"]]["language"] == row["lang"]
        and predictions[row["doc_id"]]["kept"]
    ]
    assert len(predictions) == len(labels)
    assert len(correct) > 0.98 * len(labels)


def test_metadata_signals_resolve_ambiguous_text_without_overriding_unambiguous_text(
    spark, model
):
    cases = [
        (EITHER, "de-AT", None, "de"),
        (EITHER, "fr", None, "fr"),
        (EITHER, None, "new.example.de", "de"),
        (EITHER, None, "new.example.fr", "fr"),
        (EITHER, None, "www.bahn.co.zz", "de"),
        (EITHER, None, "www.source.co.zz", "fr"),
        (EITHER, None, "unseen.bahn.co.zz", "de"),
        (EITHER, None, "unseen.source.co.zz", "fr"),
        (FRENCH * 5, "de", "www.bahn.co.zz", "fr"),
        (GERMAN * 5, "fr", "www.source.co.zz", "de"),
        ("Съешь ещё этих мягких булок", "de", None, "und"),
    ]
    host_prior_rows = [
        (GERMAN, None, "WWW.bahn.co.zz"),
        (FRENCH, None, "www.source.co.zz."),
    ] * 20
    predictions = run_language_id(
        spark, model, [case[:3] for case in cases] + host_prior_rows
    )
    assert [row.language for row in predictions[: len(cases)]] == [
        case[3] for case in cases
    ]


def test_prior_is_smoothed_hierarchically_without_double_counting(spark, model):
    rows = [
        (None, None, "a.one.zz"),
        *[(GERMAN * 9, None, "a.one.zz")] * 3,
        *[(FRENCH * 9, None, "b.one.zz")] * 2,
    ]
    rows += [*[(GERMAN * 9, None, "two.zz")] * 4, *[(FRENCH * 9, None, "three.yy")] * 5]
    prior = 1 / 3
    for german_count, total_count in [(0, 5), (4, 4), (0, 2), (3, 3)]:
        prior = (german_count + 10 * prior) / (total_count + 10)
    null_text_row = run_language_id(spark, model, rows)[0]
    assert (
        null_text_row.language,
        null_text_row.confidence,
        null_text_row.has_letters,
    ) == ("de", pytest.approx(prior), False)


def test_extracts_signals_from_html_and_url(spark):
    pages = [
        (
            1,
            "https://user:x@Shop.example.de:8080/fr?q=1",
            "<HTML xml:lang='de-CH'><script>a<b</script><p>Zug&amp;Tal",
        ),
        (
            2,
            "example.fr/x",
            '<meta content="fr" http-equiv="Content-Language"><!-- <p>no --><style>p{}</style>eau',
        ),
        (3, None, None),
        (4, "::", "<script>" * 50_000),
    ]
    signals_df = extract_page_signals(
        make_df(spark, "page_id bigint, url string, html string", pages)
    )
    actual = collect_sorted_values(signals_df, "doc_id", "text", "declared", "host")
    assert [(text.split(), declared, host) for _, text, declared, host in actual] == [
        (["Zug", "Tal"], "de-CH", "Shop.example.de"),
        (["eau"], "fr", "example.fr"),
        ([], "", ""),
        ([], "", ""),
    ]


def test_filter_keeps_only_target_languages(spark, model):
    documents_df = make_documents_df(
        spark, {1: GERMAN, 2: FRENCH, 3: "12 34 !!", 4: "这是另一种语言"}
    )
    assert collect_sorted_values(filter_by_language(documents_df, model), "doc_id") == [
        1,
        2,
    ]
    assert collect_sorted_values(
        filter_by_language(documents_df, model, wanted={"fr"}), "doc_id"
    ) == [2]


@pytest.mark.parametrize("label", ["xx", None])
def test_handles_edge_case_texts_in_dirty_input(spark, label):
    documents_df = make_dirty_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"lang": lit(label), "source": lit(None)}
    )
    ids_with_letters = [
        doc_id
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if any(map(str.isalpha, text or ""))
    ]
    assert (
        collect_sorted_values(
            filter_by_language(documents_df, fit_text_model(documents_df)), "doc_id"
        )
        == ids_with_letters
    )


def test_empty_input_returns_no_rows(spark, model):
    assert run_language_id(spark, model, []) == []
