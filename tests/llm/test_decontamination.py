"""Test benchmark contamination detection by inserting items into documents. The questions here are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from logsieve.llm import decontamination, queries
from logsieve.llm.decontamination import find_leaks, flag_contaminated
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    random_text,
    make_dirty_documents_df,
    with_clashing_columns,
)
from tests.support import collect_sorted_values

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{0} walks {1} {2} to school and {3} walks {4} {5}. How many more {6} does {7} walk than {8}?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", 12, "miles", "Bob", 5, "miles", "miles", "Alice", "Bob"
)
REPARAMETERISED_ITEM = QUESTION_TEMPLATE.format(
    "Mary Ann",
    "1,250.5",
    "km",
    "Ñuño",
    "one",
    "kilometre",
    "kilometers",
    "Mary Ann",
    "Ñuño",
)


def get_contamination_flags(spark, passages, items=((1, BENCHMARK_ITEM),)):
    texts = {
        doc_id: f"{random_text(30, doc_id)}\n{passage} {random_text(30, doc_id + 99)}"
        for doc_id, passage in enumerate(passages)
    }
    flagged_df = flag_contaminated(
        make_documents_df(spark, texts), make_df(spark, ITEM_SCHEMA, items)
    )
    return [
        tuple(flags)
        for _, *flags in collect_sorted_values(
            flagged_df, "doc_id", "contaminated", "reparameterised"
        )
    ]


def test_query_flags_only_contaminated_documents(corpus, corpus_texts):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(8))))

    item_ngrams = {
        row["item_id"]: extract_ngrams(row["text"])
        for row in corpus.select("FROM benchmark")
    }
    rows = corpus.run(queries.benchmark_contamination)
    assert len(rows) == len(corpus_texts)
    assert any(row["contaminated"] for row in rows)
    for row in rows:
        doc_ngrams = extract_ngrams(corpus_texts[row["doc_id"]])
        contained_ids = {key for key in item_ngrams if item_ngrams[key] <= doc_ngrams}
        overlapping_ids = {key for key in item_ngrams if item_ngrams[key] & doc_ngrams}
        assert contained_ids <= set(row["item_ids"]) <= overlapping_ids


def test_matching_ignores_case_whitespace_and_punctuation(spark):
    variants = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower(),
        BENCHMARK_ITEM.title(),
        BENCHMARK_ITEM.replace(" ", " |\n"),
        " ".join(BENCHMARK_ITEM.split()[4:]),
    ]
    assert get_contamination_flags(spark, variants) == [(True, False)] * len(variants)


def test_detects_items_with_different_numbers_names_and_units(spark):
    second_variant = QUESTION_TEMPLATE.format(
        "Zoe", 3, "feet", "Yan", 2, "ft", "feet", "Zoe", "Yan"
    )
    assert (
        get_contamination_flags(
            spark, [REPARAMETERISED_ITEM, f"{REPARAMETERISED_ITEM} {second_variant}"]
        )
        == [(True, True)] * 2
    )


def test_inconsistent_template_slots_and_short_fragments_are_not_flagged(spark):
    inconsistent_item = QUESTION_TEMPLATE.format(
        "Zoe", 3, "hours", "Yan", 2, "grams", "euros", "Max", "Eve"
    )
    assert (
        get_contamination_flags(
            spark,
            [
                inconsistent_item,
                " ".join(BENCHMARK_ITEM.split()[:8]),
                "Zoe walks 3 miles.",
            ],
        )
        == [(False, False)] * 3
    )


def test_flags_long_verbatim_overlap_regardless_of_item_length(spark):
    words = random_text(200, -1).split()
    assert get_contamination_flags(
        spark,
        [" ".join(words[50:63]), " ".join(words[50:62])],
        [(1, " ".join(words[30:]))],
    ) == [
        (True, False),
        (False, False),
    ]


def test_short_items_require_full_match_and_trivial_items_are_ignored(spark):
    items = [
        (1, "is the große moon cheese"),
        (2, "Yes"),
        (3, "1 2 3 4 5 6 7"),
        (4, None),
        (5, ""),
    ]
    passages = [
        "Is the GROSSE moon cheese?",
        "is the große moon rock",
        "Yes",
        "9 8 7 6 5 4 3",
    ]
    assert [
        contaminated
        for contaminated, _ in get_contamination_flags(spark, passages, items)
    ] == [True, False, False, False]


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    phrase = "which of the following is the best answer to this"
    original_hits = decontamination._hits
    join_row_counts = []

    def spy_on_hits(*args):
        hits_df = original_hits(*args)
        join_row_counts.append(hits_df.count())
        return hits_df

    monkeypatch.setattr(decontamination, "_hits", spy_on_hits)
    items_df = make_df(
        spark,
        ITEM_SCHEMA,
        [(item_id, f"{phrase} {random_text(14, item_id)}") for item_id in range(300)],
    )
    texts = {
        doc_id: f"{random_text(5, 1_000 + doc_id)} {phrase} {random_text(5, 2_000 + doc_id)}"
        for doc_id in range(300)
    }
    texts[5] = f"{phrase} {random_text(2, 7)}"
    assert collect_sorted_values(
        find_leaks(make_documents_df(spark, texts), items_df),
        "doc_id",
        "item_id",
        "share",
    ) == [(5, 7, 0.5)]
    assert join_row_counts[0] < 1_000


def test_skipping_frequent_ngrams_preserves_all_leaks(spark, monkeypatch):
    rng = random.Random(0)
    phrases = [random_text(rng.randint(3, 14), seed) for seed in range(12)] + [
        BENCHMARK_ITEM
    ]

    def make_random_rows(count):
        return [
            (row_id, " ".join(rng.choices(phrases, k=rng.randint(1, 4))))
            for row_id in range(count)
        ]

    input_dfs = make_documents_df(spark, make_random_rows(100)), make_df(
        spark, ITEM_SCHEMA, make_random_rows(60)
    )
    leaks = collect_sorted_values(
        find_leaks(*input_dfs), "doc_id", "item_id", "share", "verbatim", "consistency"
    )
    monkeypatch.setattr(
        decontamination,
        "_mark_leading",
        lambda items, _: items.withColumn("leading", lit(True)),
    )
    assert len(leaks) > 100
    assert leaks == collect_sorted_values(
        find_leaks(*input_dfs), "doc_id", "item_id", "share", "verbatim", "consistency"
    )


def test_matches_do_not_cross_document_boundaries(spark):
    documents_df = make_documents_df(
        spark, {1: "is the moon", 2: "made of cheese"}
    ).coalesce(1)
    assert (
        find_leaks(
            documents_df,
            make_df(spark, ITEM_SCHEMA, [(1, "is the moon made of cheese")]),
        ).collect()
        == []
    )


def test_handles_edge_case_texts_and_items_in_dirty_input(spark):
    suffix = " ".join(EDGE_CASE_TEXTS[5].split()[-20:])
    items = [
        (7, suffix),
        (7, suffix),
        (7, BENCHMARK_ITEM),
        (None, EDGE_CASE_TEXTS[10]),
        (8, None),
    ]
    benchmark_df = with_clashing_columns(make_df(spark, ITEM_SCHEMA, items))
    flagged_df = flag_contaminated(
        make_dirty_documents_df(spark, EDGE_CASE_TEXTS), benchmark_df
    )
    leaks = {-(2**63): [], 5: [7], 6: [7], 7: [7], 10: [], 2**63 - 1: []}
    expected = [
        (doc_id, doc_id in leaks, leaks.get(doc_id, [])) for doc_id in EDGE_CASE_TEXTS
    ]
    assert (
        collect_sorted_values(flagged_df, "doc_id", "contaminated", "item_ids")
        == expected
    )


def test_handles_empty_inputs(spark):
    assert get_contamination_flags(spark, []) == []
    assert get_contamination_flags(spark, [BENCHMARK_ITEM], items=[]) == [
        (False, False)
    ]
