"""Test detection of injected synthetic benchmark items, and alignment against Smith-Waterman."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm import queries
from barlake.llm.alignment import local_alignment
from barlake.llm.corpus import read_table
from barlake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    count_row_occurrences,
    documents,
    generate_words,
    join_words,
)
from tests.support import rows, get_sample_data_dir

ITEMS_SCHEMA = "item_id long, text string"
ITEM = generate_words(1, 40)
SHORT_ITEM = generate_words(2, 5)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, join_words(ITEM)),
        (1, join_words(ITEM)),
        (None, join_words(SHORT_ITEM)),
    ]
    return documents(spark, [*items, (3, None), (4, ""), (5, "same row")], ITEMS_SCHEMA)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in product(range(len(item)), range(len(passage))):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=20).map(np.array)] * 2)
def test_alignment_returns_optimal_score_and_matching_span(item, passage):
    score, start, end = local_alignment(item, passage)
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_locates_exact_and_fuzzy_matches(spark, benchmark):
    reworded = ["other" if index % 5 == 3 else word for index, word in enumerate(ITEM)]
    records = [
        (1, join_words(generate_words(3, 7), ITEM, generate_words(4, 200), ITEM)),
        (2, " — ".join(ITEM).upper()),
        (3, join_words(generate_words(5, 100), reworded)),
        (4, join_words(ITEM[:20], generate_words(6, 8), ITEM[20:])),
        (5, join_words(ITEM[:15], ITEM[19:])),
        (6, f"{LONG_TEXT} {join_words(ITEM)}"),
        *[(None, join_words(SHORT_ITEM))] * 2,
        # Not enough overlap to match: a short excerpt, reversed words, and most of a short item.
        (7, join_words(ITEM[:12])),
        (8, join_words(ITEM[::-1])),
        (9, join_words(SHORT_ITEM[:4])),
    ]
    assert rows(
        find_contamination(documents(spark, records + EDGE_CASE_DOCUMENTS), benchmark)
    ) == [
        (None, None, 1, 0, 5),
        (1, 1, 1, 7, 47),
        (2, 1, 1, 0, 40),
        (3, 1, (32 * 2 - 8) / 80, 100, 140),
        (4, 1, (40 * 2 - 8) / 80, 0, 48),
        (5, 1, (36 * 2 - 4) / 80, 0, 36),
        (6, 1, 1, 70_000, 70_040),
    ]


def test_drops_only_contaminated_rows_when_item_is_in_most_documents(spark, benchmark):
    contaminated = [
        (doc_id, join_words(generate_words(9, 3), ITEM))
        for doc_id in [*range(100), 1005, None]
    ]
    docs_df = documents(spark, contaminated + EDGE_CASE_DOCUMENTS)
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert count_row_occurrences(clean_df) == count_row_occurrences(
        documents(spark, EDGE_CASE_DOCUMENTS)
    )


def test_empty_tables(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).isEmpty()
    flags_df = flag_contaminated(
        documents(spark, [(1, "a b c")] * 2), documents(spark, [], ITEMS_SCHEMA)
    )
    assert rows(flags_df) == [(1, False, 0, 0.0, None, None, None)] * 2


def test_query_flags_only_sample_documents_containing_benchmark_items(spark):
    data_dir = get_sample_data_dir("sf0.001")
    items = [text for (text,) in rows(read_table(spark, data_dir, "benchmark"), "text")]
    docs = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    actual = rows(
        queries.benchmark_decontamination(spark, data_dir), "doc_id", "contaminated"
    )
    assert actual == expected and any(flag for _, flag in actual)
