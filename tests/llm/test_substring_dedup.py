"""Test automaton-based substring deduplication against a brute-force sliding-window reference."""

from collections import Counter
from random import Random

import pytest

from barlake.llm import queries
from barlake.llm.corpus import read_table
from barlake.llm.definitions import SUBSTRING_DEDUP_SQL
from barlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_words,
    run_corpus_sql,
    join_words,
)
from tests.support import assert_same_rows, rows, get_sample_data_dir


def reference_dedup(records, window):
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in records
    ]
    min_doc_ids = {}
    for doc_id, words in tokenized:
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            passage = words[start : start + window]
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, words in tokenized:
        removed_indices = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[words[start : start + window]] < doc_id:
                removed_indices.update(range(start, start + window))
        remaining_words = tuple(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), remaining_words


def assert_matches_reference(spark, records, window, **options):
    actual = remove_repeated_passages(
        documents(spark, records), window, **options
    ).collect()
    assert any(0 < row.n_removed < row.n_words for row in actual)
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(row.text.encode().split()))
        for row in actual
    ) == Counter(reference_dedup(records, window))


@pytest.mark.parametrize(
    "window, alphabet", [(1, generate_words(0, 900)), (11, ["a", "aa"])]
)
def test_removes_overlapping_duplicates_across_many_small_shards(
    spark, window, alphabet
):
    rng = Random(window)
    texts = (join_words(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(60))
    records = [(rng.randrange(50), text) for text in texts]
    assert_matches_reference(spark, records, window, shard_bytes=300)


def test_edge_case_rows_and_passages_near_window_length(spark):
    shared = generate_words(1, 120)
    records = [
        (5, join_words(generate_words(2, 30), shared, generate_words(3, 30))),
        (6, join_words(shared[:49], ["then"], shared[60:110])),
        (4, "\n".join(shared[40:100])),
        (7, join_words(shared).upper()),
        (8, join_words(generate_words(4, 60) * 2)),
        *((doc_id, "ha " * 80) for doc_id in (9, 10)),
        *((doc_id, join_words(shared)) for doc_id in (None, 11, 11)),
        *(
            (20 + n, join_words(generate_words(20 + n, n), shared[: 50 + n]))
            for n in range(30)
        ),
        (2000, "before " + LONG_TEXT[-2_000:]),
    ]
    assert_matches_reference(spark, records + EDGE_CASE_DOCUMENTS, 50)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, " x\ty\n\na  b\nc z\n")])
    assert rows(remove_repeated_passages(docs_df, 3), "doc_id", "text", "removed") == [
        (1, "a b c", []),
        (2, " x\ty\n\nz\n", [(2, 5)]),
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.001")
    expected = run_corpus_sql(
        SUBSTRING_DEDUP_SQL, documents=read_table(spark, data_dir, "documents")
    )
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(queries.substring_dedup(spark, data_dir), expected)
