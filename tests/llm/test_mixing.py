"""Test source mixing against hand-computed targets and check proportions throughout the stream."""

import re
from collections import Counter

import pytest

from barlake.llm.corpus import build_standard_mix
from barlake.llm.mixing import cycle_source_weights, mix_sources
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, count_row_occurrences, documents
from tests.support import get_executed_plan, settings

SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = {"B": 100, "a": 2_000, "é": 500, None: 1_400}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def records():
    sources = [
        source for source, size in SOURCE_SIZES.items() for _ in range(size // 10)
    ]
    return [(n, "word " * (5 + n % 2 * 10), source) for n, source in enumerate(sources)]


@pytest.fixture(scope="module")
def mix(spark, records):
    with settings(spark, NO_COALESCE_CONF):
        return build_standard_mix(documents(spark, records, SCHEMA))


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["B", "a", "￿", "😀", None]
    with settings(spark, NO_COALESCE_CONF):
        weights_df = cycle_source_weights(
            make_df(spark, "source string", zip(sources * 2)), (3, 1, 2)
        )
        assert dict(weights_df.collect()) == dict(zip(sources, (3, 1, 2, 3, 1)))


def test_redistributes_excess_until_no_target_exceeds_its_cap(mix):
    # Of the 6,000-word budget, B is capped at 200, then é at 1,000, then null at 2,800.
    targets = {"B": 200, "a": 2_000, "é": 1_000, None: 2_800}
    usage = mix.usage.collect()
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert {row.source: row.source_size for row in usage} == SOURCE_SIZES
    assert all(row.taken == row.size * (1 if row.source == "a" else 2) for row in usage)


def test_every_stream_prefix_has_target_proportions(mix):
    stream = mix.schedule.orderBy("position").collect()
    assert [row.position for row in stream] == list(range(600))
    words_by_source = Counter()
    for row in stream:
        words_by_source[row.source] += row.size
        assert abs(words_by_source["a"] - words_by_source.total() / 3) <= 20
    source_a_ids = [row.doc_id for row in stream if row.source == "a"]
    assert source_a_ids != sorted(source_a_ids)


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, records, mix
):
    rerun = build_standard_mix(
        documents(spark, reversed(records), SCHEMA).repartition(5)
    )
    assert count_row_occurrences(rerun.schedule) == count_row_occurrences(mix.schedule)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(rerun.usage))


def test_edge_case_rows_and_weights(spark):
    records = [(doc_id, text, "odd") for doc_id, text in EDGE_CASE_DOCUMENTS]
    records += [
        (1, "no weight", "unlisted"),
        (2, "zero weight", "muted"),
        (3, "", "empty"),
    ]
    docs_df = documents(spark, records, SCHEMA)
    weights = [
        ("odd", 1.0),
        ("odd", 1.0),
        ("muted", 0.0),
        ("empty", 5.0),
        ("unlisted", None),
    ]
    mix = mix_sources(
        docs_df,
        make_df(spark, "source string, weight double", weights),
        9,
        max_epochs=3,
    )
    sizes = [0, 0, 0, 5, 70_000, 4, 4, 5, 5, 0]
    expected = [
        (doc_id, size, 3 * size)
        for (doc_id, _), size in zip(EDGE_CASE_DOCUMENTS, sizes)
    ]
    expected += [(1, 2, 0), (2, 2, 0), (3, 0, 0)]
    assert count_row_occurrences(mix.usage, "doc_id", "size", "taken") == Counter(
        expected
    )
    assert mix.documents.columns == docs_df.columns
    assert count_row_occurrences(mix.documents, "doc_id", "text") == Counter(
        EDGE_CASE_DOCUMENTS * 3
    )


def test_empty_table_returns_empty_mix(spark):
    mix = build_standard_mix(documents(spark, [], SCHEMA))
    assert mix.usage.isEmpty() and mix.schedule.isEmpty() and mix.documents.isEmpty()
