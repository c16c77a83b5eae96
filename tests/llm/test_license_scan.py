"""Test the suffix automaton against brute force, and detection of edited notices in synthetic files."""

import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm import queries
from barlake.llm.corpus import read_table
from barlake.llm.license_scan import scan_licenses
from barlake.llm.license_templates import DEFAULT_TEMPLATES
from barlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_words,
    join_words,
)
from tests.support import rows, get_sample_data_dir

NOTICES = dict(DEFAULT_TEMPLATES)
BASE = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
WORD_LIST_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def scan_texts(spark, *texts):
    scanned = rows(scan_licenses(documents(spark, enumerate(texts))), "doc_id", "spans")
    return [
        [(span.label, span.start, span.end, span.coverage) for span in row[1]]
        for row in scanned
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(WORD_LIST_STRATEGY, max_size=4), WORD_LIST_STRATEGY, st.integers(1, 4))
def test_automaton_finds_exactly_the_maximal_matches(templates, words, min_words):
    expected = []
    for template_id, template in enumerate(templates):
        for start, template_start in product(range(len(words)), range(len(template))):
            word_matches = [
                left == right
                for left, right in zip(words[start:], template[template_start:])
            ]
            length = [*word_matches, False].index(False)
            extends_left = (
                start
                and template_start
                and words[start - 1] == template[template_start - 1]
            )
            if length >= min(min_words, len(template)) and not extends_left:
                expected.append((template_id, start, template_start, length))
    assert SuffixAutomaton(templates, min_words).maximal_matches(words) == expected


def test_matches_are_chained_across_edits_but_not_across_long_gaps(spark):
    mit = re.findall(r"\w+", NOTICES["mit"])
    edited = join_words(["intro"], mit[:20], ["Acme", "Ltd"], mit[21:50], mit[55:])
    fragmented = join_words(
        mit[:30], generate_words(1, 30), mit[30:60], generate_words(2, 30), mit[60:]
    )
    num_words = len(mit)
    assert scan_texts(spark, edited, fragmented, "\n# ".join(mit * 2)) == [
        [("mit", 1, num_words - 3, (num_words - 6) / num_words)],
        [],
        [("mit", 0, num_words, 1), ("mit", num_words, 2 * num_words, 1)],
    ]


def test_selects_best_match_among_similar_licenses(spark):
    labels = ["bsd-2-clause", "bsd-3-clause", "gpl", "lgpl", "agpl"]
    actual = scan_texts(spark, *(NOTICES[label] for label in labels))
    assert [{span[0] for span in spans} for spans in actual] == [
        {label} for label in labels
    ]


def test_license_names_match_whole_words_at_any_offset(spark):
    texts = [
        f"{LONG_TEXT} (CC_BY-nc)",
        "submit license, mit licenses, mit license, émit license",
    ]
    assert scan_texts(spark, *texts) == [
        [("cc-by", 70_000, 70_002, 1), ("cc-by-nc", 70_000, 70_003, 1)],
        [],
    ]


def test_edge_case_rows_and_empty_table(spark):
    actual = scan_licenses(documents(spark, EDGE_CASE_DOCUMENTS)).collect()
    word_counts = [0, 0, 0, 5, 70_000, 4, 4, 5, 5, 0]
    assert actual == [
        (doc_id, count, [])
        for (doc_id, _), count in zip(EDGE_CASE_DOCUMENTS, word_counts)
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_finds_all_base_phrase_matches_in_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    actual = rows(queries.license_scan(spark, data_dir))
    for (doc_id, text), (*base_fields, labels, score) in zip(docs, actual, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        padded_text = f" {' '.join(words)} "
        matches = [
            (padded_text.count(" ", 0, match.start()), label)
            for label, phrase in BASE.items()
            for match in re.finditer(f"(?= {phrase} )", padded_text)
        ]
        starts = [start for start, _ in matches]
        base_labels = {label for _, label in matches}
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert base_fields == [
            doc_id,
            len(words),
            len(matches),
            first,
            last,
            ",".join(sorted(base_labels)),
        ]
        assert base_labels <= set(labels.split(",")) and score == bool(labels)
    assert {row[5] for row in actual} >= set(BASE)
