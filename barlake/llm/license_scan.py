"""Detect licence names and notices, including edited ones, by chaining long template matches."""

from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from barlake.llm.documents import FOLD_ASCII, iter_utf8_bytes, sanitized_text
from barlake.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from barlake.llm.suffix_automaton import SuffixAutomaton

# Cap the automaton's size because it is serialized with every task.
_MAX_TEMPLATE_WORDS = 200_000

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "coverage": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


class _MatchChain(NamedTuple):
    """A sequence of matches that occur in the same order in a text and a template."""

    covered: int
    start: int
    end: int
    template_end: int
    template: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return ``(doc_id, n_words, spans)`` for each row of ``docs``, in one pass without a shuffle.

    Words are runs of case-insensitive ASCII letters, digits and non-ASCII characters. Each text is
    scanned with a single suffix automaton of all templates for matches of at least ``min_match``
    words. Matches in template order and at most ``max_gap`` words apart are chained. A chain
    covering at least ``min_coverage`` of its template becomes a span with zero-based word offsets
    ``start`` and ``end`` (exclusive), the ``template`` index, its ``label`` and the ``coverage``.

    Templates of up to ``min_match`` words are treated as licence names: they must match in full,
    and every occurrence is reported. When spans of longer templates overlap, the one with the
    highest count of matched minus unmatched words is kept, with ties going to the earlier template.

    Null or empty texts have no words or spans. Null ids and duplicate rows are preserved.
    Empty input produces an empty result, and extra columns are ignored.
    """
    template_words = [_words(template.text.encode()) for template in templates]
    sizes = list(map(len, template_words))
    labels = [template.label for template in templates]
    if min_match < 1 or sum(sizes) > _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"A match needs a word, and templates may have {_MAX_TEMPLATE_WORDS}."
        )
    automaton = SuffixAutomaton(template_words, min_match)

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = _words(text)
        chains = [
            chain
            for _, matches in groupby(automaton.maximal_matches(words), itemgetter(0))
            for chain in _build_match_chains(matches, max_gap)
            if chain.covered >= min_coverage * sizes[chain.template]
        ]
        names = [chain for chain in chains if sizes[chain.template] <= min_match]
        notices = [chain for chain in chains if sizes[chain.template] > min_match]
        return len(words), sorted(
            (start, end, template, labels[template], covered / sizes[template])
            for covered, start, end, _, template in names
            + _select_non_overlapping_chains(notices, sizes)
        )

    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(scan_text, iter_utf8_bytes(texts)), _SCAN_RESULT_TYPE)

    scan_result = arrow_udf(scan_texts, from_arrow_type(_SCAN_RESULT_TYPE))(
        sanitized_text()
    )
    return docs.select("doc_id", scan_result.alias("found")).select("doc_id", "found.*")


def _words(text: bytes) -> list[bytes]:
    return text.translate(FOLD_ASCII).split()


def _build_match_chains(
    matches: Iterable[tuple[int, int, int, int]], max_gap: int
) -> list[_MatchChain]:
    """Return the best chain per start offset, given one template's matches in text order."""
    active_chains: list[_MatchChain] = []
    best_by_start: dict[int, _MatchChain] = {}
    for template, start, template_start, length in matches:
        end = start + length
        template_end = template_start + length
        active_chains = [
            previous for previous in active_chains if start - previous.end <= max_gap
        ]
        chain = _MatchChain(length, start, end, template_end, template)
        for previous in active_chains:
            gain = min(length, end - previous.end, template_end - previous.template_end)
            if gain > 0 and previous.covered + gain > chain.covered:
                chain = chain._replace(
                    covered=previous.covered + gain, start=previous.start
                )
        active_chains.append(chain)
        if (
            chain.start not in best_by_start
            or chain.covered > best_by_start[chain.start].covered
        ):
            best_by_start[chain.start] = chain
    return list(best_by_start.values())


def _select_non_overlapping_chains(
    chains: list[_MatchChain], sizes: list[int]
) -> list[_MatchChain]:
    def sort_key(chain: _MatchChain) -> tuple[int, int]:
        return sizes[chain.template] - 2 * chain.covered, chain.template

    selected, covered_positions = [], set()
    for chain in sorted(chains, key=sort_key):
        if covered_positions.isdisjoint(span := range(chain.start, chain.end)):
            covered_positions.update(span)
            selected.append(chain)
    return selected
