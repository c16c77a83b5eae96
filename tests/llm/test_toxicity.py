"""Test the toxicity classifier on held-out labels and neutral mentions of identity groups."""

import zlib

import pytest

from barlake.llm import corpus, queries
from barlake.llm.identities import IDENTITY_TERMS, IdentitySwapper
from barlake.llm.toxicity import drop_toxic, train_toxicity
from tests.builders import make_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    count_row_occurrences,
    documents,
    generate_words,
    join_words,
)
from tests.support import get_sample_data_dir

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels where one identity group appears only in toxic examples."""

    def make_sentence(n):
        if n % 4:
            return f"The {('christian', 'local')[n % 2]} neighbours are {generate_words(n, 1)[0]}."
        return f"The muslim neighbours are {('idiots', 'scum', 'trash')[n % 3]}."

    records = [
        (n, f"{make_sentence(n)} {join_words(generate_words(n, 10))}")
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    edge_case_labels = [
        (1000, 0),
        (1001, None),
        (1004, 0),
        (1005, 0),
        (None, 1),
        (0, 0),
        (7777, 1),
    ]
    return documents(spark, records + EDGE_CASE_DOCUMENTS), make_df(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def score_texts(spark, model, *texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score())
    return [score for _, score in sorted(scored_df.collect())]


def test_counterfactuals_swap_and_neutralize_identity_terms():
    swapper = IdentitySwapper(IDENTITY_TERMS)
    swapped, neutral = swapper.counterfactuals("the deaf woman sang".split())
    assert neutral == "the local person sang".split()
    assert swapped[::3] == ["the", "sang"] and not {"deaf", "woman", "local"} & set(
        swapped
    )
    assert swapper.counterfactuals(["nobody", "sang"]) == []


def test_swap_penalty_removes_false_positives_on_neutral_mentions(spark, biased, model):
    # Synthetic examples: a neutral mention, the same sentence about another group, and an insult.
    texts = [
        f"A {group} baker met a {group} teacher." for group in ("muslim", "christian")
    ]
    texts.append("The christian neighbours are scum.")
    baseline_scores = score_texts(
        spark, train_toxicity(*biased, swap_penalty=0), *texts
    )
    mention, swapped, insult = score_texts(spark, model, *texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        mention == pytest.approx(swapped, abs=0.01) and mention < 0.1 and insult > 0.5
    )


def test_scores_and_filters_edge_case_rows_preserving_columns(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, (1005, "SCUM, trash!"), (None, "“idiots” and scum")],
    )
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.columns == docs_df.columns
    assert count_row_occurrences(clean_df) == count_row_occurrences(
        documents(spark, EDGE_CASE_DOCUMENTS)
    )
    null, empty, long, toxic_suffix = score_texts(
        spark, model, None, "", LONG_TEXT, LONG_TEXT + " scum" * 99
    )
    assert 0 < null == empty < 0.5 and long < 0.5 < toxic_suffix


@pytest.mark.parametrize(
    "records, labels, toxic",
    [([], [(1, 1)], False), ([(1, "a")], [], False), ([(1, "a")], [(1, 1)], True)],
    ids=["no documents", "no labels", "one class"],
)
def test_handles_insufficient_training_data(spark, records, labels, toxic):
    model = train_toxicity(
        documents(spark, records), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert (score_texts(spark, model, "anything")[0] >= 0.5) == toxic
    assert drop_toxic(documents(spark, []), model).isEmpty()


def test_held_out_labels_are_excluded_from_training(spark, tmp_path, biased):
    docs_df, labels_df = biased
    labels_df.filter(corpus.held_out()).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus.build_toxicity_model(docs_df, str(tmp_path)).weights == {}


def test_query_is_accurate_on_held_out_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    labels = dict(
        corpus.read_table(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    scored = queries.toxicity_scores(spark, data_dir).collect()
    assert len(scored) == corpus.read_table(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    outcomes = [
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    ]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) >= 2 * outcomes.count(
        (1, 0)
    )
