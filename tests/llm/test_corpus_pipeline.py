"""End-to-end tests on a synthetic corpus: the token files must reflect every pipeline stage."""

from collections import Counter

import corpus_pipeline
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_words, join_words
from tests.support import rows

BENCHMARK_ITEM = generate_words(500, 30)


def run(spark, folder, records, labels):
    tables = {
        "documents": documents(
            spark, records, "doc_id long, text string, source string"
        ),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, join_words(BENCHMARK_ITEM))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return rows(corpus_pipeline.run(spark, str(folder)), "start", "n_tokens", "doc_id")


def test_pipeline_filters_mixes_and_tokenizes_documents(spark, tmp_path):
    clean = [(n, join_words(generate_words(n, 40))) for n in range(2, 100)]
    toxic = [
        (n, join_words(generate_words(n, 40), ["idiot"] * 3)) for n in range(100, 130)
    ]
    duplicates = [(200 + n, text.title()) for n, text in clean[:10]]
    contaminated = [
        (n, join_words(generate_words(n, 90), BENCHMARK_ITEM)) for n in range(300, 305)
    ]
    records = [
        (*row, None)
        for row in clean + toxic + duplicates + contaminated + EDGE_CASE_DOCUMENTS
    ]
    output_rows = run(
        spark, tmp_path, records, [(n, int(n >= 100)) for n in range(120)]
    )

    starts, token_counts, doc_ids = zip(*output_rows)
    assert all(start == sum(token_counts[:index]) for index, start in enumerate(starts))
    occurrences = Counter(doc_ids)
    assert set(occurrences) == {*range(2, 100), 1000, 1003, 1004, 1005, None}
    assert {occurrences[doc_id] for doc_id in range(2, 100)} == {1, 2}


def test_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
