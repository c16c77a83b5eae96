"""Test that token files exactly match the tokenizer's output for each full document."""

import re
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from barlake.llm import queries
from barlake.llm.corpus import read_table
from barlake.llm.encoding import TextEncoder
from barlake.llm.token_files import load_shard, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_words,
    join_words,
    get_tokenizer_path,
)
from tests.support import rows, get_sample_data_dir

END = 2
PROCESS_STATUS = Path("/proc/self/status")
FRAGMENTS = [*" \n\t  aZ9.,Ġ'é😀\x00", "  ", "'s", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_arbitrary_text(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text())

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [part.tolist() for part in np.split(ids, end_offsets[:-1])]
        assert actual == [encode_text(tokenizer, text) for text in texts]

    assert_encodings_match()


def test_reencodes_words_on_cache_miss(tokenizer, monkeypatch):
    monkeypatch.setattr("barlake.llm.encoding._MAX_REMEMBERED_WORDS", 20)
    encoder = TextEncoder(Path(get_tokenizer_path()).read_text())
    for seed in (1, 2, 1, 3, 2):
        text = join_words(generate_words(seed, 80))
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(
            tokenizer, text
        )


@pytest.mark.skipif(
    not PROCESS_STATUS.exists(), reason="reads the memory in use from /proc"
)
def test_encoders_do_not_leak_memory_in_reused_worker():
    tokenizer_json = Path(get_tokenizer_path()).read_text()
    texts = pa.array([" ".join(str(n**9) for n in range(10_000))])

    def measure_rss_kb_after(num_tasks):
        for _ in range(num_tasks):
            TextEncoder(tokenizer_json).encode(texts)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return int(re.search(r"RssAnon:\s+(\d+)", PROCESS_STATUS.read_text())[1])

    baseline_kb = measure_rss_kb_after(2)
    assert measure_rss_kb_after(10) - baseline_kb < 20_000


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, tokenizer):
    records = [
        *((n, join_words(generate_words(n, n))) for n in reversed(range(200))),
        *EDGE_CASE_DOCUMENTS,
    ]
    output_dir = str(tmp_path / "token files")
    manifest_df = write_token_files(
        documents(spark, records), output_dir, get_tokenizer_path(), END, 30
    )
    actual = rows(
        read_token_files(spark, output_dir), "start", "n_tokens", "doc_id", "ids"
    )
    starts, token_counts, doc_ids, ids = zip(*actual)

    assert list(doc_ids) == [*range(200), *range(1000, 1006), 1005, 1005, None, None]
    assert list(starts) == list(accumulate(token_counts[:-1], initial=0))
    expected = [
        (doc_id, [*encode_text(tokenizer, text), END]) for doc_id, text in records
    ]
    assert sorted(zip(doc_ids, ids), key=str) == sorted(expected, key=str)

    shards = manifest_df.orderBy("shard").collect()
    shard_arrays = [
        np.memmap(f"{output_dir}/{shard.name}.bin", "<u2", "r") for shard in shards
    ]
    assert len(shards) > 3 and np.array_equal(
        np.concatenate(shard_arrays), np.concatenate(ids)
    )
    last_ids, offsets = load_shard(output_dir, shards[-1].name, shards[-1].dtype)
    assert offsets.dtype == "<u8" and offsets[-1] == len(last_ids) == shards[-1].tokens


@pytest.mark.parametrize("shard_tokens", [1, 400])
def test_task_rolls_over_to_new_shard_at_token_limit(
    spark, tmp_path, tokenizer, shard_tokens
):
    records = [
        (n, join_words(generate_words(n, 900 if n == 7 else 20 * (n % 4))))
        for n in range(40)
    ]
    output_dir = str(tmp_path)
    manifest_df = write_token_files(
        documents(spark, records),
        output_dir,
        get_tokenizer_path(),
        END,
        shard_tokens=shard_tokens,
    )
    shards = manifest_df.orderBy("shard").collect()
    assert [shard.shard for shard in shards] == list(range(len(shards)))
    assert [shard.first_doc_id for shard in shards] == [
        shard.first_document for shard in shards
    ]
    for shard in shards:
        _, offsets = load_shard(output_dir, shard.name, shard.dtype)
        assert offsets[-2] < shard_tokens

    ids = [[*encode_text(tokenizer, text), END] for _, text in records]
    expected = list(zip(range(40), accumulate(map(len, ids), initial=0), ids))
    assert (
        rows(read_token_files(spark, output_dir), "doc_id", "start", "ids") == expected
    )


def test_uses_uint32_when_token_ids_exceed_16_bits(spark, tmp_path, tokenizer):
    docs_df = documents(
        spark, [("b", "two"), ("a", None)], "doc_id string, text string"
    )
    manifest_df = write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(), end_id=70_000
    )
    assert set(rows(manifest_df, "dtype")) == {("<u4",)}
    # Simulate an orphan file left by a failed task attempt.
    (tmp_path / "shard-0000000-lost.bin").write_bytes(b"half")
    assert rows(read_token_files(spark, str(tmp_path)), "doc_id", "start", "ids") == [
        ("a", 0, [70_000]),
        ("b", 1, [*encode_text(tokenizer, "two"), 70_000]),
    ]


def test_empty_table_writes_no_documents_and_output_is_not_overwritten(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(), END
    ).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, [(1, "new")]), str(tmp_path), get_tokenizer_path(), END
        )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_on_sample_documents(spark, tokenizer):
    data_dir = get_sample_data_dir("sf0.001")
    expected, start = [], 0
    for doc_id, text in rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array([*encode_text(tokenizer, text), END], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(queries.token_ids(spark, data_dir)) == expected
