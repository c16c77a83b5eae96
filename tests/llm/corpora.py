"""Small synthetic corpora and shared helpers for the LLM tests."""

import os
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "key row node size score start end words spans copies findings blob weight label part toxic a.b"
).split()


def generate_words(seed: int, length: int) -> list[str]:
    """Generate seeded random words. Different seeds overlap only by chance."""
    rng = Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéñ"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(length)]


def join_words(*word_lists: Sequence[str]) -> str:
    """Join lists of words into one space-separated string."""
    return " ".join(word for words in word_lists for word in words)


LONG_TEXT = join_words(generate_words(99_999, 70_000))

# Null and duplicate IDs, duplicate rows, and null, blank, non-ASCII or very long texts.
EDGE_CASE_DOCUMENTS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\r\n\x0b\x0c "),
    (1003, "Ünï code 😀 漢字 İ\x00\x1f end"),
    (1004, LONG_TEXT),
    (1005, "the same row twice"),
    (1005, "the same row twice"),
    (1005, "another text under that id"),
    (None, "a text without an id"),
    (None, None),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    extra_columns = (
        lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_columns)


def documents(
    spark: SparkSession,
    records: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns with clashing names."""
    return with_clashing_columns(make_df(spark, schema, records).coalesce(3))


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally restricted to ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def reference_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in ``range(num_nodes)``."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for member in merged:
                components[member] = merged
    return components


def least(values: Iterable[Hashable]) -> Hashable:
    """Return the minimum non-null value, or None if there is none."""
    return min((value for value in values if value is not None), default=None)


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    """Return the path of a public tokenizer file in ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)


def run_corpus_sql(query: str, **tables: DataFrame) -> pa.Table:
    """Run a DuckDB SQL query over small DataFrames."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()
