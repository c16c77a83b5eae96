"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize.

``sf_dir`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every stage but
the last returns rows of its input with all columns preserved, regardless of their names. Null text
is treated as empty, and empty input produces empty output. See the operators for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from barlake.llm import corpus
from barlake.llm.decontamination import drop_contaminated
from barlake.llm.documents import configure_arrow_batch_size
from barlake.llm.simhash import drop_near_duplicates
from barlake.llm.toxicity import drop_toxic
from barlake.sources.scratch import (
    scratch_path,
    short_lived_intermediates,
    short_lived_shuffles,
    write_and_read,
)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity model trained on the labels.

    Each row is scored only on its full text, so duplicates and null ids get no special handling.
    If there are no usable labels, all rows are kept.
    """
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, corpus.build_toxicity_model(docs, sf_dir))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Identical rows count as duplicates, and all texts without words form one cluster. Null ids
    sort last, and ties are broken by text hash.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains an exact or edited copy of a benchmark item.

    Duplicate rows are kept or dropped together. A clean document is kept even if its id is null
    or shared with a contaminated one.
    """
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, corpus.read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the source mix, returning each at most twice.

    A null source is treated as a separate source. Duplicate rows and rows with null ids count as
    separate documents, and ties are broken by hash.
    """
    return corpus.build_standard_mix(docs).documents


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, to token files and return each row's location.

    Null ids sort last, and ties are broken by text hash.
    """
    configure_arrow_batch_size(spark)
    return corpus.export_tokens(docs)


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each output for the next stage."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with short_lived_intermediates(spark), short_lived_shuffles(spark):
            docs = write_and_read(stage(spark, docs, sf_dir), scratch_path(spark, name))
    return docs
