"""Table readers for a corpus directory, and settings shared by its queries and pipeline."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from barlake.llm.mixing import Mix, cycle_source_weights, mix_sources
from barlake.llm.token_files import read_token_files, write_token_files
from barlake.llm.toxicity import ToxicityModel, train_toxicity
from barlake.sources.scratch import scratch_path

log = logging.getLogger(__name__)

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)
LABEL_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, assigned by the CRC-32 of ``doc_id``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % LABEL_FOLDS == 0


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir``, excluding the holdout."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~held_out()))


def build_standard_mix(docs: DataFrame) -> Mix:
    """Mix sources with a 150% word budget and at most two epochs, cycling ``SOURCE_WEIGHTS``."""
    return mix_sources(
        docs, cycle_source_weights(docs, SOURCE_WEIGHTS), budget_share=1.5, max_epochs=2
    )


def export_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files to ``folder``, or a new shared scratch directory, and return a summary.

    The files are read back to get each document's ``doc_id``, ``start``, ``n_tokens`` and
    ``ids_crc32`` (the CRC-32 of its token ids as little-endian unsigned 32-bit integers). The
    tokenizer is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(docs, folder, tokenizer_path, END_ID)
    log.info("The token files are in %s", folder)
    return read_token_files(docs.sparkSession, folder, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
