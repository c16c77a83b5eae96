"""Queries that run each operator on a corpus directory's full tables and summarize the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from barlake.llm import corpus
from barlake.llm.chat import format_conversations, extract_loss_span_texts, parse_turns
from barlake.llm.corpus import read_table
from barlake.llm.decontamination import flag_contaminated
from barlake.llm.embedding_dedup import cluster_embeddings
from barlake.llm.license_scan import scan_licenses
from barlake.llm.license_templates import BASE_TEMPLATES
from barlake.llm.secret_scan import BASE_RULES, SecretLedger
from barlake.llm.simhash import cluster_by_simhash
from barlake.llm.substring_dedup import remove_repeated_passages
from barlake.sources.scratch import scratch_path


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export documents to token files and return each document's location, length and checksum."""
    return corpus.export_tokens(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources and return each document's size, source target and sampled word count."""
    return corpus.build_standard_mix(read_table(spark, data_dir, "documents")).usage


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.93."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.93)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model trained without the ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    score = corpus.build_toxicity_model(docs, data_dir).score()
    scored = docs.select(
        "doc_id", corpus.held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences found in an earlier document and hash the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item and report the match location."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents with a new ledger, then count and hash the spans found by the base rules.

    ``spans`` lists the findings of all rules as ``kind:start:end``.
    """
    ledger = SecretLedger(spark, scratch_path(spark, "ledger"))
    scanned = ledger.scan(read_table(spark, data_dir, "documents"), location=["doc_id"])
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Format an event log, parse it back, and hash each conversation's turns and loss span text.

    Hashing requires collecting each conversation into one row; formatting alone does not.
    """
    text = col("text")
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    part = struct(
        col("part").isNull(),
        "part",
        array_join(lines, "").alias("lines"),
        array_join(extract_loss_span_texts(text, col("loss_spans")), "").alias(
            "masked"
        ),
    )
    conversations = (
        format_conversations(events)
        .withColumn("turns", parse_turns(text))
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length(text)).alias("formatted_chars"),
            sort_array(collect_list(part)).alias("parts"),
        )
    )
    loss_text = array_join("parts.masked", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.lines", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licences and report where the four base templates match.

    ``score`` is the document's highest coverage of any template.
    """
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_TEMPLATES))

    def format_labels(spans_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{spans_col}.label")), ",")

    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 4-word shingles, linking pairs within Hamming distance 4."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=4, radius=4
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
