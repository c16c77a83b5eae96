"""Mix sources to target weights by weighted fair queueing, using only DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from barlake.llm.documents import document_key, repeat_documents, word_count
from barlake.llm.totals import with_running_totals
from barlake.operators.relational import broadcast_if_small
from barlake.sources.scratch import materialize


@dataclass(frozen=True)
class Mix:
    """The output DataFrames of ``mix_sources``.

    ``schedule`` has one row per sampled copy: its zero-based ``position`` in the mixed stream,
    ``doc_id``, ``source``, ``epoch``, ``size`` and virtual ``finish`` time.
    ``usage`` has one row per input row: ``doc_id``, ``size``, ``source_size``, the source's
    ``target``, ``taken`` (total size across sampled copies), ``copies`` and ``source``.
    ``documents`` holds the input rows with all their columns, repeated once per sampled copy.
    """

    schedule: DataFrame
    usage: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Sample ``budget_share`` times the size of ``docs``, weighted by ``(source, weight)`` rows.

    A source's target is capped at ``max_epochs`` times its size; any shortfall is redistributed to
    the other sources by weight. Each source queues its documents once per epoch, in hash order. A
    copy's virtual finish time is the source's cumulative size divided by its target. All copies are
    range-sorted by that time and truncated at the budget, so every prefix of the stream has the
    target proportions, to within one document per source. ``size`` defaults to the word count.

    A null source is treated as its own source. A null text or size counts as 0. Sources without a
    positive weight are not sampled, and multiple weights for a source are summed. Duplicate rows
    and rows with a null id count as separate documents. Ties are broken by hash, so the result is
    deterministic regardless of partitioning. Empty input produces an empty mix. Other columns do
    not affect sampling.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "A mix needs at least one epoch and a budget that is not negative."
        )
    key = document_key("source")
    doc_sizes = docs.select(
        key,
        _null_safe_source_key(),
        coalesce(word_count() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = materialize(_get_source_sizes_and_weights(doc_sizes, weights), "sources")
    source_count, total_size = sources.agg(count("*"), F.sum("source_size")).first()
    budget = budget_share * (total_size or 0)
    sources = sources.withColumn("target", _target_size(sources, budget, max_epochs))
    docs_with_targets = doc_sizes.join(
        broadcast_if_small(sources, source_count), "queue"
    )

    sampled = _interleave_sources(docs_with_targets, max_epochs, seed).filter(
        col("spent") <= budget
    )
    copies = count("*").alias("copies")
    usage = docs_with_targets.join(
        sampled.groupBy("row").agg(copies), "row", "left"
    ).fillna(0, ["copies"])
    return Mix(
        schedule=sampled.select(
            (col("place") - 1).alias("position"),
            *("key.doc_id", "queue.source", "epoch", "size", "finish"),
        ),
        usage=usage.select(
            *("key.doc_id", "size", "source_size", "target"),
            (col("size") * col("copies")).alias("taken"),
            *("copies", "queue.source"),
        ),
        documents=repeat_documents(docs, key, sampled.groupBy("key").agg(copies)),
    )


def cycle_source_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning the weights in ``cycle`` round-robin.

    Sources are ordered by code point, with nulls last.
    """
    ranked = with_running_totals(
        docs.select("source").distinct(), [asc_nulls_last("source")], {"place": lit(1)}
    )
    weight_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select("source", get(lit(list(cycle)), weight_index).alias("weight"))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("queue")


def _get_source_sizes_and_weights(
    doc_sizes: DataFrame, weights: DataFrame
) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    return (
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy(_null_safe_source_key()).agg(
                F.sum(weight).alias("weight")
            ),
            "queue",
            "left",
        )
        .fillna(0.0, ["weight"])
    )


def _target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's target size by weighted max-min fair allocation.

    The size per unit of weight grows until the budget is allocated or every source is capped.
    """
    max_size = col("source_size") * max_epochs
    weight = col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = max_size <= size_per_weight * weight
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_size) / uncapped_weight <= size_per_weight
        ):
            return least(max_size.cast("double"), size_per_weight * weight)
        size_per_weight = (budget - capped_size) / uncapped_weight


def _interleave_sources(
    docs_with_targets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return each candidate copy with its position (``place``) and cumulative size (``spent``)."""
    candidates = (
        docs_with_targets.filter(col("target") > 0)
        .select("key", "queue", "size", "row", "target")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("lot", xxhash64("key", "epoch", lit(seed)))
    )
    sort_keys = ["epoch", "lot", "row"]
    queued = with_running_totals(
        candidates, sort_keys, {"served": col("size")}, within=["queue"]
    )
    with_finish_time = queued.withColumn("finish", col("served") / col("target")).drop(
        "served", "target"
    )
    return with_running_totals(
        with_finish_time,
        ["finish", *sort_keys],
        {"spent": col("size"), "place": lit(1)},
    )
