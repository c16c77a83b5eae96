"""A toxicity classifier that uses counterfactual logit pairing to reduce identity-term bias."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    create_map,
    exp,
    lit,
    log,
    udf,
    xxhash64,
)

from barlake.llm.documents import tokenize_words, sanitized_text
from barlake.llm.identities import IDENTITY_TERMS, IdentitySwapper
from barlake.sources.scratch import materialize, short_lived_intermediates

_STEM_LETTERS = 5
_SENTENCE_END = re.compile(r"[.!?\n]+")

# Critical value of the G-test at p = 0.01.
_MIN_SIGNIFICANCE = 6.63

# The constant bias feature is large so that the ridge penalty barely affects the intercept.
_BIAS_FEATURE_VALUE = 10.0

# Default logit when there is no training data, equivalent to a probability of about 5%.
_UNTRAINED_LOGIT = -3.0

_EXAMPLES_PER_TASK = 10_000
_EXAMPLE_SCHEMA = "features map<int, double>, label double, weight double"
_EXAMPLE_ARROW_SCHEMA = pa.schema(
    {
        "features": pa.map_(pa.int32(), pa.float64()),
        "label": pa.float64(),
        "weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose logit is the intercept plus a length-normalised sum of term weights.

    A term is a lower-case word, or the stem of a long word followed by a hyphen.
    """

    weights: dict[str, float]
    intercept: float

    def score(self) -> Column:
        """Return the document-level toxicity probability, using only the ``text`` column.

        Null or empty text is scored using only the intercept.
        """

        def compute_logits(texts: pa.Array) -> pa.Array:
            return pa.array(map(self._logit, tokenize_words(texts)), pa.float64())

        return 1 / (1 + exp(-arrow_udf(compute_logits, "double")(sanitized_text())))

    def _logit(self, words: list[str]) -> float:
        total = sum(map(self.weights.get, _extract_terms(words), repeat(0.0)))
        return self.intercept + total * _length_scale(words)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    swap_penalty: float = 5.0,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    l2_penalty: float = 0.3,
) -> ToxicityModel:
    """Train a toxicity classifier on ``docs`` using ``(doc_id, toxic)`` labels.

    Up to ``max_examples`` labelled ids are sampled by hash. Document frequencies are computed for
    each term and class, and the ``max_terms`` terms most significantly associated with toxicity
    become the features of a distributed logistic regression.

    Each labelled sentence that mentions an identity group gets counterfactuals with that group
    swapped and removed. A logit difference of ``d`` adds ``swap_penalty * 2 * log(cosh(d / 2))`` to
    the loss, so that mentions of frequently targeted groups do not become predictors of toxicity.

    Null labels, null ids and labels without a document are ignored. An id with multiple labels is
    toxic if any is positive. Documents are not deduplicated, and null text is treated as empty.
    With no training examples, every text scores about 0.05. Other columns are ignored.
    """
    with short_lived_intermediates(docs.sparkSession):
        sampled_labels = materialize(
            _sample_labelled_documents(docs, labels, max_examples), "labels"
        )
        if sampled_labels.isEmpty():
            return ToxicityModel({}, _UNTRAINED_LOGIT)
        labelled_docs = docs.select("doc_id", sanitized_text()).join(
            broadcast(sampled_labels), "doc_id"
        )
        log_ratios = _select_discriminative_terms(labelled_docs, max_terms)
        build_examples = partial(
            _build_training_examples,
            vocabulary={
                term: (index, value)
                for index, (term, value) in enumerate(log_ratios.items())
            },
            swapper=IdentitySwapper(identity_terms),
            swap_penalty=swap_penalty,
        )
        examples = materialize(
            labelled_docs.mapInArrow(build_examples, _EXAMPLE_SCHEMA), "examples"
        )
        *coefs, bias_coef = _fit(examples, len(log_ratios) + 1, l2_penalty)
    weights = {
        term: coef * value for (term, value), coef in zip(log_ratios.items(), coefs)
    }
    return ToxicityModel(weights, bias_coef * _BIAS_FEATURE_VALUE)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``. Preserves all columns and requires no shuffle."""
    return docs.filter(model.score() < threshold)


def _extract_terms(words: list[str]) -> list[str]:
    return words + [
        word[:_STEM_LETTERS] + "-" for word in words if len(word) > _STEM_LETTERS
    ]


def _length_scale(words: list[str]) -> float:
    """Return a scale factor (1 at 50 words) that roughly offsets chance matches in long texts."""
    return 10 / math.sqrt(len(words) + 50)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    return (
        labels.select("doc_id", (col("toxic").cast("double") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )


def _select_discriminative_terms(
    labelled_docs: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return terms associated with toxicity, mapped to their smoothed log-likelihood ratios."""
    counts = (
        labelled_docs.mapInArrow(_count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    counts = materialize(counts, "term-counts")
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return {}
    toxic_share = total_toxic / (total_toxic + total_clean)
    toxic, clean = col("toxic"), col("clean")

    def g_test_component(count: Column, expected_share: float) -> Column:
        return coalesce(count * log(count / (toxic + clean) / expected_share), lit(0.0))

    g_statistic = 2 * (
        g_test_component(toxic, toxic_share) + g_test_component(clean, 1 - toxic_share)
    )
    top_terms = (
        counts.filter(
            (toxic > toxic_share * (toxic + clean)) & (g_statistic >= _MIN_SIGNIFICANCE)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .select(
            "term", log((toxic / toxic_share + 1) / (clean / (1 - toxic_share) + 1))
        )
    )
    return dict(top_terms.collect())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (True, False):
            doc_freqs: Counter[str] = Counter()
            class_mask = batch["toxic"].to_numpy(zero_copy_only=False) == is_toxic
            for words in tokenize_words(batch["text"].filter(class_mask)):
                doc_freqs.update(set(_extract_terms(words)))
            counts = pa.array(doc_freqs.values(), pa.int64())
            zeros = pa.repeat(0, len(doc_freqs))
            yield pa.record_batch(
                {
                    "term": pa.array(doc_freqs.keys(), pa.string()),
                    "toxic": counts if is_toxic else zeros,
                    "clean": zeros if is_toxic else counts,
                }
            )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
    vocabulary: dict[str, tuple[int, float]],
    swapper: IdentitySwapper,
    swap_penalty: float,
) -> Iterator[pa.RecordBatch]:
    """Yield one training row per text and two per sentence-level identity swap.

    Both swap rows hold the feature delta caused by the swap, with opposite labels. Their logistic
    losses sum to the swap penalty, so a standard solver minimises it with the classification loss.
    """

    def build_features(counts: Counter[str], words: list[str]) -> dict[int, float]:
        scale = _length_scale(words)
        entries = (
            (counts[term], *vocabulary[term])
            for term in counts.keys() & vocabulary.keys()
        )
        return {
            index: count * value * scale for count, index, value in entries if count
        }

    def iter_swap_deltas(text: str) -> Iterator[dict[int, float]]:
        for sentence in tokenize_words(pa.array(_SENTENCE_END.split(text))):
            for swapped in swapper.counterfactuals(sentence):
                count_diff = Counter(_extract_terms(sentence))
                count_diff.subtract(_extract_terms(swapped))
                if delta := build_features(count_diff, sentence):
                    yield delta

    for batch in batches:
        rows = []
        for text, words, is_toxic in zip(
            batch["text"], tokenize_words(batch["text"]), batch["toxic"]
        ):
            features = build_features(Counter(_extract_terms(words)), words) | {
                len(vocabulary): _BIAS_FEATURE_VALUE
            }
            rows.append((features, float(is_toxic.as_py()), 1.0))
            if swap_penalty and swapper.mentions_group(words):
                for delta in iter_swap_deltas(text.as_py()):
                    rows += [(delta, 0.0, swap_penalty), (delta, 1.0, swap_penalty)]
        yield pa.record_batch(list(zip(*rows)), schema=_EXAMPLE_ARROW_SCHEMA)


def _fit(examples: DataFrame, num_features: int, l2_penalty: float) -> list[float]:
    # Spark ML drops zero-variance features. A no-op swap contributes no gradient, but gives the
    # bias feature non-zero variance and ensures both labels are present.
    noop_swap = examples.sparkSession.range(0, 2, numPartitions=1).select(
        create_map().cast("map<int, double>"), col("id").cast("double"), lit(1.0)
    )
    examples = examples.union(noop_swap)
    num_examples, total_weight = examples.agg(F.count("*"), F.sum("weight")).first()
    to_vector = udf(partial(SparseVector, num_features), VectorUDT(), useArrow=False)
    vectors = examples.repartition(
        math.ceil(num_examples / _EXAMPLES_PER_TASK)
    ).withColumn("features", to_vector("features"))
    estimator = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=l2_penalty / total_weight,
        maxIter=60,
        tol=1e-4,
    )
    return (
        estimator.fit(materialize(vectors, "vectors")).coefficients.toArray().tolist()
    )
