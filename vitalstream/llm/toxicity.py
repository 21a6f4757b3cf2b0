"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012). Each text is represented as a set of hashed n-grams. Features are
scaled by how much more likely they are in toxic than in clean texts, then fed to logistic
regression. Counting and fitting run on Spark; scoring is a single pass with no shuffle.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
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
    desc,
    lit,
    log,
    udf,
)

from vitalstream.llm.columns import (
    DOC_KEY,
    PassthroughColumns,
    text_bytes,
    with_doc_key,
)
from vitalstream.llm.staging import materialize
from vitalstream.session import register_pickle_by_value
from vitalstream.storage.staging import staging_scope

GRAM_LENGTHS = (5, 7, 9)
HASH_BITS = 22

# Maximum distinct training texts per label. Samples are weighted to represent the full dataset.
SAMPLE_TEXTS = 20_000

# Feature selection keeps the most discriminative n-grams according to a likelihood-ratio test.
MAX_FEATURES = 16_384
MIN_EVIDENCE = 15.0

THRESHOLD = 0.3

# Above roughly this many n-grams, features scale with the inverse square root of the n-gram count.
_SHORT_TEXT_GRAMS = 1_000

# L2 penalty relative to the summed loss, and the pseudocount used to smooth n-gram counts.
_PENALTY, _SMOOTHING = 0.25, 2.0

_TEXTS_PER_TASK = 5_000
_BLOCK_CHARS = 1 << 18
_MULTIPLIER = 0x9E3779B1
_PUNCTUATION_TO_SPACES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)


class ToxicityModel(NamedTuple):
    """Hashed n-grams and their weights, premultiplied by the log-count ratios."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Samples up to ``sample_texts`` texts per label by hash. Texts are deduplicated within each
    label, and null text is treated as empty. Other labels and null ids are ignored. If either
    class is missing or no n-gram passes feature selection, the model scores every text with the
    smoothed toxic class prior, which is 0.1 when there are no labels.
    """
    register_pickle_by_value()
    with staging_scope(docs.sparkSession):
        examples, class_counts = _sample_by_label(docs, labels, sample_texts)
        ngrams, ratios = _log_count_ratios(examples)
        if not len(ngrams):
            return ToxicityModel(
                ngrams,
                ratios,
                math.log((class_counts[1] + 0.1) / (class_counts[0] + 0.9)),
            )
        class_weights = [max(1.0, count / sample_texts) for count in class_counts]
        coefficients, intercept = _fit(
            examples, ngrams, ratios, class_weights, sum(class_counts)
        )
    return ToxicityModel(ngrams, ratios * coefficients, intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` in [0, 1] for the full ``text``, and ``predicted`` (1 if >= ``threshold``).

    Null and empty texts score the same as a text with no known n-grams. Scores depend only on the
    text, so duplicate rows get identical scores. Empty input produces empty output.
    """
    register_pickle_by_value()

    @arrow_udf("DOUBLE")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << HASH_BITS, np.float32)
        weights[model.grams] = model.weights
        for texts in batches:
            ngrams_per_text = (hash_ngrams(text.as_py()) for text in texts)
            sums = [
                weights.take(ngrams).sum(dtype=float) * _length_norm_factor(len(ngrams))
                for ngrams in ngrams_per_text
            ]
            yield pa.array(0.5 + 0.5 * np.tanh((np.array(sums) + model.intercept) / 2))

    passthrough = PassthroughColumns(docs, "text")
    scored = passthrough.rows.withColumn("score", score(text_bytes()))
    predicted = (col("score") >= threshold).cast("int")
    return passthrough.restore(
        scored.withColumn("predicted", predicted), "score", "predicted"
    )


def hash_ngrams(data: bytes) -> np.ndarray:
    """Return distinct n-gram hashes after lowercasing and mapping ASCII punctuation to spaces."""
    text = (
        f" {data.translate(_PUNCTUATION_TO_SPACES).decode(errors='replace').lower()} "
    )
    ngrams = np.zeros(0, np.uint32)
    for start in range(0, len(text), _BLOCK_CHARS):
        block = text[start : start + _BLOCK_CHARS + max(GRAM_LENGTHS) - 1]
        chars = np.frombuffer(block.encode("utf-32-le"), np.uint32)
        hashes, parts = chars * _MULTIPLIER, [ngrams]
        for length in range(2, max(GRAM_LENGTHS) + 1):
            hashes = (hashes[:-1] ^ chars[length - 1 :]) * _MULTIPLIER
            if length in GRAM_LENGTHS:
                parts.append(hashes >> (32 - HASH_BITS))
        ngrams = np.sort(np.concatenate(parts))
        ngrams = np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])
    return ngrams.view(np.int32)


def _length_norm_factor(num_ngrams: int) -> float:
    return 1 / math.sqrt(1 + num_ngrams / _SHORT_TEXT_GRAMS)


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, size: int
) -> tuple[DataFrame, list[int]]:
    """Return a stratified sample (``toxic``, ``text``) and the total distinct texts per label."""
    keyed = with_doc_key(docs.select("doc_id", "text"))
    valid_labels = labels.select("doc_id", "toxic").filter(col("toxic").isin(0, 1))
    labelled = keyed.drop("text").join(valid_labels, "doc_id").groupBy("tag", "toxic")
    distinct = materialize(labelled.agg(F.min("rank").alias("rank")))
    counts = dict(distinct.groupBy("toxic").count().collect())
    clean, toxic = (
        distinct.filter(col("toxic") == i).orderBy("tag").limit(size) for i in (0, 1)
    )
    sampled = keyed.join(broadcast(clean.union(toxic)), DOC_KEY).dropDuplicates(
        ["tag", "toxic"]
    )
    examples = materialize(
        sampled.select(col("toxic").cast("int"), text_bytes().alias("text"))
    )
    class_counts = [counts.get(label, 0) for label in (0, 1)]
    num_partitions = (
        1 + sum(min(count, size) for count in class_counts) // _TEXTS_PER_TASK
    )
    return examples.coalesce(num_partitions), class_counts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram's document frequency in a partition's clean and toxic texts."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in batches:
        for label, text in zip(batch["toxic"].to_pylist(), batch["text"]):
            counts[label][hash_ngrams(text.as_py())] += 1
    for ngrams in np.array_split(np.flatnonzero(counts.any(axis=0)), 64):
        yield pa.record_batch(
            {"gram": ngrams, "clean": counts[0, ngrams], "toxic": counts[1, ngrams]}
        )


def _log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative n-grams, sorted by hash, and their toxic/clean log ratios."""
    sums = [F.sum(label).alias(label) for label in ("clean", "toxic")]
    partial_counts = examples.mapInArrow(
        _count_ngrams, "gram BIGINT, clean INT, toxic INT"
    )
    counts = materialize(partial_counts.groupBy("gram").agg(*sums))
    totals = counts.agg(*sums).first()
    if not all(totals):
        return np.zeros(0, np.int64), np.zeros(0)

    def log_observed_over_expected(label: str, smoothing: float) -> Column:
        prior = totals[label] / sum(totals)
        expected = prior * (col("clean") + col("toxic") + smoothing)
        return coalesce(log((col(label) + prior * smoothing) / expected), lit(0.0))

    ratio = log_observed_over_expected(
        "toxic", _SMOOTHING
    ) - log_observed_over_expected("clean", _SMOOTHING)
    g_statistic = sum(
        2 * col(label) * log_observed_over_expected(label, 0)
        for label in ("clean", "toxic")
    )
    scored = counts.select("gram", ratio.alias("ratio"), g_statistic.alias("evidence"))
    significant = scored.filter(col("evidence") >= MIN_EVIDENCE).orderBy(
        desc("evidence"), "gram"
    )
    top_features = significant.limit(MAX_FEATURES).toArrow().sort_by("gram")
    return top_features["gram"].to_numpy(), top_features["ratio"].to_numpy()


def _fit(
    examples: DataFrame,
    ngrams: np.ndarray,
    ratios: np.ndarray,
    class_weights: list[float],
    num_texts: int,
) -> tuple[np.ndarray, float]:
    @udf(VectorUDT(), useArrow=False)
    def extract_features(text: bytes) -> SparseVector:
        text_ngrams = hash_ngrams(bytes(text))
        indices = np.flatnonzero(
            np.append(text_ngrams, -1)[text_ngrams.searchsorted(ngrams)] == ngrams
        )
        return SparseVector(
            len(ngrams),
            indices,
            ratios[indices] * _length_norm_factor(len(text_ngrams)),
        )

    training_data = examples.select(
        extract_features("text").alias("features"),
        col("toxic").alias("label"),
        lit(class_weights)[col("toxic")].alias("weight"),
    )
    # Standardising the features would undo their scaling.
    estimator = LogisticRegression(
        regParam=_PENALTY / num_texts,
        standardization=False,
        weightCol="weight",
        maxIter=60,
    )
    model = estimator.fit(materialize(training_data))
    return model.coefficients.toArray(), model.intercept
