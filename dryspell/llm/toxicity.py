"""Toxicity scoring with a sparse linear model over hashed unigrams, bigrams and skip-grams."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from dryspell.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    flatten_list_array,
    mix64,
    run_starts,
    top_bits,
)
from dryspell.llm.ftrl import FtrlConfig, logistic
from dryspell.llm.tasks import (
    map_text_batches,
    rebatch_by_bytes,
    share,
    select_texts,
    sanitize_text,
)
from dryspell.llm.words import Words
from dryspell.sources.scratch import materialize

THRESHOLD = 0.3

# Caps the model size at 32 MB. The L1 penalty usually reduces it to a few kilobytes.
FEATURE_BITS = 22

# Bigrams and skip-grams with a one-word gap.
_PAIR_DISTANCES = (1, 2)

# Minimum document frequency. A feature seen in a single example can only overfit to it.
_MIN_EXAMPLES = 2

# Additive smoothing: each feature gets this many pseudo-examples of average toxicity.
_SMOOTHING = 2

# Memory overhead per example, excluding its text.
_ROW_BYTES = 128


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: ascending feature ids, their nonzero weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        feature_mask = np.zeros(1 << FEATURE_BITS, bool)
        feature_mask[self.features] = True
        text_indices, features = _extract_features(texts, feature_mask)
        weights = self.weights[self.features.searchsorted(features)]
        return logistic(self.intercept + np.bincount(text_indices, weights, len(texts)))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    learner: FtrlConfig = FtrlConfig(),
    examples_per_class: int = 6000,
    bytes_per_class: int = 32 << 20,
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Training is sequential and runs in one task on a hash-based sample of full texts, limited to
    ``examples_per_class`` ids and ``bytes_per_class`` of text per class. The intercept is
    corrected for the classes' different sampling rates.

    Null ids and null labels are ignored, and an id with both labels is treated as toxic. With no
    toxic examples every text scores near 0; with only toxic examples, near 1.
    """
    texts = select_texts(documents)
    sample, correction = _sample_examples(
        texts, labels, learner.seed, examples_per_class, bytes_per_class
    )
    classes = sample["label"].unique().to_pylist()
    if len(classes) < 2:
        return ToxicityModel(
            np.empty(0, np.int32), np.empty(0), 10.0 if classes == [1] else -10.0
        )

    def featurize(text_batch: pa.Array) -> dict:
        text_indices, features = _extract_features(text_batch)
        offsets = text_indices.searchsorted(np.arange(len(text_batch) + 1))
        return {"features": to_list_array(features.astype(np.int32), offsets)}

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _train_model(batches, learner)

    sampled_texts = texts.join(
        broadcast(documents.sparkSession.createDataFrame(sample)), "doc_id"
    )
    features, weights, intercept = (
        map_text_batches(sampled_texts, featurize, "features array<int>")
        .repartition(1)
        .sortWithinPartitions("doc_id", "features")
        .mapInArrow(
            train, "features array<int>, weights array<float>, intercept double"
        )
        .first()
    )
    return ToxicityModel(
        np.int32(features), np.float32(weights), intercept + correction
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the text, which is used in full. Features are binary and independent
    of position, so a long text doesn't dilute an insult. Null and empty texts are scored from the
    intercept alone. Each input row produces one output row, regardless of its id.
    """
    scored = documents.select(
        "doc_id", _build_score_column(documents.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents scoring below ``threshold``, with all their columns and without a shuffle."""
    return documents.filter(
        _build_score_column(documents.sparkSession, model) < threshold
    )


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    shared_model = share(spark, model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
        scores = (shared_model.value.score(batch["text"]) for batch in batches)
        return pa.array(np.concatenate([[], *scores]))

    return toxicity(sanitize_text())


def _extract_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature) pairs as two arrays, in ascending order."""
    words = Words.folded(texts)
    hashes = words.hashes()
    text_indices = words.owners
    pair_chunks = []
    for distance in (0, *_PAIR_DISTANCES):
        count = max(len(hashes) - distance, 0)
        ngrams = hashes[:count]
        if distance:
            ngrams = mix64(
                (ngrams + np.uint64(distance)) * GOLDEN_GAMMA + hashes[distance:]
            )
        features = top_bits(ngrams, FEATURE_BITS)
        is_valid = text_indices[:count] == text_indices[distance:]
        if feature_mask is not None:
            is_valid &= feature_mask[features]
        pair_chunks.append(
            (text_indices[:count][is_valid] << FEATURE_BITS) + features[is_valid]
        )
    pairs = np.sort(np.concatenate(pair_chunks))
    pairs = pairs[run_starts(pairs)]
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, seed: int, max_ids: int, max_bytes: int
) -> tuple[pa.Table, float]:
    """Return a stratified sample of ``doc_id`` and ``label``, and its log-odds bias correction."""
    label = col("toxic").cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    sizes = texts.groupBy("doc_id").agg(
        F.sum(octet_length("text") + _ROW_BYTES).alias("size")
    )
    labelled = materialize(
        sizes.join(valid_labels, "doc_id").filter(col("size") <= max_bytes)
    )
    samples = [pa.table({"doc_id": np.int64([]), "label": np.int32([])})]
    correction = 0.0
    for class_label, class_count in labelled.groupBy("label").count().collect():
        class_rows = labelled.filter(col("label") == class_label)
        sample = (
            class_rows.orderBy(xxhash64("doc_id", lit(seed))).limit(max_ids).toArrow()
        )
        sample = sample.filter(sample["size"].to_numpy().cumsum() <= max_bytes)
        samples.append(sample.select(["doc_id", "label"]).cast(samples[0].schema))
        correction += math.log(class_count / len(sample)) * (1 if class_label else -1)
    return pa.concat_tables(samples).combine_chunks(), correction


def _train_model(
    batches: Iterable[pa.RecordBatch], learner: FtrlConfig
) -> pa.RecordBatch:
    examples, labels = [], []
    for batch in batches:
        features, offsets = flatten_list_array(batch["features"])
        examples += np.split(features, offsets[1:-1])
        labels += batch["label"].to_pylist()
    toxic_features, log_ratios = _select_toxic_features(examples, labels)
    # Remap the selected features to dense indices to keep the learner's state small.
    dense_indices = np.full(1 << FEATURE_BITS, -1, np.int32)
    dense_indices[toxic_features] = np.arange(len(toxic_features))
    for i, features in enumerate(examples):
        remapped = dense_indices[features]
        examples[i] = remapped[remapped >= 0]
    weights, intercept = learner.fit(examples, labels, log_ratios)
    nonzero = np.flatnonzero(weights)
    model = {
        "features": toxic_features[nonzero],
        "weights": weights[nonzero] * log_ratios[nonzero],
    }
    return pa.RecordBatch.from_pylist([{**model, "intercept": intercept}])


def _select_toxic_features(
    examples: Sequence[np.ndarray], labels: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are more frequent in toxic texts, and their log-count ratios.

    Using these ratios as feature values (Wang and Manning, 2012) lets a rare insult overcome the L1
    penalty sooner than the many harmless words around it, which matters most with few labels.
    """
    doc_freqs = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for features, label in zip(examples, labels):
        doc_freqs[label, features] += 1
    candidates = np.flatnonzero(doc_freqs[0] + doc_freqs[1] >= _MIN_EXAMPLES)
    toxic_rate = np.mean(labels)
    clean, toxic = (
        doc_freqs[:, candidates] / [[1 - toxic_rate], [toxic_rate]] + _SMOOTHING
    )
    return np.int32(candidates[toxic > clean]), np.float32(
        np.log(toxic / clean)[toxic > clean]
    )
