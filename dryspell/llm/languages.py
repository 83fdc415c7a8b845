"""Language identification for whole documents and for spans of mixed-language text.

Each word's script determines its candidate languages, which are scored with naive Bayes over
character n-grams. Viterbi decoding over these scores, with a penalty for each language switch,
produces the spans.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dryspell.functions.records import nested_literal
from dryspell.functions.values import uniform_hash
from dryspell.llm.arrays import (
    to_list_array,
    mix64,
    run_starts,
    top_bits,
    rolling_hashes,
)
from dryspell.llm.scripts import SCRIPTS, get_script_ids
from dryspell.llm.tasks import (
    map_text_batches,
    rebatch_by_bytes,
    share,
    select_texts,
    sanitize_text,
)
from dryspell.llm.viterbi import viterbi_decode
from dryspell.llm.words import Words

UNDETERMINED = "und"

# Each language takes 0.5 MB, so this caps the model size at 128 MB.
MAX_LANGUAGES = 256
_FEATURE_BITS = 17
_NO_FEATURE = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4

_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.01

# Per-word score floors in nats, for languages that do and do not use the word's script.
_WORST_WORD, _WRONG_SCRIPT = -7.0, -1000.0

# Larger batches make Viterbi steps cheaper, but the score matrix grows with words x languages.
_PIECE_BYTES = 4 << 20
_BYTES_TIMES_LANGUAGES = 128 << 20

_OUTPUT_SCHEMA = "lang_pred string, score double, spans array<struct<lang string, start long, end long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log priors, feature log probabilities and script masks for each language."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray
    scripts: np.ndarray


def fit_language_model(
    train_df: DataFrame, sample_size: int = 5000, seed: int = 42
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null language.

    Languages with more than ``sample_size`` rows are downsampled by text hash to about that many.
    Texts are deduplicated before Spark counts their features. Empty input gives a model that
    contains only ``und``. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = train_df.select(col("lang").cast("string"), sanitize_text()).dropna(
        subset="lang"
    )
    row_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    row_counts = row_counts or {UNDETERMINED: 1}
    languages = list(row_counts)
    # One row per language: feature counts followed by script counts.
    shape = len(languages), _NO_FEATURE + len(SCRIPTS)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in rebatch_by_bytes(batches, _PIECE_BYTES):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts[languages.index(language.as_py())] += _count_features(texts)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": counts.ravel()[nonzero_indices]}
        )

    row_count = nested_literal(row_counts, "map<string, bigint>")[col("lang")]
    sample_df = labelled_df.filter(
        uniform_hash(["text"], seed) * row_count < sample_size
    ).distinct()
    totals = (
        sample_df.mapInArrow(count_partition, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(shape, np.float32)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    feature_probs, script_probs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [_NO_FEATURE])
    )
    return LanguageModel(
        languages,
        priors=np.log(list(row_counts.values())),
        weights=np.pad(
            np.log(feature_probs + _SMOOTHING / _NO_FEATURE), ((0, 0), (0, 1))
        ),
        scripts=script_probs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict the language of ``text``, returning ``doc_id``, ``lang_pred``, ``score``, ``spans``.

    Each span has a ``lang`` and zero-based code point offsets ``start`` and ``end`` (exclusive).
    ``lang_pred`` is the language with the greatest total word length across its spans, with ties
    broken alphabetically. ``score`` is its fraction of the document's total word length,
    multiplied by the probability that those words are in that language.

    Texts are not truncated. Null texts and texts without letters get ``und``, a score of 0 and no
    spans. Words in a script that no language uses inherit the language of adjacent words; a text
    with only such words gets the most frequent language. Returns one row per input row, even for
    null or duplicate ids.
    """
    shared_model = share(documents.sparkSession, model)
    batch_bytes = min(_PIECE_BYTES, _BYTES_TIMES_LANGUAGES // len(model.languages))

    def predict_batch(texts: pa.Array) -> dict:
        return _predict_languages(texts, shared_model.value, switch_penalty)

    return map_text_batches(
        select_texts(documents), predict_batch, _OUTPUT_SCHEMA, batch_bytes
    )


class _Vocabulary:
    """The distinct words in a batch, stored as a space-separated array of code points."""

    def __init__(self, words: Words) -> None:
        encoded = words.strings().dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        joined_words = " ".join(
            ["", *encoded.dictionary.to_numpy(zero_copy_only=False), ""]
        )
        self._letters = np.frombuffer(joined_words.encode("utf-32-le"), "<u4")
        self._spaces = np.flatnonzero(self._letters == ord(" "))
        self.starts, self.widths = self._spaces[:-1], np.diff(self._spaces)
        self.scripts = get_script_ids(self._letters[self.starts + 1])

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of hashed feature ids for each n-gram length, then one for whole words.

        Each array holds the feature that starts at each character or leading space.
        """
        n_chars = len(self._letters) - 1
        char_hashes = mix64(
            np.pad(self._letters, (0, _MAX_NGRAM_LENGTH)).astype(np.uint64)
        )
        n_remaining = np.repeat(self._spaces[1:], self.widths) - np.arange(n_chars) + 1
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            ngram_hashes = rolling_hashes(char_hashes, length)[:n_chars]
            yield np.where(
                n_remaining >= length,
                top_bits(ngram_hashes, _FEATURE_BITS),
                _NO_FEATURE,
            )
        word_hashes = np.add.reduceat(
            mix64(char_hashes[:n_chars] + n_remaining.view(np.uint64)), self.starts
        )
        feature_ids = np.full(n_chars, _NO_FEATURE)
        feature_ids[self.starts] = top_bits(word_hashes, _FEATURE_BITS)
        yield feature_ids


def _count_features(texts: pa.Array) -> np.ndarray:
    vocabulary = _Vocabulary(Words.folded(texts, digits=False))
    word_counts = np.bincount(vocabulary.numbers)
    weights = np.repeat(word_counts, vocabulary.widths)
    feature_counts = sum(
        np.bincount(ids, weights, _NO_FEATURE + 1) for ids in vocabulary.features()
    )
    return np.append(
        feature_counts[:-1], np.bincount(vocabulary.scripts, word_counts, len(SCRIPTS))
    )


def _score_words(vocabulary: _Vocabulary, model: LanguageModel) -> np.ndarray:
    """Return a (language, distinct word) score matrix, shifted so each word's maximum is 0."""
    is_candidate = model.scripts[:, vocabulary.scripts]
    scores = np.zeros(is_candidate.shape, np.float32)
    candidate_languages = np.flatnonzero(is_candidate.any(axis=1))
    for feature_ids in vocabulary.features():
        for language in candidate_languages:
            weights = model.weights[language][feature_ids]
            scores[language] += np.add.reduceat(weights, vocabulary.starts)
    max_scores = scores.max(
        axis=0, where=is_candidate, initial=np.finfo(np.float32).min
    )
    # Scale the scores down because overlapping n-grams count the same evidence several times.
    scores = np.maximum((scores - max_scores) / _MAX_NGRAM_LENGTH, _WORST_WORD)
    return np.where(
        is_candidate, scores, np.float32(_WRONG_SCRIPT) * is_candidate.any(axis=0)
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> dict:
    words = Words.folded(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, ""), False
    )
    vocabulary = _Vocabulary(words)
    doc_indices = words.owners
    scores = _score_words(vocabulary, model)
    labels = viterbi_decode(
        scores.T.copy(), vocabulary.numbers, words.bounds, model.priors, switch_penalty
    )

    n_texts = len(texts)
    n_languages = len(model.languages)
    coverage = np.bincount(
        doc_indices * n_languages + labels, words.lengths, n_texts * n_languages
    )
    coverage = coverage.reshape(n_texts, n_languages)
    predictions = coverage.argmax(axis=1)
    matches_prediction = labels == predictions[doc_indices]
    matched_docs = doc_indices[matches_prediction]
    word_ids = vocabulary.numbers[matches_prediction]
    logits = np.column_stack(
        [np.bincount(matched_docs, row[word_ids], n_texts) for row in scores]
    )
    logits = logits + model.priors
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = odds[np.arange(n_texts), predictions] / odds.sum(axis=1)
    names = pa.array([*model.languages, UNDETERMINED])
    return {
        "lang_pred": names.take(np.where(words.counts > 0, predictions, n_languages)),
        "score": confidence
        * coverage.max(axis=1)
        / np.maximum(coverage.sum(axis=1), 1),
        "spans": _build_spans(words, doc_indices, labels, names),
    }


def _build_spans(
    words: Words, doc_indices: np.ndarray, labels: np.ndarray, names: pa.Array
) -> pa.ListArray:
    first_words = np.flatnonzero(run_starts(labels) | run_starts(doc_indices))
    last_words = np.append(first_words, len(labels))[1:] - 1
    # UTF-8 continuation bytes start with the bits 10.
    continuation_offsets = np.flatnonzero(words.data >> 6 == 0b10)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - continuation_offsets.searchsorted(byte_offsets)

    doc_starts = to_code_point_offsets(words.origins[doc_indices[first_words]])
    starts = to_code_point_offsets(words.starts[first_words]) - doc_starts
    ends = (
        to_code_point_offsets(words.starts[last_words] + words.lengths[last_words])
        - doc_starts
    )
    fields = [names.take(labels[first_words]), starts, ends]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return to_list_array(spans, first_words.searchsorted(words.bounds))
