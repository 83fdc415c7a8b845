"""Licence notice detection using a positional index of the templates' rarest words."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dryspell.llm.arrays import concat_ranges
from dryspell.llm.licence_templates import TEMPLATES, Template
from dryspell.llm.tasks import map_text_batches, rebatch_by_bytes, share, select_texts
from dryspell.llm.words import ALPHANUMERICS, Words

_ANCHORS_PER_PHRASE = 2
_POSITION_BITS = 40

_MATCH_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "template": pa.string(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_OUTPUT_SCHEMA = (
    "n_words long, matches array<struct<first_word long, template string, label string, "
    "score double>>"
)


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    slack: int = 5,
    min_score: float = 0.7,
) -> DataFrame:
    """Scan ``text`` for licences and return ``doc_id``, ``n_words`` and ``matches``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A first
    pass computes the document frequency of each template word, and the highest-IDF words in each
    key phrase are indexed as anchors. Wherever the anchors occur at the expected offsets, the
    phrase is verified word for word.

    A template matches if all its key phrases occur within ``slack`` words of their expected
    positions and its ``score`` is at least ``min_score``. The score is the IDF-weighted fraction
    of template words found within that tolerance. Each match also has a ``template``, a ``label``
    and ``first_word``, the zero-based position of its first key phrase. Matches may overlap and
    are sorted by position, then by template name.

    Texts are not truncated. Null and empty texts have no words and no matches. Returns one row
    per input row, even for null or duplicate ids.
    """
    texts_df = select_texts(documents)
    vocabulary = pc.unique(
        _split_words([template.text for template in templates]).strings()
    )
    index = _TemplateIndex(
        templates, vocabulary, _idf(texts_df, vocabulary), slack, min_score
    )
    shared_index = share(documents.sparkSession, index)
    return map_text_batches(
        texts_df, lambda batch: shared_index.value.scan(batch), _OUTPUT_SCHEMA
    )


def _split_words(texts: Sequence[str] | pa.Array) -> Words:
    return Words.split(pa.array(texts), ALPHANUMERICS)


def _look_up(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and vocabulary ids of the in-vocabulary words."""
    word_ids = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()
    positions = np.flatnonzero(word_ids >= 0)
    return positions, word_ids[positions].astype(np.int64)


def _idf(texts_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each vocabulary word's smoothed inverse document frequency over the corpus."""
    vocab_size = len(vocabulary)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra final entry holds the total document count.
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in rebatch_by_bytes(batches):
            words = _split_words(batch["text"])
            positions, word_ids = _look_up(words, vocabulary)
            pairs = pc.unique(
                words.owners[positions] * vocab_size + word_ids
            ).to_numpy()
            counts += np.append(
                np.bincount(pairs % vocab_size, minlength=vocab_size), len(batch)
            )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "n": counts})

    counts = np.zeros(vocab_size + 1)
    totals_df = (
        texts_df.mapInArrow(count_partition, "word long, n long")
        .groupBy("word")
        .sum("n")
    )
    for word_id, total in totals_df.collect():
        counts[word_id] = total
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


@dataclass(frozen=True)
class _Phrase:
    """A key phrase covering the word range ``[start, end)`` of a template."""

    template: int
    start: int
    end: int


class _TemplateIndex:
    """Templates encoded as word ids, with a (phrase, offset) posting for each anchor word."""

    def __init__(
        self,
        templates: Sequence[Template],
        vocabulary: pa.Array,
        idf: np.ndarray,
        slack: int,
        min_score: float,
    ) -> None:
        self.templates = templates
        self.vocabulary = vocabulary
        self.idf = idf
        self.slack, self.min_score = slack, min_score
        self.words = []
        self.phrases = []
        self.phrases_of = defaultdict(list)
        postings = []
        for template_id, template in enumerate(templates):
            parts = _split_words(re.split("[{}]", template.text))
            word_ids = _look_up(parts, vocabulary)[1]
            self.words.append(word_ids)
            spans = list(zip(parts.bounds[1::2], parts.bounds[2::2]))
            if not spans or any(start == end for start, end in spans):
                raise ValueError(
                    f"the template {template.name} needs key phrases with words"
                )
            for start, end in spans:
                anchors = np.argsort(-idf[word_ids[start:end]], kind="stable")[
                    :_ANCHORS_PER_PHRASE
                ]
                postings += [
                    (word_ids[start + offset], len(self.phrases), offset)
                    for offset in anchors
                ]
                self.phrases.append(_Phrase(template_id, start, end))
                self.phrases_of[template_id].append(self.phrases[-1])
        self.anchor_words, self.anchor_phrases, self.anchor_offsets = np.array(
            postings
        ).T
        # Leave a position gap between documents so that matches cannot cross document boundaries.
        self.gap = max(map(len, self.words)) + slack

    def scan(self, texts: pa.Array) -> dict:
        """Return the word count and template matches for each text."""
        words = _split_words(texts)
        positions, word_ids = _look_up(words, self.vocabulary)
        shifts = self.gap * np.arange(1, len(texts) + 1)
        doc_starts = words.bounds[:-1] + shifts
        postings = np.sort(
            (word_ids << _POSITION_BITS) + positions + shifts[words.owners[positions]]
        )
        phrase_starts = self._find_phrases(postings)
        matches = [[] for _ in range(len(texts))]
        for template_id in {phrase.template for phrase in phrase_starts}:
            template = self.templates[template_id]
            starts, scores = self._match(template_id, phrase_starts, postings)
            doc_indices = doc_starts.searchsorted(starts, "right") - 1
            for doc_idx, offset, score in zip(
                doc_indices, (starts - doc_starts[doc_indices]).tolist(), scores
            ):
                matches[doc_idx].append((offset, template.name, template.label, score))
        sorted_matches = pa.array([*map(sorted, matches)], pa.list_(_MATCH_TYPE))
        return {"n_words": words.counts, "matches": sorted_matches}

    def _find_phrases(self, postings: np.ndarray) -> dict[_Phrase, np.ndarray]:
        """Find each key phrase's start positions by verifying candidates where all anchors align."""
        first = postings.searchsorted(self.anchor_words << _POSITION_BITS)
        counts = (
            postings.searchsorted((self.anchor_words + 1) << _POSITION_BITS) - first
        )
        deltas = (
            (self.anchor_phrases - self.anchor_words) << _POSITION_BITS
        ) - self.anchor_offsets
        hits = postings[concat_ranges(first, counts)] + np.repeat(deltas, counts)
        hits, hit_counts = np.unique(hits, return_counts=True)
        candidates = hits[
            hit_counts == np.bincount(self.anchor_phrases)[hits >> _POSITION_BITS]
        ]
        phrase_ids, candidate_starts = np.divmod(candidates, 1 << _POSITION_BITS)
        phrase_starts = {}
        for phrase_id in np.unique(phrase_ids):
            phrase = self.phrases[phrase_id]
            starts = candidate_starts[phrase_ids == phrase_id]
            for offset, word_id in enumerate(
                self.words[phrase.template][phrase.start : phrase.end]
            ):
                starts = starts[
                    _has_value_within_tolerance(
                        postings, (word_id << _POSITION_BITS) + starts + offset, 0
                    )
                ]
            phrase_starts[phrase] = starts
        return phrase_starts

    def _match(
        self,
        template_id: int,
        phrase_starts: dict[_Phrase, np.ndarray],
        postings: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first key phrase's position and the score for each match of the template."""
        first_phrase, *other_phrases = self.phrases_of[template_id]
        empty = np.empty(0, np.int64)
        starts = phrase_starts.get(first_phrase, empty)
        for phrase in other_phrases:
            expected = starts + phrase.start - first_phrase.start
            starts = starts[
                _has_value_within_tolerance(
                    phrase_starts.get(phrase, empty), expected, self.slack
                )
            ]
        missing_idf = np.zeros(len(starts))
        for offset, word_id in enumerate(self.words[template_id], -first_phrase.start):
            expected = (word_id << _POSITION_BITS) + starts + offset
            missing_idf += self.idf[word_id] * ~_has_value_within_tolerance(
                postings, expected, self.slack
            )
        scores = 1 - missing_idf / self.idf[self.words[template_id]].sum()
        return starts[scores >= self.min_score], scores[scores >= self.min_score]


def _has_value_within_tolerance(
    values: np.ndarray, expected: np.ndarray, slack: int
) -> np.ndarray:
    """Check whether the sorted ``values`` have an entry within ``slack`` of each expected value."""
    return values.searchsorted(expected + slack, "right") > values.searchsorted(
        expected - slack
    )
