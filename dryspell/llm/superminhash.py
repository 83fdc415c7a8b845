"""Word shingling, SuperMinHash signatures (Ertl, 2017) and exact Jaccard similarity."""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from dryspell.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_starts,
    rolling_hashes,
)
from dryspell.llm.words import NON_WHITESPACE, Words

# Bounds memory use, since each element in a batch holds its own permutation of the signature slots.
_ELEMENTS_AT_ONCE = 1 << 17
_MATRIX_CELLS = 1 << 22
_HALF = np.uint64(32)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes. Set ``i`` is ``elements[bounds[i]:bounds[i + 1]]``, sorted."""

    elements: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build one shingle set per text, splitting on ASCII whitespace and lowercasing A-Z.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = Words.split(texts, NON_WHITESPACE)
        # Zero-pad each text so that a short one still fills a complete shingle.
        offsets = counts_to_offsets(words.counts + shingle_words)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(
            words.counts - shingle_words + 1, np.minimum(words.counts, 1)
        )
        shingles = rolling_hashes(padded, shingle_words)[
            concat_ranges(offsets[:-1], counts)
        ]
        bounds = counts_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        distinct = np.flatnonzero(
            run_starts(shingles) | run_starts(counts_to_parent_indices(counts))
        )
        return cls(shingles[distinct], distinct.searchsorted(bounds))

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        sets = (
            self.elements[start:end] for start, end in pairwise(self.bounds.tolist())
        )
        return [hashlib.sha256(shingles).digest()[:16] for shingles in sets]

    def signatures(self, n_slots: int) -> np.ndarray:
        """Compute one SuperMinHash signature per set.

        Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

        Each element generates its own permutation of the slots and assigns the slot at rank ``j``
        the candidate value ``j`` plus a random fraction; each slot keeps its minimum. An element
        ranks only one slot first, which spreads the slots over more elements than independent
        hashes would and so lowers the variance. Permutations are generated one rank at a time,
        stopping early for a set once no candidate at the next rank could lower a minimum.
        """
        min_values = np.full((len(self.sizes), n_slots), np.inf)
        all_set_ids = counts_to_parent_indices(self.sizes)
        identity = np.arange(n_slots, dtype=np.min_scalar_type(n_slots))
        for start in range(0, len(self.elements), _ELEMENTS_AT_ONCE):
            states = self.elements[start : start + _ELEMENTS_AT_ONCE]
            set_ids = all_set_ids[start : start + _ELEMENTS_AT_ONCE]
            permutations = np.tile(identity, len(states))
            cursors = np.arange(len(states)) * n_slots
            for rank in range(n_slots):
                is_active = (min_values.max(axis=1) > rank)[set_ids]
                if not is_active.all():
                    states = states[is_active]
                    set_ids = set_ids[is_active]
                    cursors = cursors[is_active]
                if not len(states):
                    break
                states = mix64(states + GOLDEN_GAMMA)
                swap_offsets = (states >> _HALF) * np.uint64(n_slots - rank) >> _HALF
                swap_indices = cursors + swap_offsets.view(np.int64)
                slots, permutations[swap_indices] = (
                    permutations[swap_indices],
                    permutations[cursors],
                )
                cursors += 1
                candidates = rank + states.astype(np.uint32) * 2.0**-32
                np.minimum.at(min_values.ravel(), set_ids * n_slots + slots, candidates)
        return min_values

    def band_keys(self, bands: int, band_rows: int) -> np.ndarray:
        """Return one row per set, with an LSH bucket key for each band of its signature."""
        n_slots = bands * band_rows
        values = (
            self.signatures(n_slots).view(np.uint64)
            + np.arange(n_slots, dtype=np.uint64) * GOLDEN_GAMMA
        )
        return mix64(values).reshape(-1, bands, band_rows).sum(axis=2).view(np.int64)

    def similar_pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of sets whose Jaccard similarity is at least ``percent``.

        Compares all pairs, so it is intended for a small number of sets.
        """
        order = self.elements.argsort()
        is_first = run_starts(self.elements[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = counts_to_parent_indices(self.sizes)[order[is_shared]]
        columns = is_first[is_shared].cumsum() - 1
        overlaps = np.zeros((len(self.sizes),) * 2)
        chunk_starts = np.flatnonzero(
            run_starts(columns * len(overlaps) // _MATRIX_CELLS)
        )
        for start, end in pairwise([*chunk_starts, len(columns)]):
            chunk_columns = columns[start:end] - columns[start]
            membership = np.zeros((len(overlaps), chunk_columns[-1] + 1), np.float32)
            membership[rows[start:end], chunk_columns] = 1
            overlaps += membership @ membership.T
        unions = self.sizes + self.sizes[:, np.newaxis] - overlaps
        return np.nonzero(
            np.triu((overlaps > 0) & (100 * overlaps >= percent * unions), 1)
        )
