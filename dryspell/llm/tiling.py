"""Seed-based greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from dryspell.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    run_starts,
    top_bits,
    rolling_hashes,
)
from dryspell.llm.words import Words

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_MAX_PREFILTER_BITS = 24

# (start in the item, start in the text, length), all measured in words.
Tile = tuple[int, int, int]


class SeedIndex:
    """An index of benchmark items by their *seeds*: all n-grams of ``min_length`` words."""

    def __init__(self, items: pa.Array, min_length: int) -> None:
        words = Words.folded(items)
        self.shortest = min_length
        self.tokens = words.hashes()
        self.bounds = words.bounds
        positions = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - min_length + 1, 0)
        )
        seeds = rolling_hashes(self.tokens, min_length)[positions]
        order = seeds.argsort()
        self.seeds = seeds[order]
        self.places = positions[order]
        # This prefilter rejects nearly all corpus seeds with a single lookup.
        self.sieve_bits = min(len(seeds).bit_length() + 6, _MAX_PREFILTER_BITS)
        self.sieve = np.zeros(1 << self.sieve_bits, bool)
        self.sieve[top_bits(seeds, self.sieve_bits)] = True

    def cover(
        self, texts: pa.Array, min_coverage: float, long_tile_length: float = np.inf
    ) -> Iterator[tuple[int, int, float, list[Tile]]]:
        """Yield the text index, item index, coverage and tiles of each matching text-item pair.

        A pair matches if its tiles cover at least ``min_coverage`` of the item, or if any tile has
        at least ``long_tile_length`` words.
        """
        words = Words.folded(texts)
        tokens = words.hashes()
        text_indices = words.owners
        seeds = rolling_hashes(tokens, self.shortest)
        hits = np.flatnonzero(self.sieve[top_bits(seeds, self.sieve_bits)])
        hits = hits[text_indices[hits] == text_indices[hits + self.shortest - 1]]
        hits = hits[_find_equal_ranges(self.seeds, seeds[hits])[1] > 0]
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(text_indices[hits])), len(hits)]
        ):
            text_idx = int(text_indices[hits[start]])
            sorted_hits = hits[start:end][seeds[hits[start:end]].argsort()]
            hit_seeds = seeds[sorted_hits]
            for item_idx in self._within_reach(
                hit_seeds[run_starts(hit_seeds)], min_coverage, long_tile_length
            ):
                pattern = self.tokens[self.bounds[item_idx] : self.bounds[item_idx + 1]]
                item_seeds = np.unique(rolling_hashes(pattern, self.shortest))
                starts = (
                    sorted_hits[
                        concat_ranges(*_find_equal_ranges(hit_seeds, item_seeds))
                    ]
                    - words.bounds[text_idx]
                )
                tiles = self._tile(pattern, tokens[words.bounds[text_idx] :], starts)
                coverage = sum(length for _, _, length in tiles) / len(pattern)
                if coverage >= min_coverage or any(
                    length >= long_tile_length for _, _, length in tiles
                ):
                    yield text_idx, int(item_idx), coverage, tiles

    def _within_reach(
        self, seeds: np.ndarray, min_coverage: float, long_tile_length: float
    ) -> np.ndarray:
        """Return candidate items, using seed coverage as an upper bound on tile coverage."""
        positions = np.sort(
            self.places[concat_ranges(*_find_equal_ranges(self.seeds, seeds))]
        )
        spans = np.minimum(np.diff(positions, append=len(self.tokens)), self.shortest)
        items, first_indices = np.unique(
            self.bounds.searchsorted(positions, "right") - 1, return_index=True
        )
        lengths = self.bounds[items + 1] - self.bounds[items]
        n_covered = np.add.reduceat(spans, first_indices)
        return items[
            (n_covered / lengths >= min_coverage) | (n_covered >= long_tile_length)
        ]

    def _tile(
        self, pattern: np.ndarray, tokens: np.ndarray, starts: np.ndarray
    ) -> list[Tile]:
        """Tile only the text spans covered by seeds, using one marked word as a separator."""
        covered = np.unique(starts[:, np.newaxis] + np.arange(self.shortest))
        selected = np.union1d(covered, covered[:-1] + 1)
        tiles = greedy_string_tiling(
            pattern, tokens[selected], self.shortest, ~np.isin(selected, covered)
        )
        return [
            (pattern_pos, int(selected[text_pos]), length)
            for pattern_pos, text_pos, length in tiles
        ]


def greedy_string_tiling(
    pattern: np.ndarray,
    text: np.ndarray,
    min_length: int,
    marked: np.ndarray | None = None,
) -> list[Tile]:
    """Repeatedly mark the longest match between unmarked words, down to ``min_length`` words.

    Ties are broken by earliest position in the pattern, then in the text. Text words flagged in
    ``marked`` are excluded from matching.
    """
    pattern_seq = _MarkedSequence(pattern)
    text_seq = _MarkedSequence(text, marked)

    def has_no_match(length: int) -> bool:
        return set(pattern_seq.windows(length)[1]).isdisjoint(
            text_seq.windows(length)[1]
        )

    tiles = []
    lengths = range(min_length, min(len(pattern), len(text)) + 1)
    while lengths and not has_no_match(min_length):
        length = lengths[bisect_left(lengths, True, key=has_no_match) - 1]
        positions_by_hash = defaultdict(deque)
        for text_pos, window_hash in zip(*text_seq.windows(length)):
            positions_by_hash[window_hash].append(text_pos)
        for pattern_pos, window_hash in zip(*pattern_seq.windows(length)):
            while positions_by_hash[window_hash] and pattern_seq.is_free(
                pattern_pos, length
            ):
                text_pos = positions_by_hash[window_hash].popleft()
                pattern_span = slice(pattern_pos, pattern_pos + length)
                text_span = slice(text_pos, text_pos + length)
                if text_seq.is_free(text_pos, length) and np.array_equal(
                    pattern[pattern_span], text[text_span]
                ):
                    pattern_seq.marked[pattern_span] = text_seq.marked[text_span] = True
                    tiles.append((pattern_pos, text_pos, length))
        lengths = range(min_length, length)
    return sorted(tiles)


class _MarkedSequence:
    """A word sequence with a mask of marked words and prefix sums for hashing any window."""

    def __init__(self, tokens: np.ndarray, marked: np.ndarray | None = None) -> None:
        self.marked = np.zeros(len(tokens), bool) if marked is None else marked.copy()
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        self._sums[1:] = (
            tokens * np.full(len(tokens), GOLDEN_GAMMA).cumprod()
        ).cumsum()
        self._unshift = np.full(len(tokens), _GOLDEN_GAMMA_INVERSE).cumprod()

    def windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start positions and hashes of all windows of ``length`` unmarked words."""
        marked_counts = np.append(0, self.marked.cumsum())
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        hashes = (self._sums[starts + length] - self._sums[starts]) * self._unshift[
            starts
        ]
        return starts.tolist(), hashes.tolist()

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is still unmarked.

        Existing tiles are at least as long as the window, so checking its endpoints is enough.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def _find_equal_ranges(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each query in ``sorted_values``."""
    starts = sorted_values.searchsorted(queries)
    return starts, sorted_values.searchsorted(queries, "right") - starts
