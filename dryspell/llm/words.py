"""Vectorized word splitting and hashing for text batches, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dryspell.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(is_word_char) -> bytes:
    """Build a translation table that lowercases A-Z and maps non-word ASCII bytes to spaces."""
    characters = (bytes([code]) for code in range(256))
    return b"".join(
        c.lower() if is_word_char(c) or not c.isascii() else b" " for c in characters
    )


NON_WHITESPACE = _build_translation_table(lambda character: not character.isspace())
ALPHANUMERICS = _build_translation_table(bytes.isalnum)
LETTERS = _build_translation_table(bytes.isalpha)


@dataclass(frozen=True)
class Words:
    """The words of a text batch, in order. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``.

    ``data`` holds the texts' bytes. Text ``i`` starts at ``origins[i]`` and is followed by a space.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, alphabet: bytes) -> "Words":
        """Split texts into runs of ``alphabet`` and non-ASCII characters. Nulls yield no words."""
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(alphabet), np.uint8
        )
        text_offsets = counts_to_offsets([len(text) + 1 for text in encoded]) + 1
        is_space = data == _SPACE
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = boundaries[::2] + 1
        return cls(
            data,
            text_offsets,
            starts,
            boundaries[1::2] - boundaries[::2],
            starts.searchsorted(text_offsets),
        )

    @classmethod
    def folded(cls, texts: pa.Array, digits: bool = True) -> "Words":
        """Split texts into lowercase runs of Unicode letters and, optionally, digits.

        Character positions are preserved.
        """
        char_classes, alphabet = (
            (r"\pL\pM\pN", ALPHANUMERICS) if digits else (r"\pL\pM", LETTERS)
        )
        normalized = pc.replace_substring_regex(
            texts, rf"[^\x00-\x7F{char_classes}]", " "
        )
        return cls.split(pc.utf8_lower(normalized), alphabet)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_parent_indices(self.counts)

    def strings(self) -> pa.LargeStringArray:
        """Return the words as an Arrow string array."""
        buffers = counts_to_offsets(self.lengths), self.data[self.data != _SPACE]
        return pa.LargeStringArray.from_buffers(
            len(self.starts), *map(pa.py_buffer, buffers)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes += self.lengths.astype(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, tail_counts)
        offsets = concat_ranges(np.ones_like(tail_counts), tail_counts) * 8
        tail_blocks = blocks[self.starts[indices] + offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(self.lengths[indices] - offsets, 8)]
        np.add.at(
            hashes,
            indices,
            mix64(tail_blocks + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes
