"""Text encoding to token IDs using a tokenizer file from the ``tokenizers`` library."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dryspell.llm.arrays import counts_to_offsets

_IDS_TYPE = pa.list_(pa.uint32())

# Each cache entry takes about 40 bytes, including its token IDs.
_MAX_CACHE_ENTRIES = 1_500_000
_MAX_CACHED_WORD_LENGTH = 32
_MAX_CHUNKS = 100
_ENCODE_BATCH_SIZE = 4096

# UTF-8 lead bytes of non-ASCII whitespace: C2 (two-byte) or E1 to E3 (three-byte).
_TWO_BYTE_LEAD = 0xC2
_THREE_BYTE_LEADS = (0xE1, 0xE3)


class Encoder:
    """Caching encoder that matches the tokenizer's output on full texts, adding no special tokens.

    Byte-level BPE never merges across word boundaries, so texts are split at word ends and each
    distinct piece is tokenized once. This is much faster and avoids passing very long inputs to
    the library. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _can_split_on_whitespace(json.loads(tokenizer_json))
        self._known = pa.schema(
            {"piece": pa.large_string(), "ids": _IDS_TYPE}
        ).empty_table()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts and return a flat array of token IDs with per-text offsets."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"".join(encoded), np.uint8)
        offsets = counts_to_offsets([*map(len, encoded)])
        is_split = (
            _find_word_ends(data) if self._cuts_words else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[split_points.searchsorted(offsets)],
        )

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        """Return token IDs for an array of distinct pieces, tokenizing only cache misses."""
        matches = pc.index_in(self._known["piece"], pieces)
        positions = [matches.drop_null().to_numpy()]
        id_chunks = [self._known["ids"].filter(matches.is_valid()).combine_chunks()]
        misses = np.delete(np.arange(len(pieces)), positions[0])
        for start in range(0, len(misses), _ENCODE_BATCH_SIZE):
            positions.append(misses[start : start + _ENCODE_BATCH_SIZE])
            uncached = (
                pieces.take(positions[-1]).to_numpy(zero_copy_only=False).tolist()
            )
            results = self._tokenizer.encode_batch_fast(
                uncached, add_special_tokens=False
            )
            id_chunks.append(pa.array([result.ids for result in results], _IDS_TYPE))
        ids = pa.concat_arrays(id_chunks).take(np.concatenate(positions).argsort())
        cacheable = misses[
            pc.binary_length(pieces).to_numpy()[misses] <= _MAX_CACHED_WORD_LENGTH
        ]
        self._remember(pa.table({"piece": pieces, "ids": ids}).take(cacheable))
        return ids

    def _remember(self, entries: pa.Table) -> None:
        """Cache the entries. When full, evict the newer half, as frequent pieces appear early."""
        if len(self._known) + len(entries) > _MAX_CACHE_ENTRIES:
            self._known = self._known[: _MAX_CACHE_ENTRIES // 2]
        self._known = pa.concat_tables([self._known, entries])
        if self._known["piece"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        pa.default_memory_pool().release_unused()


def _can_split_on_whitespace(config: dict) -> bool:
    """Return whether text can be split before whitespace without changing its token IDs."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes whose preceding character cannot be whitespace."""
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_end = np.append(is_whitespace, False)
    is_end[1:] &= data > ord(" ")
    is_end[2:] &= data[:-1] != _TWO_BYTE_LEAD
    is_end[3:] &= (data[:-2] < _THREE_BYTE_LEADS[0]) | (
        data[:-2] > _THREE_BYTE_LEADS[1]
    )
    return is_end
