"""Shard file format: fixed-width, bit-packed token IDs with an index for random access.

File layout (all little-endian):

1. Blocks of ``ids_per_block`` IDs; the last may be partial. ID ``i`` in a block occupies ``width``
   bits starting at bit ``i * width``, least significant bit first.
2. The byte offset of each block and the end offset of the last, as 64-bit integers.
3. One ``DOCUMENT_DTYPE`` entry per document.
4. The ``FOOTER_DTYPE`` footer.
"""

import numpy as np
import pyarrow as pa

BLOCK_IDS = 1 << 16

MAGIC = b"DRYIDS01"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<i8")])
FOOTER_DTYPE = np.dtype(
    [
        ("width", "<i8"),
        ("block_ids", "<i8"),
        ("n_blocks", "<i8"),
        ("n_documents", "<i8"),
    ]
    + [("magic", "S8")]
)

# Groups of eight IDs are always byte-aligned, so each of the eight lanes has a constant stride.
_LANES = 8


def min_bit_width(vocab_size: int) -> int:
    """Return the minimum bit width needed to represent every ID below ``vocab_size``."""
    return max((vocab_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack IDs using ``width`` bits each (at most 32)."""
    if not len(ids):
        return b""
    if int(ids.max()) >> width:
        raise ValueError(f"the id {ids.max()} does not fit into {width} bits")
    lanes = np.zeros((-(-len(ids) // _LANES), _LANES), np.uint64)
    lanes.ravel()[: len(ids)] = ids
    packed = np.zeros((len(lanes), width + 8), np.uint8)
    for lane in range(_LANES):
        byte, bit = divmod(lane * width, 8)
        lane_view = np.ndarray(len(lanes), "<u8", packed, byte, packed.strides[:1])
        lane_view |= lanes[:, lane] << np.uint64(bit)
    return packed[:, :width].tobytes()[: -(-len(ids) * width // 8)]


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` IDs as uint32 values."""
    lanes = np.empty((-(-count // _LANES), _LANES), "<u4")
    padded = packed + bytes(width + 8)
    for lane in range(_LANES):
        byte, bit = divmod(lane * width, 8)
        lane_view = np.ndarray(len(lanes), "<u8", padded, byte, (width,))
        lanes[:, lane] = (lane_view >> np.uint64(bit)) & np.uint64((1 << width) - 1)
    return lanes.ravel()[:count]


class ShardWriter:
    """Streams documents to an open file, buffering only the index and one block."""

    def __init__(
        self, file: pa.NativeFile, width: int, ids_per_block: int = BLOCK_IDS
    ) -> None:
        if ids_per_block % _LANES:
            raise ValueError(f"a block must hold a multiple of {_LANES} ids")
        self._file = file
        self._width = width
        self._block_ids = ids_per_block
        self._waiting = np.empty(0, np.uint32)
        self._offsets, self._index = [0], bytearray()
        self.n_ids = self.n_documents = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Append documents from a flat array of token IDs and per-document token counts."""
        entries = np.empty(len(doc_ids), DOCUMENT_DTYPE)
        entries["doc_id"], entries["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        entries["n_ids"] = token_counts
        self._index += entries.tobytes()
        self.n_ids += len(token_ids)
        self.n_documents += len(entries)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the index and footer."""
        if len(self._waiting):
            self._write_block()
        footer = (
            self._width,
            self._block_ids,
            len(self._offsets) - 1,
            self.n_documents,
            MAGIC,
        )
        self._file.write(np.array(self._offsets, "<i8").tobytes())
        self._file.write(self._index)
        self._file.write(np.array(footer, FOOTER_DTYPE).tobytes())

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        self._offsets.append(
            self._offsets[-1] + self._file.write(pack(block, self._width))
        )


class ShardReader:
    """Random-access reader for an open shard. ``documents`` holds ``DOCUMENT_DTYPE`` entries."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        index_end = max(file.size() - FOOTER_DTYPE.itemsize, 0)
        footer = file.read_at(FOOTER_DTYPE.itemsize, index_end)
        if len(footer) < FOOTER_DTYPE.itemsize or not footer.endswith(MAGIC):
            raise ValueError("not a complete shard of token ids")
        self.width, self._block_ids, n_blocks, n_documents, _ = np.frombuffer(
            footer, FOOTER_DTYPE
        ).item()
        index_bytes = 8 * (n_blocks + 1) + DOCUMENT_DTYPE.itemsize * n_documents
        index = file.read_at(index_bytes, index_end - index_bytes)
        self._offsets = np.frombuffer(index, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(
            index, DOCUMENT_DTYPE, offset=self._offsets.nbytes
        )
        self.n_ids = int(self.documents["n_ids"].sum())

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token IDs at positions ``[start, end)``, fetching only the required blocks."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"ids {start} to {end} are not among the shard's {self.n_ids}"
            )
        first_block, n_skipped = divmod(start, self._block_ids)
        byte_start, byte_end = self._offsets[
            [first_block, -(-end // self._block_ids)]
        ].tolist()
        packed = self._file.read_at(byte_end - byte_start, byte_start)
        return unpack(packed, self.width, n_skipped + end - start)[n_skipped:]
