"""Write and read a corpus as shards of bit-packed token ids.

An output directory holds the ``manifest`` table and one subdirectory per run, with shard files in
the ``bit_packing`` format. Each task attempt writes its own files, and only those listed in the
manifest are committed, so a lost executor or a failed run never exposes a partially written corpus.
"""

import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, xxhash64

from dryspell.llm.arrays import counts_to_offsets, run_starts
from dryspell.llm.bit_packing import ShardReader, ShardWriter, min_bit_width
from dryspell.llm.encoding import Encoder
from dryspell.llm.groups import with_prefix_sums
from dryspell.llm.tasks import rebatch_by_bytes, share, select_texts
from dryspell.sources.files import Location
from dryspell.sources.outputs import OutputFolder
from dryspell.sources.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SHARD_IDS = 1 << 26

# Larger batches contain a higher proportion of repeated words.
_TOKENIZE_BATCH_BYTES = 4 << 20
_READ_BATCH_IDS = 1 << 20


def write_token_shards(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
    tokens_per_shard: int = SHARD_IDS,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id`` and write shards by ascending ``doc_id``.

    Returns the written manifest, with one row per shard: ``file``, ``start`` (the token count of
    all preceding shards), ``n_tokens`` and ``n_documents``. ``tokens_per_shard`` is a soft limit.
    ``tokenizer_file`` is read by the calling process, by default from TOKENIZER_DIR. Executors must
    be able to access ``output_dir`` through PyArrow; the default is in the shared directory.

    Null or empty text is written as ``eos_id`` alone. Every row is written, including duplicates.
    Null ids sort first, and rows with the same id are ordered deterministically.
    """
    spark = documents.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    bit_width = min_bit_width(max(encoder.n_ids, eos_id + 1))
    shared_encoder = share(spark, encoder)
    outputs = OutputFolder(spark, output_dir)
    shards_uri = Location(spark, outputs.path(f"shards_{uuid.uuid4().hex}")).uri()

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        task = TaskContext.get()
        text_batches = rebatch_by_bytes(batches, _TOKENIZE_BATCH_BYTES)
        fs, path = FileSystem.from_uri(shards_uri)
        for shard_idx, first_batch in enumerate(text_batches):
            filename = f"shard-{task.partitionId():07d}-{shard_idx:05d}-{task.taskAttemptId()}.ids"
            fs.create_dir(path)
            with fs.open_output_stream(posixpath.join(path, filename)) as file:
                writer = ShardWriter(file, bit_width)
                for batch in chain([first_batch], text_batches):
                    ids, offsets = shared_encoder.value.encode(batch["text"])
                    ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                    writer.append(batch["doc_id"], ids_with_eos, np.diff(offsets) + 1)
                    if writer.n_ids >= tokens_per_shard:
                        break
                writer.finish()
            totals = {"n_tokens": [writer.n_ids], "n_documents": [writer.n_documents]}
            yield pa.record_batch(
                {"file": [posixpath.join(shards_uri, filename)], **totals}
            )

    sort_keys = ["doc_id", "tie"]
    sorted_texts = (
        select_texts(documents)
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_texts.mapInArrow(
        write_shards, "file string, n_tokens long, n_documents long"
    )
    manifest = with_prefix_sums(
        materialize(shards), ["file"], {"start": col("n_tokens")}
    )
    return outputs.write(
        "manifest", manifest.select("file", "start", "n_tokens", "n_documents")
    )


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Read the manifest's shards as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document.

    ``start`` is the token count of all preceding documents. ``ids`` is binary: the document's token
    ids, including EOS, as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = FileSystem.from_uri(shard["file"])
            with fs.open_input_file(path) as file:
                yield from _read_documents(ShardReader(file), shard["start"])

    shards = manifest.select("file", "start").repartitionByRange(
        manifest.count() or 1, "start"
    )
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def checksum_token_shards(manifest: DataFrame) -> DataFrame:
    """Return ``read_token_shards`` output with ``ids`` replaced by its checksum, ``ids_crc32``."""
    return read_token_shards(manifest).withColumn("ids_crc32", crc32("ids")).drop("ids")


def _read_documents(reader: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
    offsets = counts_to_offsets(reader.documents["n_ids"])
    batch_starts = np.flatnonzero(run_starts(offsets[:-1] // _READ_BATCH_IDS))
    for start, end in pairwise([*batch_starts, len(reader.documents)]):
        entries = reader.documents[start:end]
        ids = reader.read(offsets[start], offsets[end])
        byte_offsets = (offsets[start : end + 1] - offsets[start]) * ids.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        binary_ids = pa.Array.from_buffers(pa.large_binary(), len(entries), buffers)
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": shard_start + offsets[start:end],
                "n_tokens": entries["n_ids"].copy(),
                "ids": binary_ids.cast(pa.binary()),
            }
        )
