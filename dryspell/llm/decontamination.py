"""Benchmark contamination detection, including fragmented and reordered matches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    floor,
    lit,
    octet_length,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dryspell.llm.groups import with_prefix_sums
from dryspell.llm.tasks import rebatch_by_bytes, share, select_texts, sanitize_text
from dryspell.llm.tiling import SeedIndex
from dryspell.operators.combining import union_tables
from dryspell.sources.scratch import materialize

_ID_BYTES = 8
_MOST_BROADCAST_IDS = 1_000_000

_TILE_TYPE = pa.struct(
    {"item_word": pa.int64(), "text_word": pa.int64(), "n_words": pa.int64()}
)
_LEAK_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds and block size for benchmark leak detection.

    A document leaks an item if tiles of at least ``min_match`` words cover ``min_coverage`` of the
    item, or if any tile has at least ``long_tile`` words, regardless of item length.

    The benchmark is indexed and broadcast in blocks of ``block_bytes`` of text, plus the item that
    crosses the limit. Each block requires one scan of the documents, with no document shuffle.
    """

    min_match: int = 5
    min_coverage: float = 0.5
    block_bytes: int = 16 << 20
    long_tile: int = 13


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` per document and leaked item.

    ``documents`` requires ``doc_id`` and ``text``; ``benchmark`` requires ``item_id`` and ``text``.
    Words are alphanumeric runs, and matching ignores case, punctuation and whitespace. A tile is a
    match of ``n_words`` consecutive words at the zero-based offsets ``item_word`` and
    ``text_word``. Tiles never overlap.

    Texts are searched in full. Null texts and texts shorter than ``min_match`` words never match.
    Benchmark items are deduplicated but documents are not. Null IDs are preserved.
    """
    texts = select_texts(documents)
    items = benchmark.select(col("item_id").cast("long"), sanitize_text()).distinct()
    item_bytes = octet_length("text").cast("long") + _ID_BYTES
    with_offsets = with_prefix_sums(items, ["item_id", "text"], {"block": item_bytes})
    blocks = materialize(
        with_offsets.withColumn("block", floor(col("block") / rule.block_bytes))
    )
    block_ids = blocks.agg(collect_set("block")).first()[0] or [0]
    return union_tables(
        _find_block_leaks(texts, blocks.where(col("block") == block_id).toArrow(), rule)
        for block_id in block_ids
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` leaked and top match.

    The top match is the ``item_id``, ``coverage`` and ``n_tiles`` of the item with the highest
    coverage, with ties broken by smallest ID. These are null, 0 and 0 for clean documents. Leaks
    are aggregated across rows with the same ID, including null. See ``find_leaks`` for other edge
    cases.
    """
    n_tiles = size("tiles").alias("n_tiles")
    sort_key = struct((-col("coverage")).alias("lack"), "item_id", n_tiles)
    leak_stats = (
        find_leaks(documents, benchmark, rule)
        .groupBy(col("doc_id").alias("leaking_id"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.min(sort_key).alias("worst"),
        )
    )
    join_condition = col("doc_id").eqNullSafe(col("leaking_id"))
    flagged = documents.select("doc_id").join(leak_stats, join_condition, "left")
    return flagged.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "worst.item_id",
        coalesce(-col("worst.lack"), lit(0.0)).alias("coverage"),
        coalesce("worst.n_tiles", lit(0)).alias("n_tiles"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents that ``flag_contamination`` would flag, preserving all columns.

    Leaks are rare, so they are counted first and their IDs are broadcast for the anti join. The
    documents are shuffled only if there are more than a million leaks.
    """
    leak_ids = find_leaks(documents, benchmark, rule).select("doc_id")
    leak_ids = (
        broadcast(leak_ids)
        if leak_ids.count() <= _MOST_BROADCAST_IDS
        else leak_ids.distinct()
    )
    return documents.join(
        leak_ids, documents["doc_id"].eqNullSafe(leak_ids["doc_id"]), "left_anti"
    )


def _find_block_leaks(texts: DataFrame, items: pa.Table, rule: LeakRule) -> DataFrame:
    """Find leaks for one benchmark block, materializing them so the broadcast can be released."""
    block = SeedIndex(items["text"], rule.min_match), items["item_id"].to_pylist()
    broadcast_block = share(texts.sparkSession, block)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids = broadcast_block.value
        for batch in rebatch_by_bytes(batches):
            doc_ids = batch["doc_id"].to_pylist()
            matches = index.cover(batch["text"], rule.min_coverage, rule.long_tile)
            leaks = [
                (doc_ids[doc_idx], item_ids[item_idx], coverage, tiles)
                for doc_idx, item_idx, coverage, tiles in matches
            ]
            if leaks:
                yield pa.RecordBatch.from_struct_array(pa.array(leaks, _LEAK_TYPE))

    leaks = materialize(
        texts.mapInArrow(search_partition, from_arrow_schema(pa.schema(_LEAK_TYPE)))
    )
    broadcast_block.unpersist()
    return leaks
