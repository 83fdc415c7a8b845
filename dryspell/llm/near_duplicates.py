"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

Documents whose signatures match in a band share a *bucket*. Buckets with the same minimum id are
merged into a *cell*, so each text is shuffled once per cell rather than once per band. Selected
members of a cell, its *probes*, are compared with all other members. Comparisons run in *tiles* of
bounded size, and each tile emits at most one edge per member.

A cell that fits in one tile is resolved in a single pass. A larger cell is first probed with only
its most central member, which connects a large cluster of near duplicates in linear time. Members
still in different components go through exact prefix and length filters (Xiao et al., 2008) and
are then compared exhaustively. Bucket sizes are never capped, and a candidate is dropped only if
it is provably below the similarity threshold.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dryspell.llm.arrays import to_list_array
from dryspell.llm.groups import with_group_totals
from dryspell.llm.superminhash import ShingleSets
from dryspell.llm.tasks import map_text_batches, select_texts
from dryspell.llm.union_find import connected_components, find_local_roots
from dryspell.sources.scratch import materialize

# Ratio between consecutive size classes of shingle sets.
_CLASS_RATIO = 1.04


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``.
    The number of bands, each of ``band_rows`` slots, is chosen so that the false negative rate at
    that threshold is at most ``miss_rate``. A tile holds two blocks, each of about
    ``block_documents`` documents or ``block_shingles`` shingles, whichever is reached first.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6
    block_documents: int = 64
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must lie between 1 and 100, not {self.percent}")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet ``miss_rate``."""
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep from each cluster.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row of
    ``doc_id`` and ``text``.

    ``component_id`` is the minimum id in the connected component, and that document is kept. Texts
    are never truncated. Null, empty and blank texts have no shingles and match nothing. Rows with
    the same id are treated as one document: their matches are combined and they get the same
    result. Rows with a null id match nothing and are kept, with a null component.
    """
    texts = select_texts(documents).withColumnRenamed("doc_id", "id")
    signatures = materialize(_compute_signatures(texts, similarity))
    eligible = signatures.filter((col("n_shingles") > 0) & col("id").isNotNull())
    # Deduplicate identical shingle sets, using the minimum id as the representative.
    min_id_agg = {"component": F.min("id")}
    by_digest = materialize(with_group_totals(eligible, ["digest"], min_id_agg, ["id"]))
    entries = by_digest.filter(col("id") == col("component")).select(
        "id", "n_shingles", "component", explode("bands").alias("bucket")
    )

    members = _with_block_counts(
        _select_central_probes(_group_into_cells(entries, F.min("id"))), similarity
    )
    candidate_ids = members.groupBy("id").agg(
        (F.max("other_blocks") > 1).alias("is_crowded")
    )
    candidates = materialize(texts.join(candidate_ids, "id"))
    edges = _verify(members, candidates, similarity)
    components = connected_components(edges.union(by_digest.select("id", "component")))

    large_cell_texts = candidates.filter("is_crowded").select("id", "text")
    if not large_cell_texts.isEmpty():
        components = _resolve_large_cells(large_cell_texts, components, similarity)

    return _with_components(signatures, components).select(
        col("id").alias("doc_id"),
        "n_shingles",
        col("component").alias("component_id"),
        col("id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the distinct documents kept by ``find_near_duplicates``, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(documents, similarity)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return documents.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict:
        sets = ShingleSets.of(batch, similarity.shingle_words)
        keys = sets.band_keys(similarity.bands, similarity.band_rows)
        bands = to_list_array(keys.ravel(), np.arange(len(keys) + 1) * similarity.bands)
        return {"n_shingles": sets.sizes, "digest": sets.digests(), "bands": bands}

    return map_text_batches(
        texts, sketch_batch, "n_shingles long, digest binary, bands array<long>"
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))


def _find_unresolved_buckets(entries: DataFrame, **aggs: Column) -> DataFrame:
    """Return entries whose bucket spans multiple components, with per-bucket ``aggs`` added."""
    aggs |= {"lowest": F.min("component"), "highest": F.max("component")}
    with_aggs = with_group_totals(entries, ["bucket"], aggs, ["id"])
    return with_aggs.filter(col("lowest") < col("highest")).drop("lowest", "highest")


def _group_into_cells(entries: DataFrame, cell: Column) -> DataFrame:
    """Return one row per member and cell, using the bucket aggregate ``cell`` as the cell key."""
    by_document = (
        _find_unresolved_buckets(entries, cell=cell, n_entries=count("*"))
        .groupBy("id", "n_shingles", "component")
        .agg(collect_set("cell").alias("cell"), F.sum("n_entries").alias("centrality"))
    )
    return materialize(by_document).withColumn("cell", explode("cell"))


def _select_central_probes(members: DataFrame) -> DataFrame:
    """Flag each cell's most central member, by total size of its buckets, as the probe."""
    central_id = max_by("id", struct("centrality", "id"))
    with_centre = with_group_totals(members, ["cell"], {"centre": central_id}, ["id"])
    return with_centre.select(
        *members.columns, (col("id") == col("centre")).alias("is_probe")
    )


def _select_unresolved_pair_probes(members: DataFrame) -> DataFrame:
    """Select probes that cover every pair that could still merge two components.

    Each such pair includes a host (a member in the cell's size class) and a member outside the
    cell's largest component. The smaller of those two groups is used as the cell's probes.
    """
    with_counts = with_group_totals(
        members, ["cell", "component"], {"n_joined": count("*")}, ["id"]
    )
    is_host = _size_class(col("n_shingles")) == col("cell.size_class")
    aggs = {
        "largest": F.max(struct("n_joined", "component")),
        "n_guests": count_if(~is_host),
    }
    has_fewer_hosts = col("n_guests") > col("largest.n_joined")
    is_outside_largest = col("component") != col("largest.component")
    return with_group_totals(materialize(with_counts), ["cell"], aggs, ["id"]).select(
        *members.columns,
        when(has_fewer_hosts, is_host).otherwise(is_outside_largest).alias("is_probe"),
    )


def _with_block_counts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add the number of blocks each cell needs for its probes and for its other members."""
    capacity = similarity.block_shingles
    is_probe = col("is_probe")
    load = least(
        greatest("n_shingles", lit(capacity // similarity.block_documents)),
        lit(capacity),
    )
    loads = {
        "probe_blocks": F.sum(when(is_probe, load)),
        "other_blocks": F.sum(when(~is_probe, load)),
    }
    with_loads = with_group_totals(materialize(members), ["cell"], loads, ["id"])
    return materialize(
        with_loads.withColumns({name: ceil(col(name) / capacity) for name in loads})
    )


def _verify(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each probe block with every other block in its cell by exact Jaccard similarity."""

    def find_edges(tile: pa.Table) -> pa.Table:
        sets = ShingleSets.of(tile["text"], similarity.shingle_words)
        ids, nodes = np.unique(tile["id"].to_numpy(), return_inverse=True)
        left, right = sets.similar_pairs(similarity.percent)
        roots = ids[find_local_roots(len(ids), nodes[left], nodes[right])]
        return pa.table({"id": ids[roots < ids], "component": roots[roots < ids]})

    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    id_hash = xxhash64("id")
    block = when(col("is_probe"), pmod(id_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(id_hash, other_blocks)
    )
    n_partners = when(col("is_probe"), probe_blocks + other_blocks).otherwise(
        probe_blocks
    )
    tile_assignments = (
        members.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter(col("partner") != block)
        .select("id", "cell", sort_array(array(block, "partner")).alias("tile"))
    )
    tiles = tile_assignments.join(texts.select("id", "text"), "id").groupBy(
        "cell", "tile"
    )
    return materialize(tiles.applyInArrow(find_edges, "id long, component long"))


def _resolve_large_cells(
    texts: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Update the components with the remaining matches among members of multi-tile cells."""
    entries = _bucket_by_rare_shingles(_with_components(texts, components), similarity)
    cells = _group_into_cells(entries, F.min(struct("id", "size_class")))
    if not cells.count():
        return components
    members = _with_block_counts(_select_unresolved_pair_probes(cells), similarity)
    return connected_components(_verify(members, texts, similarity).union(components))


def _bucket_by_rare_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket each document by every shingle that could be the rarest it shares with a match.

    Given their rarest shared shingle, two documents overlap in at most ``reach`` shingles: that one
    and the more frequent ones. This bounds the size of a matching document. Buckets are keyed by
    shingle and by the size class of a pair's smaller document, its *host*. A document is assigned
    only to buckets with a small enough host, so widespread boilerplate groups only the documents
    that contain little else.
    """

    def shingle_batch(batch: pa.Array) -> dict:
        sets = ShingleSets.of(batch, similarity.shingle_words)
        elements = to_list_array(sets.elements.view(np.int64), sets.bounds)
        return {"n_shingles": sets.sizes, "bucket": elements}

    sets = materialize(
        map_text_batches(texts, shingle_batch, "n_shingles long, bucket array<long>")
    )
    shingles = sets.withColumn("bucket", explode("bucket"))
    frequency_window = Window.partitionBy("id").orderBy(desc("frequency"), "bucket")
    max_overlap = col("reach")
    size = col("n_shingles")
    percent = similarity.percent
    rare_shingles = materialize(
        with_group_totals(shingles, ["bucket"], {"frequency": count("*")}, ["id"])
        .filter(col("frequency") > 1)
        .withColumn("reach", row_number().over(frequency_window).cast("long"))
        .filter(100 * max_overlap >= percent * size)
    )
    max_host_size = least(size, floor(max_overlap * (100 + percent) / percent) - size)
    size_classes = sequence(
        _size_class(ceil(size * percent / 100)), _size_class(max_host_size)
    )
    by_class = rare_shingles.withColumn("size_class", explode(size_classes))
    can_host = (max_host_size == size) & (col("size_class") == _size_class(size))
    entries = _find_unresolved_buckets(
        by_class.withColumn("bucket", xxhash64("bucket", "size_class")),
        smallest_host=F.min(when(can_host, size)),
    )
    return materialize(entries.filter(col("smallest_host") <= max_host_size))


def _size_class(n_shingles: Column) -> Column:
    return floor(log(_CLASS_RATIO, n_shingles))
