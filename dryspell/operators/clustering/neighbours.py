"""Exact k-nearest-neighbour search over states, without a cross join.

States are sorted along a Z-order curve and partitioned into blocks of similar profiles. A profile's
neighbours within its own block give an upper bound on the search radius, and only blocks whose
bounding box intersects that radius are searched.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from dryspell.functions.values import COMPARISON_DECIMALS
from dryspell.operators.clustering.distances import as_matrix, squared_distances
from dryspell.operators.clustering.scaling import FeatureSpace, Scaling
from dryspell.operators.combining import join_lookup
from dryspell.operators.ordering import add_row_numbers, get_top_rows
from dryspell.sources.scratch import materialize

BLOCK_STATES = 500

_Z_ORDER_BITS = 62

# Treat profiles that differ only by floating-point summation error as identical.
_PROFILE_DECIMALS = 11


def nearest_states(
    space: FeatureSpace,
    feature_set: str,
    n_neighbours: int = 5,
    block_states: int = BLOCK_STATES,
) -> DataFrame:
    """Return each state's nearest neighbours as ``position``, ``neighbour`` and ``distance``.

    Uses Euclidean distance on standardized features, breaking ties by the neighbour's state code.
    Each distinct profile is queried once and contributes at most ``n_neighbours + 1`` candidates,
    so the search scales to any number of duplicate profiles.
    """
    scaling = space.scaling(feature_set)
    top_k = n_neighbours + 1
    states = _standardize_with_z_order(
        space.vectors.filter(col("feature_set") == feature_set), scaling
    )
    candidates = get_top_rows(states, ["state_abb"], top_k, within=["profile"])
    # Block size and block count both grow with the square root of the number of states.
    block_size = max(block_states, math.isqrt(scaling.size), top_k)
    z_ordered = add_row_numbers(
        candidates.withColumnRenamed("position", "copy"), ["curve", "state_abb"]
    )
    # Merge the remainder into the last block so that no block is too small to bound the radius.
    last_block = max(z_ordered.count() // block_size - 1, 0)
    block_id = least(floor((col("position") - 1) / block_size), lit(last_block))
    blocks = z_ordered.select(block_id.alias("block"), "copy", "state_abb", "profile")

    matches = _search_candidate_blocks(
        _find_candidate_blocks(blocks, len(scaling.means), top_k),
        blocks,
        block_size,
        top_k,
    )
    nearest = get_top_rows(
        matches, ["compared", "neighbour"], top_k, within=["profile"]
    )
    ranked = sort_array(collect_list(struct("position", "neighbour", "distance")))
    neighbours_by_profile = nearest.groupBy("profile").agg(ranked.alias("ranked"))
    other_states = F.filter("ranked", lambda x: x["neighbour"] != col("state_abb"))
    return (
        join_lookup(states, neighbours_by_profile, ["profile"])
        .select("state_abb", posexplode(other_states).alias("place", "other"))
        .withColumn("position", col("place") + 1)
        .filter(col("position") <= n_neighbours)
        .select("state_abb", "position", "other.neighbour", "other.distance")
    )


def _standardize_with_z_order(vectors: DataFrame, scaling: Scaling) -> DataFrame:
    """Compute each state's standardized ``profile`` and bit-interleaved Z-order key, ``curve``."""

    @arrow_udf("struct<profile array<double>, curve long>")
    def encode_z_order(features: pa.Array) -> pa.Array:
        points = scaling.apply(as_matrix(features)).round(_PROFILE_DECIMALS) + 0.0
        n_bits = _Z_ORDER_BITS // points.shape[1]
        quantized = ((np.tanh(points / 2) + 1) / 2 * ((1 << n_bits) - 1)).astype(
            np.int64
        )
        z_keys = np.zeros(len(points), np.int64)
        for bit in reversed(range(n_bits)):
            for feature in quantized.T:
                z_keys = z_keys << 1 | feature >> bit & 1
        return pa.StructArray.from_arrays(
            [pa.array(points.tolist()), z_keys], ["profile", "curve"]
        )

    encoded = vectors.select("state_abb", encode_z_order("features").alias("place"))
    return materialize(encoded.select("state_abb", "place.*"))


def _find_candidate_blocks(blocks: DataFrame, n_features: int, top_k: int) -> DataFrame:
    """Pair each distinct ``profile`` with every ``block`` that may contain a nearest neighbour."""
    lower_bounds, upper_bounds = (
        array(*(agg_fn(get("profile", i)) for i in range(n_features)))
        for agg_fn in (F.min, F.max)
    )
    extents = sorted(blocks.groupBy("block").agg(lower_bounds, upper_bounds).collect())
    bboxes = np.array([bbox for _, *bbox in extents])

    def find_blocks_in_radius(block: pa.Table) -> pa.Table:
        profiles = (
            block["profile"].filter(block["copy"].to_numpy() == 1).combine_chunks()
        )
        points = as_matrix(profiles)
        candidates = as_matrix(block["profile"].combine_chunks())
        query_ids, block_ids = [], []
        for i, point in enumerate(points):
            radius = np.sqrt(
                np.sort(squared_distances(candidates, [point])[0])[:top_k].max()
            )
            bbox_distances = np.linalg.norm(
                point - point.clip(bboxes[:, 0], bboxes[:, 1]), axis=1
            )
            nearby_blocks = np.flatnonzero(
                bbox_distances <= radius + 2 * 10.0**-COMPARISON_DECIMALS
            ).tolist()
            query_ids += [i] * len(nearby_blocks)
            block_ids += nearby_blocks
        return pa.table(
            {
                "block": np.int64(block_ids),
                "profile": profiles.take(np.int64(query_ids)),
            }
        )

    queries = blocks.groupBy("block").applyInArrow(
        find_blocks_in_radius, "block long, profile array<double>"
    )
    return materialize(queries)


def _search_candidate_blocks(
    queries: DataFrame, blocks: DataFrame, block_size: int, top_k: int
) -> DataFrame:
    """Find the ``top_k`` nearest states to each query profile in each of its candidate blocks.

    To limit skew, each block's queries are salted into buckets of about ``block_size`` rows.
    """

    def search_block(query_batch: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("state_abb")
        profiles = query_batch["profile"].combine_chunks()
        points = as_matrix(candidates["profile"].combine_chunks())
        indices = np.empty((len(profiles), min(top_k, len(candidates))), np.int64)
        distances = np.empty(indices.shape)
        for i, point in enumerate(as_matrix(profiles)):
            all_distances = np.sqrt(squared_distances(points, [point])[0])
            indices[i] = all_distances.round(COMPARISON_DECIMALS).argsort(
                kind="stable"
            )[:top_k]
            distances[i] = all_distances[indices[i]]
        return pa.table(
            {
                "profile": profiles.take(np.arange(indices.size) // indices.shape[1]),
                "neighbour": candidates["state_abb"].take(indices.ravel()),
                "distance": distances.ravel(),
                "compared": distances.ravel().round(COMPARISON_DECIMALS),
            }
        )

    # Small enough to broadcast: one row per block, like the bounding boxes.
    bucket_counts = broadcast(
        queries.groupBy("block").agg(ceil(count("*") / block_size).alias("piles"))
    )
    salted_queries = queries.join(bucket_counts, "block").withColumn(
        "pile", pmod(xxhash64("profile"), "piles")
    )
    all_salts = explode(sequence(lit(0), col("piles") - 1))
    replicated_blocks = blocks.join(bucket_counts, "block").withColumn(
        "pile", all_salts
    )
    schema = "profile array<double>, neighbour string, distance double, compared double"
    return (
        salted_queries.drop("piles")
        .groupBy("block", "pile")
        .cogroup(replicated_blocks.drop("piles").groupBy("block", "pile"))
        .applyInArrow(search_block, schema)
    )
