"""Exact silhouette scores (Rousseeuw, 1987) using squared Euclidean distance.

A vector's score is (b - a) / max(a, b), where a is its mean squared distance to the other members
of its group and b is the smallest mean squared distance to any other group. The score is 0 if the
group has one member or both a and b are 0, and null if there is no other group.

Distances are computed from per-group summary statistics, avoiding pairwise vector comparisons.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from dryspell.operators.clustering.distances import (
    as_matrix,
    find_nearest_centres,
    mean_group_distances,
)
from dryspell.operators.clustering.model import Model, PredictionSpec, assign
from dryspell.sources.scratch import materialize

GROUPS_PER_TASK = 1_000
VECTORS_PER_TASK = 5_000
BROADCAST_BYTES = 64 << 20


def score_members(vectors: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add ``cluster`` and ``silhouette`` columns to the models' training vectors."""
    prediction_spec = PredictionSpec(
        "cluster int, a double, b double", _mean_cluster_distances
    )
    return (
        assign(vectors, models, prediction_spec)
        .withColumn("silhouette", _silhouette_score())
        .drop("a", "b")
    )


def score_models(vectors: DataFrame, models: Sequence[Model]) -> list[float | None]:
    """Compute each model's mean silhouette score in a single pass over the training vectors."""
    mean_scores = dict(
        score_members(vectors, models).groupBy("model").avg("silhouette").collect()
    )
    return [mean_scores.get(model_index) for model_index in range(len(models))]


def score_labels(
    vectors: DataFrame,
    groups_per_task: int = GROUPS_PER_TASK,
    vectors_per_task: int = VECTORS_PER_TASK,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Compute silhouette scores for unscaled vectors grouped by ``label``, ignoring null labels.

    Returns each label's size and mean score, plus the mean over all vectors. If the estimated
    size of the label summaries is at most ``broadcast_bytes``, they are broadcast to avoid
    shuffling the vectors. Otherwise both sides are shuffled. In both cases, a task compares at
    most ``vectors_per_task`` vectors with ``groups_per_task`` labels at a time.
    """
    vectors = vectors.filter(isnotnull("label")).select("member", "label", "features")
    groups = materialize(_summarize_labels(vectors))
    summary_bytes = F.sum(
        8 * (size("mean") + 3) + octet_length(col("id").cast("string"))
    )
    n_groups, n_vectors, size_bytes = groups.agg(
        count("*"), F.sum("size"), summary_bytes
    ).first()
    if not n_groups or size_bytes <= broadcast_bytes:
        distances = _compare_with_broadcast_groups(
            vectors, groups, vectors_per_task, groups_per_task
        )
    else:
        grid_shape = math.ceil(n_vectors / vectors_per_task), math.ceil(
            n_groups / groups_per_task
        )
        distances = _tile_by_tile(vectors, groups, *grid_shape)
    scores = materialize(
        distances.groupBy("label").agg(
            count("*").alias("n_members"),
            avg(_silhouette_score()).alias("label_silhouette"),
        )
    )
    overall_mean = F.sum(col("n_members") * col("label_silhouette")) / F.sum(
        "n_members"
    )
    return scores.withColumn(
        "silhouette", lit(scores.agg(overall_mean).first()[0]).cast("double")
    )


def _silhouette_score() -> Column:
    a, b = col("a"), col("b")
    non_singleton_score = when(a < math.inf, try_divide(b - a, greatest(a, b)))
    return when(b < math.inf, zeroifnull(non_singleton_score))


def _mean_cluster_distances(points: np.ndarray, model: Model) -> dict[str, np.ndarray]:
    groups = [
        {
            "id": cluster_id,
            "size": cluster.size,
            "mean": cluster.mean,
            "spread": max(cluster.squared_error - cluster.gain, 0.0) / cluster.size,
        }
        for cluster_id, cluster in enumerate(model.clusters)
        if cluster.size
    ]
    cluster_ids = find_nearest_centres(points, model.centres)["cluster"]
    return {"cluster": cluster_ids, **mean_group_distances(points, cluster_ids, groups)}


def _summarize_labels(vectors: DataFrame) -> DataFrame:
    """Return the count, mean vector and total variance (``spread``) for each label (``id``)."""
    # Special-case constant features so that rounding error can't make a or b slightly nonzero.
    is_constant = F.min("value") == F.max("value")
    coordinates = sort_array(collect_list(struct("place", "mean")))
    return (
        vectors.select(
            col("label").alias("id"), posexplode("features").alias("place", "value")
        )
        .groupBy("id", "place")
        .agg(
            count("*").alias("size"),
            when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
            when(is_constant, 0.0).otherwise(var_pop("value")).alias("variance"),
        )
        .groupBy("id")
        .agg(
            F.max("size").alias("size"),
            coordinates["mean"].alias("mean"),
            F.sum("variance").alias("spread"),
        )
    )


def _compare_with_broadcast_groups(
    vectors: DataFrame, groups: DataFrame, vector_batch_size: int, group_batch_size: int
) -> DataFrame:
    """Broadcast the group summaries and compute each vector's ``a`` and ``b`` in batches."""
    broadcast_groups = vectors.sparkSession.sparkContext.broadcast(
        groups.toArrow().combine_chunks()
    )

    @arrow_udf("struct<a double, b double>")
    def compute_distances(features: pa.Array, labels: pa.Array) -> pa.Array:
        points = as_matrix(features)
        ids = np.asarray(labels)
        min_distances = {name: np.full(len(ids), np.inf) for name in ("a", "b")}
        for group_batch in map(
            pa.RecordBatch.to_pylist,
            broadcast_groups.value.to_batches(group_batch_size),
        ):
            for row_slice in (
                slice(start, start + vector_batch_size)
                for start in range(0, len(ids), vector_batch_size)
            ):
                for name, distances in mean_group_distances(
                    points[row_slice], ids[row_slice], group_batch
                ).items():
                    min_distances[name][row_slice] = np.minimum(
                        min_distances[name][row_slice], distances
                    )
        return pa.StructArray.from_arrays(
            list(min_distances.values()), names=list(min_distances)
        )

    return vectors.withColumn("found", compute_distances("features", "label")).select(
        "label", "found.*"
    )


def _tile_by_tile(
    vectors: DataFrame, groups: DataFrame, n_vector_buckets: int, n_group_buckets: int
) -> DataFrame:
    """Hash vectors and groups into buckets and compute distances for each bucket pair (tile).

    Vectors are bucketed by member, so tile size stays bounded even if the labels are skewed.
    """

    def hash_bucket(key: str, n_buckets: int) -> Column:
        return pmod(xxhash64(key), n_buckets).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def compute_tile_distances(
        tile_vectors: pa.Table, tile_groups: pa.Table
    ) -> pa.Table:
        points = as_matrix(tile_vectors["features"].combine_chunks())
        distances = mean_group_distances(
            points, np.asarray(tile_vectors["label"]), tile_groups.to_pylist()
        )
        return pa.table(
            {
                "member": tile_vectors["member"],
                "label": tile_vectors["label"],
                **distances,
            }
        )

    left = vectors.withColumns(
        {
            "row": hash_bucket("member", n_vector_buckets),
            "column": explode_buckets(n_group_buckets),
        }
    )
    right = groups.withColumns(
        {
            "row": explode_buckets(n_vector_buckets),
            "column": hash_bucket("id", n_group_buckets),
        }
    )
    schema = vectors.drop("features").schema.add("a", "double").add("b", "double")
    return (
        left.groupBy("row", "column")
        .cogroup(right.groupBy("row", "column"))
        .applyInArrow(compute_tile_distances, schema)
        .groupBy("member", "label")
        .agg(F.min("a").alias("a"), F.min("b").alias("b"))
    )
