"""Agreement between two clusterings of the same vectors, independent of cluster numbering.

Agreement is defined over pairs of vectors, but the pairs are never materialized. They are counted
from the contingency table of the two models' cluster assignments.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, map_from_arrays

from dryspell.functions.records import nested_literal
from dryspell.operators.clustering.model import Model, evaluate
from dryspell.operators.combining import create_small_table

# Vector counts keyed by (cluster in the first model, cluster in the second model).
Contingency = Mapping[tuple[int, int], int]


def compare_seeds(vectors: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return one row of agreement scores per pair of models differing only by seed, in one pass."""
    models = sorted(models, key=lambda model: model.fit.seed)
    model_pairs = [
        (a, b)
        for (a, model_a), (b, model_b) in combinations(enumerate(models), 2)
        if replace(model_a.fit, seed=model_b.fit.seed) == model_b.fit
    ]
    tables = _build_contingency_tables(vectors, models, model_pairs)
    rows = (
        {
            "feature_set": models[a].fit.feature_set,
            "k": models[a].fit.k,
            "seed_a": models[a].fit.seed,
            "seed_b": models[b].fit.seed,
            "n_states": models[a].scaling.size,
            **rand_indices(tables[a, b]),
            "centres_a": models[a].centres_json(),
            "centres_b": models[b].centres_json(),
        }
        for a, b in model_pairs
    )
    schema = (
        "feature_set string, k int, seed_a int, seed_b int, n_states bigint,"
        " agreement double, adjusted_agreement double, centres_a string, centres_b string"
    )
    return create_small_table(vectors.sparkSession, rows, schema)


def rand_indices(table: Contingency) -> dict[str, float | None]:
    """Compute the Rand index and adjusted Rand index. Both are None for fewer than two vectors.

    ``agreement`` is the fraction of pairs that both clusterings group together or both separate.
    ``adjusted_agreement`` is corrected for chance (Hubert and Arabie, 1985), which makes it
    comparable across cluster counts.
    """
    n_pairs = math.comb(sum(table.values()), 2)
    if not n_pairs:
        return {"agreement": None, "adjusted_agreement": None}
    sizes_a, sizes_b = Counter(), Counter()
    for (cluster_a, cluster_b), size in table.items():
        sizes_a[cluster_a] += size
        sizes_b[cluster_b] += size
    pairs_a = _count_pairs(sizes_a.values())
    pairs_b = _count_pairs(sizes_b.values())
    discordant = pairs_a + pairs_b - 2 * _count_pairs(table.values())
    expected_discordant = (
        pairs_a * (n_pairs - pairs_b) + pairs_b * (n_pairs - pairs_a)
    ) / n_pairs
    return {
        "agreement": 1 - discordant / n_pairs,
        "adjusted_agreement": (
            1 - discordant / expected_discordant if discordant else 1.0
        ),
    }


def _count_pairs(sizes: Iterable[int]) -> int:
    return sum(math.comb(size, 2) for size in sizes)


def _build_contingency_tables(
    vectors: DataFrame, models: Sequence[Model], model_pairs: Sequence[tuple[int, int]]
) -> Mapping[tuple[int, int], Contingency]:
    """Build a contingency table for each pair of model indices."""
    pairs_by_feature_set = defaultdict(list)
    for a, b in model_pairs:
        pairs_by_feature_set[models[a].fit.feature_set].append({"a": a, "b": b})
    pair_lookup = nested_literal(
        pairs_by_feature_set, "map<string, array<struct<a int, b int>>>"
    )
    cluster_by_model = col("cluster_by_model")
    cells = (
        evaluate(vectors, models)
        .withColumn(
            "cluster_by_model", map_from_arrays("outcomes.model", "outcomes.cluster")
        )
        .select(cluster_by_model, inline(pair_lookup[col("feature_set")]))
        .groupBy("a", "b", cluster_by_model[col("a")], cluster_by_model[col("b")])
        .count()
    )
    tables = defaultdict(dict)
    for a, b, cluster_a, cluster_b, size in cells.collect():
        tables[a, b][cluster_a, cluster_b] = size
    return tables
