"""Build feature vectors for clustering.

Every vector builder returns the input's key columns plus ``feature_set``, ``member`` (a unique
row ID within the feature set) and ``features`` (an array of finite doubles).
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    forall,
    get,
    isnotnull,
    lit,
    raise_error,
    size,
    transform,
    when,
)

from dryspell.functions.records import explode_structs, make_struct
from dryspell.functions.values import all_not_null, is_finite, row_hash, translate
from dryspell.schema import (
    DROUGHT_COLUMNS,
    DROUGHT_LEVELS,
    LEVEL_COLUMNS,
    LEVEL_WEIGHTS,
    READING_KEY,
)


@dataclass(frozen=True)
class FeatureSet:
    """The drought levels used as features, and the final cluster names by ascending severity."""

    name: str
    levels: tuple[str, ...]
    cluster_names: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The feature matrix column names for these levels."""
        return [LEVEL_COLUMNS[level] for level in self.levels]

    @property
    def k(self) -> int:
        """The number of clusters in the final model."""
        return len(self.cluster_names)

    def with_k(self, k: int) -> "FeatureSet":
        """Return this feature set with k clusters, named by severity rank if k has changed."""
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        rank_names = tuple(f"severity_{rank}_of_{k}" for rank in range(1, k + 1))
        return self if k == self.k else replace(self, cluster_names=rank_names)

    def weighted_area(self, profile: Sequence[float] | Column) -> float | Column:
        """Return the level-weighted sum of the areas in a sequence or an array column."""
        return sum(
            profile[i] * LEVEL_WEIGHTS[level] for i, level in enumerate(self.levels)
        )

    def unpacked(self) -> list[Column]:
        """Expand the ``features`` array into one named column per level."""
        return [get("features", i).alias(name) for i, name in enumerate(self.columns)]


WITH_D0 = FeatureSet(
    "with_d0", DROUGHT_LEVELS, ("low", "moderate", "moderate_high", "severe")
)
WITHOUT_D0 = FeatureSet("without_d0", DROUGHT_LEVELS[1:], ("low", "moderate", "severe"))
FEATURE_SETS = (WITH_D0, WITHOUT_D0)

WIDE = "wide"


def per_feature_set(
    sets: Sequence[FeatureSet], expr_fn: Callable[[FeatureSet], Column]
) -> Column:
    """Return a column that evaluates to the ``expr_fn`` expression for each row's feature set."""
    return translate(col("feature_set"), {fs.name: expr_fn(fs) for fs in sets})


def flag_complete(
    matrix: DataFrame, sets: Sequence[FeatureSet] = FEATURE_SETS
) -> DataFrame:
    """Add a ``complete_<name>`` flag per feature set, true if none of its features are null."""
    return matrix.withColumns(
        {f"complete_{fs.name}": all_not_null(fs.columns) for fs in sets}
    )


def omitted_states(
    matrix: DataFrame, sets: Sequence[FeatureSet] = FEATURE_SETS
) -> DataFrame:
    """Return the non-null states excluded from each feature set, with their missing levels."""

    def build_missing_levels(fs: FeatureSet) -> Column:
        missing = (
            when(~is_finite(col(LEVEL_COLUMNS[level])), level) for level in fs.levels
        )
        return make_struct(feature_set=fs.name, missing_levels=concat_ws(",", *missing))

    return (
        matrix.filter(isnotnull("state_abb"))
        .select("state_abb", explode_structs(map(build_missing_levels, sets)))
        .filter(col("missing_levels") != "")
    )


def state_vectors(
    matrix: DataFrame,
    sets: Sequence[FeatureSet] = FEATURE_SETS,
    missing: Literal["drop", "zero", "error"] = "drop",
) -> DataFrame:
    """Build one vector per feature set and non-null state in the state-by-level matrix.

    ``missing`` controls how a missing feature is handled: drop the state from that feature set,
    fill the feature with 0, or fail the job.
    """
    structs = (
        make_struct(feature_set=fs.name, features=array(*fs.columns)) for fs in sets
    )
    vectors = matrix.filter(isnotnull("state_abb")).select(
        "state_abb", col("state_abb").alias("member"), explode_structs(structs)
    )
    is_complete = forall("features", is_finite)
    if missing == "drop":
        return vectors.filter(is_complete)
    if missing == "zero":
        filled = transform("features", lambda x: when(is_finite(x), x).otherwise(0.0))
        return vectors.withColumn("features", filled)
    if missing == "error":
        error = raise_error(
            concat("state_abb", lit(" lacks a feature of "), "feature_set")
        )
        validated = when(is_complete, col("features")).otherwise(error)
        return vectors.withColumn("features", validated)
    raise ValueError(f"missing must be 'drop', 'zero' or 'error', not {missing!r}")


def reading_vectors(area_shares: DataFrame) -> DataFrame:
    """Build one vector per distinct row of the wide area table that has all five drought levels."""
    columns = [*READING_KEY, *DROUGHT_COLUMNS]
    is_complete = reduce(
        operator.and_, (is_finite(col(name)) for name in DROUGHT_COLUMNS)
    )
    return (
        area_shares.filter(is_complete)
        .select(*columns)
        .distinct()
        .select(
            *READING_KEY,
            lit(WITH_D0.name).alias("feature_set"),
            row_hash(columns).alias("member"),
            array(*DROUGHT_COLUMNS).alias("features"),
        )
    )


def wide_vectors(
    df: DataFrame, key_col: str, vector_col: str, dimensions: int
) -> DataFrame:
    """Build ``WIDE`` vectors from rows whose array has ``dimensions`` elements, all finite."""
    features = col(vector_col).cast("array<double>")
    return (
        df.filter((size(vector_col) == dimensions) & forall(vector_col, is_finite))
        .withColumns(
            {"feature_set": lit(WIDE), "member": col(key_col), vector_col: features}
        )
        .withColumnRenamed(vector_col, "features")
    )
