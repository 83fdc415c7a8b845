"""Expressions for drought levels, weights and the severity index on the long-format table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from dryspell.functions.values import translate
from dryspell.schema import DROUGHT_LEVELS, LEVEL_COLUMNS, LEVEL_WEIGHTS, NO_DROUGHT


def in_drought() -> Column:
    """Return true for any level, known or not, except the string ``None``; null for null."""
    return col("drought_lvl") != NO_DROUGHT


def at_levels(levels: Sequence[str] = DROUGHT_LEVELS) -> Column:
    """Return whether the drought level is in ``levels``, or null if the level is null."""
    return col("drought_lvl").isin(*levels)


def level_weight(weights: Mapping[str, float] = LEVEL_WEIGHTS) -> Column:
    """Return the weight of the row's drought level, or null if the level is unknown."""
    return translate(col("drought_lvl"), weights)


def level_for_weight(weight: Column) -> Column:
    """Map a weight back to its drought level."""
    return translate(weight, {value: level for level, value in LEVEL_WEIGHTS.items()})


def weighted_area(weights: Mapping[str, float] = LEVEL_WEIGHTS) -> Column:
    """Multiply the row's area percentage by its level weight."""
    return col("area_pct") * level_weight(weights)


def severity_index(where: Column | None = None) -> Column:
    """Sum the weighted areas and divide by 100, optionally filtering rows with ``where``.

    A complete reading scores from 0 (no drought) to 5 (entire area at the most severe level).
    Unknown levels and null areas are ignored; the index is null if no rows remain.
    """
    term = weighted_area() if where is None else when(where, weighted_area())
    return F.sum(term) / 100


def mean_area_per_level(levels: Sequence[str] = DROUGHT_LEVELS) -> list[Column]:
    """Build one mean-area aggregate per level, aliased to its wide-format column name.

    Conditional aggregation avoids the second shuffle that ``pivot`` would require.
    """
    return [
        avg(when(col("drought_lvl") == level, col("area_pct"))).alias(
            LEVEL_COLUMNS[level]
        )
        for level in levels
    ]
