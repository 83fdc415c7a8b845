"""Reconcile the long table with its four wide companion tables.

No cleaning is applied: dates are raw integers, strings must match exactly and keys are null-safe.
``companions`` maps each measure to its wide table. The tables are unioned and aggregated rather
than joined, so partial aggregation reduces each (date, state) key before the shuffle, and
duplicate keys on both sides cannot cause join fan-out.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from dryspell.functions.levels import at_levels, level_weight
from dryspell.functions.records import explode_structs, make_struct
from dryspell.functions.values import row_hash, sketch_group, translate
from dryspell.operators.combining import (
    aggregate_in_partitions,
    join_lookup,
    union_tables,
    union_with_source,
)
from dryspell.schema import LEVEL_COLUMNS, LEVEL_WEIGHTS, LEVELS, READING_KEY, ROW_KEY
from dryspell.sources.scratch import materialize

_LONG = "long"
_CELL = ("measure", *ROW_KEY)

# Sized for a hash table of about 60 MB: ten rows typically yield four groups of 24 min/max values.
_ROWS_PER_SHARE = 500_000


def count_keys(df: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """Return one row with ``n_keys``, the exact distinct key count. Null counts as a value."""
    return df.select(*keys).distinct().agg(count("*").alias("n_keys"))


def compare_counts(raw: DataFrame, companions: Mapping[str, DataFrame]) -> DataFrame:
    """Check each companion's row count against the long table's distinct (date, state) count."""
    row_counts = [df.agg(count("*").alias(name)) for name, df in companions.items()]
    comparisons = (
        make_struct(table_name=name, expected=F.max("n_keys"), actual=F.max(name))
        for name in companions
    )
    return (
        union_tables([count_keys(raw), *row_counts])
        .agg(explode_structs(comparisons))
        .withColumn("ok", col("expected") == col("actual"))
    )


def compare_keys(raw: DataFrame, companions: Mapping[str, DataFrame]) -> DataFrame:
    """Find missing, extra and duplicate (date, state) keys in each companion."""
    tables = {_LONG: raw, **companions}
    counts = (
        union_with_source(
            {name: df.select(*READING_KEY) for name, df in tables.items()}, "source"
        )
        .groupBy(*READING_KEY)
        .agg(*(count_if(col("source") == name).alias(f"n_{name}") for name in tables))
    )
    per_companion = (
        make_struct(table_name=name, n_companion=col(f"n_{name}"))
        for name in companions
    )
    n_long = col("n_long")
    n_companion = col("n_companion")
    problem = (
        when((n_companion == 0) & (n_long > 0), "missing")
        .when((n_companion > 0) & (n_long == 0), "extra")
        .when(n_companion > 1, "repeated")
    )
    return (
        counts.select(*READING_KEY, "n_long", explode_structs(per_companion))
        .select(
            "table_name",
            *READING_KEY,
            problem.alias("problem"),
            "n_long",
            "n_companion",
        )
        .filter(col("problem").isNotNull())
    )


def compare_values(raw: DataFrame, companions: Mapping[str, DataFrame]) -> DataFrame:
    """Find cells that have values in both the long table and a companion, but none in common.

    Most cells have one value per side, so comparing each side's min and max is sufficient. Only
    readings whose ranges overlap without a shared endpoint need a value-by-value comparison.
    """

    def find_candidate_mismatches(df: DataFrame) -> DataFrame:
        return _cells_without_common_extreme(_explode_measures(df, companions))

    long_rows = raw.filter(at_levels(LEVELS)).select(*ROW_KEY, *companions)
    combined = union_with_source({_LONG: long_rows, **companions}, "source")
    candidates = materialize(
        aggregate_in_partitions(
            combined, "state_abb", find_candidate_mismatches, _ROWS_PER_SHARE
        )
    )

    overlaps = (col("long_min") < col("wide_max")) & (col("wide_min") < col("long_max"))
    # Wrap the join keys in structs for null-safe equality.
    reading_key = struct(*READING_KEY).alias("reading")
    cell_key = struct(*_CELL).alias("cell")
    overlap_keys = candidates.filter(overlaps).select(reading_key).distinct()
    overlap_rows = join_lookup(
        combined.select("*", reading_key), overlap_keys, ["reading"], "left_semi"
    )
    matched_cells = _common_values(_explode_measures(overlap_rows, companions)).select(
        cell_key
    )
    return (
        candidates.select("*", cell_key)
        .join(matched_cells, "cell", "left_anti")
        .drop("cell")
    )


def to_long(companions: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot to long format, with six rows per (date, state) key found in any companion.

    Duplicate keys within a companion resolve to the minimum value of each cell.
    """

    def build_level_struct(level: str, column: str) -> Column:
        cells = {
            measure: F.min(when(col("measure") == measure, col(column)))
            for measure in companions
        }
        return make_struct(drought_lvl=level, **cells)

    levels = explode_structs(
        build_level_struct(level, column) for level, column in LEVEL_COLUMNS.items()
    )
    return union_with_source(companions, "measure").groupBy(*READING_KEY).agg(levels)


def estimate_key_counts(
    tables: Mapping[str, DataFrame], sketch_bits: int = 14
) -> DataFrame:
    """Return each table's exact row count and approximate distinct reading, state and date counts.

    Only Theta sketches are shuffled, each holding the 2 ** ``sketch_bits`` smallest hashes. Counts
    below that size are exact; larger ones have a standard error of 0.8% by default. Duplicates and
    row order do not affect the estimates.
    """
    keys = {
        "approx_pairs": row_hash(READING_KEY),
        "approx_states": when(isnotnull("state_abb"), xxhash64("state_abb")),
        "approx_dates": col("map_date"),
    }
    sketches = [
        theta_sketch_agg(key, sketch_bits).alias(name) for name, key in keys.items()
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, sketch_bits)).alias(name)
        for name in keys
    ]
    counts = {
        name: df.groupBy(sketch_group())
        .agg(count("*").alias("n_rows"), *sketches)
        .agg(zeroifnull(F.sum("n_rows")).alias("n_rows"), *estimates)
        for name, df in tables.items()
    }
    return union_with_source(counts, "table_name")


def _explode_measures(df: DataFrame, measures: Collection[str]) -> DataFrame:
    """Add a ``measure`` column, exploding long rows into one row per measure with its ``value``.

    Long and wide rows stay in the same DataFrame to preserve its partitioning.
    """
    row_measures = when(col("source") == _LONG, lit(list(measures))).otherwise(
        array("source")
    )
    value = translate(col("measure"), {name: col(name) for name in measures})
    return (
        df.withColumn("weight", level_weight())
        .withColumn("measure", explode(row_measures))
        .select(
            "source", *_CELL, "weight", value.alias("value"), *LEVEL_COLUMNS.values()
        )
    )


def _cells_without_common_extreme(df: DataFrame) -> DataFrame:
    """Find cells whose long and wide value ranges share no endpoint.

    All six levels of a reading are aggregated in one group, which shuffles a sixth as many rows.
    """

    def build_bounds_struct(level: str, column: str) -> Column:
        long_value = when(col("weight") == LEVEL_WEIGHTS[level], col("value"))
        return make_struct(
            drought_lvl=level,
            long_min=F.min(long_value),
            long_max=F.max(long_value),
            wide_min=F.min(column),
            wide_max=F.max(column),
        )

    cells = df.groupBy("measure", *READING_KEY).agg(
        explode_structs(
            build_bounds_struct(level, column)
            for level, column in LEVEL_COLUMNS.items()
        )
    )
    # If either side has no values, its bounds are null and the filter drops that cell too.
    wide_bounds = col("wide_min"), col("wide_max")
    return cells.filter(
        ~col("long_min").isin(*wide_bounds) & ~col("long_max").isin(*wide_bounds)
    )


def _common_values(df: DataFrame) -> DataFrame:
    """Return one row per (cell, value) pair present in both the long and wide tables."""
    is_long_source = col("source") == _LONG
    long_cells = df.filter(is_long_source & isnotnull("value")).select(*_CELL, "value")
    levels = explode_structs(
        make_struct(drought_lvl=level, value=col(column))
        for level, column in LEVEL_COLUMNS.items()
    )
    wide_cells = df.filter(~is_long_source).select("measure", *READING_KEY, levels)
    is_long_side = col("side") == _LONG
    return (
        union_with_source({_LONG: long_cells, "wide": wide_cells}, "side")
        .groupBy(*_CELL, "value")
        .agg((bool_or(is_long_side) & bool_or(~is_long_side)).alias("on_both_sides"))
        .filter(col("on_both_sides"))
    )
