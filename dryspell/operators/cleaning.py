"""Clean the raw long-format table to produce the input for all analyses.

Step order matters. Deduplication runs last, so rows that differed only in a dropped column, or
only before capping (101.8 vs. 100 percent), are merged. Rows with the same date, state and level
but different measures are all kept, and strings are never trimmed or case-folded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    col,
    date_add,
    date_sub,
    explode,
    floor,
    getbit,
    isnotnull,
    pmod,
    rank,
    row_number,
    sequence,
    struct,
    unix_date,
    year,
    zeroifnull,
)

from dryspell.functions.dates import DAYS_PER_WEEK, parse_int_date
from dryspell.functions.values import cap, bit_mask
from dryspell.operators.combining import union_tables
from dryspell.operators.ordering import (
    add_row_numbers,
    plan_range_partitions,
    get_top_rows,
)
from dryspell.schema import CLEAN_COLUMNS, MEASURES, ROW_KEY

POPULATION_CAP = 100.0

_WEEKS_PER_BLOCK = 52


def exceeds_population_cap() -> Column:
    """Return a predicate for raw rows whose ``pop_pct`` will be capped during cleaning."""
    return col("pop_pct") > POPULATION_CAP


def has_invalid_date() -> Column:
    """Return a predicate for raw rows whose ``map_date`` is non-null but not a valid date."""
    return isnotnull("map_date") & parse_int_date(col("map_date")).isNull()


def parse(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the seven analysis columns plus those in ``keep``, and parse ``map_date`` as a date.

    Invalid dates become null and their rows are kept. Use ``require_valid_dates`` to fail instead.
    """
    date = parse_int_date(col("map_date"))
    return raw.select(*CLEAN_COLUMNS, *keep).withColumn("map_date", date)


def normalize(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply all row-level cleaning: ``parse``, then cap ``pop_pct`` at 100."""
    return parse(raw, keep).withColumn("pop_pct", cap(col("pop_pct"), POPULATION_CAP))


def deduplicate(df: DataFrame, in_order: bool = False) -> DataFrame:
    """Remove duplicate rows. Equivalent to ``distinct``, but with a much smaller shuffle.

    Most rows repeat the previous week's values, usually zero coverage for a level. Rows that differ
    only by week are therefore packed into one row with a bitmask over a 52-week block, and unpacked
    after the shuffle. Duplicates set the same bit, so they are emitted once.

    The shuffle key includes the measures, and duplicates are combined map-side, so neither a
    dominant state nor a heavily duplicated row causes skew.

    With ``in_order``, the result is globally sorted by date, state, level and the remaining
    columns, nulls first. This takes one shuffle, whereas sorting afterwards would add a second.
    """
    if in_order:
        return _deduplicate_and_sort(df)
    weeks_since_epoch = floor(unix_date("map_date") / DAYS_PER_WEEK)
    week_in_block = zeroifnull(pmod(weeks_since_epoch, _WEEKS_PER_BLOCK)).cast("int")
    days_into_block = col("_week") * DAYS_PER_WEEK
    packed = (
        df.withColumn("_week", week_in_block)
        .withColumn("map_date", date_sub("map_date", days_into_block))
        .groupBy(*df.columns)
        .agg(
            bit_or(bit_mask(col("_week"))).alias("_weeks_seen"),
            sequence(F.min("_week"), F.max("_week")).alias("_span"),
        )
    )
    return (
        packed.withColumn("_week", explode("_span"))
        .filter(getbit("_weeks_seen", "_week") == 1)
        .withColumn("map_date", date_add("map_date", days_into_block))
        .select(*df.columns)
    )


def clean(raw: DataFrame, in_order: bool = False) -> DataFrame:
    """Build the cleaned table: ``normalize``, then ``deduplicate``, sorting if ``in_order``."""
    return deduplicate(normalize(raw), in_order)


def preview(raw: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first cleaned rows, sorted by all columns, nulls last, with their ``position``.

    These rows must fall within the first ``n_rows`` valid dates, which are found by reading only
    that column and pushed down to the scan as integers. With fewer valid dates, all rows may be
    needed.
    """
    valid_dates = (
        raw.select("map_date")
        .distinct()
        .filter(parse_int_date(col("map_date")).isNotNull())
    )
    first_dates = [
        date_int for (date_int,) in valid_dates.orderBy("map_date").take(n_rows)
    ]
    candidates = (
        raw.filter(col("map_date").isin(first_dates))
        if len(first_dates) == n_rows
        else raw
    )
    return get_top_rows(
        clean(candidates), list(map(asc_nulls_last, CLEAN_COLUMNS)), n_rows
    )


def require_valid_dates(raw: DataFrame) -> None:
    """Raise ``ValueError`` if any non-null ``map_date`` is invalid. Only that column is read."""
    invalid = raw.filter(has_invalid_date()).agg(F.count("*"), F.min("map_date"))
    count, example = invalid.first()
    if count:
        raise ValueError(
            f"map_date is no yyyyMMdd date in {count} row(s), for example {example}"
        )


def with_year(readings: DataFrame) -> DataFrame:
    """Add ``year``, the partition column for stored tables."""
    return readings.withColumn("year", year("map_date"))


def _deduplicate_and_sort(df: DataFrame) -> DataFrame:
    """Range-partition and sort by date, state and level, keeping one copy of each row.

    All rows of a hot key would land in one task. To avoid this skew, they are deduplicated first
    and assigned a ``position`` that lets the range partitioner split them.
    """
    non_key_cols = [name for name in df.columns if name not in ROW_KEY]
    # Adding zero normalizes -0.0 to 0.0, like grouping, so it doesn't matter which copy is kept.
    df = df.withColumns({name: col(name) + 0.0 for name in MEASURES})

    # Wrap the join key in a struct for null-safe equality.
    join_key = struct(*ROW_KEY)
    n_partitions, hot_keys = plan_range_partitions(df.select(join_key.alias("_key")))
    regular_rows = df.join(broadcast(hot_keys), join_key == col("_key"), "left_anti")
    hot_rows = df.join(broadcast(hot_keys), join_key == col("_key"), "left_semi")
    hot_rows = add_row_numbers(deduplicate(hot_rows), [*ROW_KEY, *non_key_cols])

    partition_cols = [*ROW_KEY, "position"]
    window = Window.partitionBy(*partition_cols).orderBy(*non_key_cols)
    return (
        union_tables([regular_rows, hot_rows])
        .repartitionByRange(n_partitions, *partition_cols)
        .withColumn("_is_first", row_number().over(window) == rank().over(window))
        .filter(col("_is_first"))
        .sortWithinPartitions(*partition_cols, *non_key_cols)
        .select(*df.columns)
    )
