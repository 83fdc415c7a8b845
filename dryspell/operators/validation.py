"""Data quality checks for the long table. Issues are returned as tables and never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    getbit,
    grouping,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    stddev_samp,
    when,
    zeroifnull,
)

from dryspell.functions.dates import DAYS_PER_WEEK, parse_int_date, utc_date
from dryspell.functions.levels import at_levels, level_weight
from dryspell.functions.records import explode_structs, make_struct
from dryspell.functions.values import all_not_null, round_for_comparison, bit_mask
from dryspell.operators import cleaning
from dryspell.operators.combining import create_small_table, union_tables
from dryspell.schema import (
    LEVEL_WEIGHTS,
    LEVELS,
    MEASURES,
    PERCENT_MEASURES,
    READING_KEY,
    ROW_KEY,
)
from dryspell.sources.scratch import materialize

_CATEGORICAL_COLUMNS = ("drought_lvl", "state_abb")


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the row and column counts."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def column_types(raw: DataFrame) -> DataFrame:
    """Return each column's raw and parsed type. The parsed type is null for dropped columns."""
    parsed_types = dict(cleaning.parse(raw).dtypes)
    rows = (
        {
            "column_name": name,
            "type_before": data_type,
            "type_after": parsed_types.get(name),
        }
        for name, data_type in raw.dtypes
    )
    schema = "column_name string, type_before string, type_after string"
    return create_small_table(raw.sparkSession, rows, schema)


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's type and null count, computed in one scan."""
    return df.agg(inline(_null_counts(df)))


def describe(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min and max in one scan, ignoring nulls."""
    return df.agg(inline(_column_stats(columns)))


def removed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with the row counts before and after cleaning, and their difference."""
    row_counts = union_tables(
        [
            before.agg(count("*").alias("n_before")),
            after.agg(count("*").alias("n_after")),
        ]
    )
    return _collapse_to_single_row(row_counts).withColumn(
        "n_removed", col("n_before") - col("n_after")
    )


def distinct_values(
    df: DataFrame, columns: Sequence[str] = _CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count rows per distinct value of each column, including null. Values are cast to string."""
    grouping_flags = [(grouping(name) == 0, name) for name in columns]
    return (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(
            coalesce(
                *(when(is_grouped, name) for is_grouped, name in grouping_flags)
            ).alias("column_name"),
            count("*").alias("n_rows"),
        )
        .select(
            "column_name",
            coalesce(*(col(name).cast("string") for name in columns)).alias("value"),
            "n_rows",
        )
    )


def run_quality_checks(raw: DataFrame, readings: DataFrame) -> dict[str, DataFrame]:
    """Run all pre- and post-cleaning checks and return the result tables, keyed by name.

    ``summary`` is a single row with cleaning metrics, distinct level and state counts (null counts
    as a value) and the date range. Each input table is scanned once.
    """
    frequencies = materialize(
        distinct_values(readings, [*_CATEGORICAL_COLUMNS, "map_date"])
    )
    parsed = cleaning.parse(raw)
    flagged = raw.withColumn("has_invalid_date", cleaning.has_invalid_date())
    raw_stats = materialize(
        cleaning.parse(flagged, keep=["has_invalid_date"]).agg(
            count("*").alias("n_before"),
            count_if("has_invalid_date").alias("n_invalid_dates"),
            count_if(cleaning.exceeds_population_cap()).alias("n_capped"),
            _null_counts(parsed).alias("nulls"),
            _column_stats(MEASURES).alias("ranges"),
        )
    )
    return {
        "summary": _build_summary(raw_stats.drop("nulls", "ranges"), frequencies),
        "column_types": column_types(raw),
        "null_counts": raw_stats.select(inline("nulls")),
        "measure_ranges": raw_stats.select(inline("ranges")),
        "distinct_values": frequencies.filter(
            col("column_name").isin(*_CATEGORICAL_COLUMNS)
        ),
    }


def year_summary(readings: DataFrame) -> DataFrame:
    """Compute control totals per ``year`` for validating a stored copy of the readings."""
    sum_names = [f"sum_{measure}" for measure in PERCENT_MEASURES]
    per_state = readings.groupBy("year", "state_abb").agg(
        count("*").alias("n_rows"),
        F.min("map_date").alias("first_date"),
        F.max("map_date").alias("last_date"),
        *(
            F.sum(measure).alias(name)
            for measure, name in zip(PERCENT_MEASURES, sum_names)
        ),
    )
    return per_state.groupBy("year").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_states"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(F.sum(name).alias(name) for name in sum_names),
    )


def count_out_of_range(raw: DataFrame) -> DataFrame:
    """Count negative values and percentages over 100, for each state and measure that has any."""

    def build_range_stats(measure: str) -> Column:
        value = col(measure)
        exceeds_max = value > 100 if measure in PERCENT_MEASURES else lit(False)
        return make_struct(
            measure=measure,
            n_low=count_if(value < 0),
            n_high=count_if(exceeds_max),
            min_value=F.min(value),
            max_value=F.max(value),
        )

    range_stats = raw.groupBy("state_abb").agg(
        explode_structs(map(build_range_stats, MEASURES))
    )
    return range_stats.filter(col("n_low") + col("n_high") > 0)


def incomplete_readings(readings: DataFrame) -> DataFrame:
    """Find (date, state) keys that don't have exactly one row for each of the six levels."""
    level_mask = col("levels_seen")
    missing_levels = (
        when(getbit(level_mask, lit(weight)) == 0, level)
        for level, weight in LEVEL_WEIGHTS.items()
    )
    return (
        readings.filter(all_not_null(READING_KEY))
        .withColumn("weight", level_weight())
        .groupBy(*READING_KEY)
        .agg(
            count("*").alias("n_rows"),
            zeroifnull(bit_or(bit_mask(col("weight")))).alias("levels_seen"),
            count_if(isnull("weight")).alias("n_unknown"),
        )
        .select(
            *READING_KEY,
            "n_rows",
            bit_count(level_mask).alias("n_levels"),
            "n_unknown",
            concat_ws(",", *missing_levels).alias("missing_levels"),
        )
        .filter((col("n_rows") != len(LEVELS)) | (col("n_levels") != len(LEVELS)))
    )


def unbalanced_readings(readings: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Find readings whose total over the six levels differs from 100 by more than ``tolerance``.

    Returns one row per date, state and percentage measure. Only measures with exactly one value per
    level are checked; ``incomplete_readings`` and the null counts cover the rest.
    """

    def build_total_struct(measure: str) -> Column:
        level_mask = bit_or(when(isnotnull(measure), bit_mask(col("weight"))))
        is_complete = (count(measure) == len(LEVELS)) & (
            bit_count(level_mask) == len(LEVELS)
        )
        return make_struct(measure=measure, total=when(is_complete, F.sum(measure)))

    return (
        readings.filter(all_not_null(READING_KEY) & at_levels(LEVELS))
        .withColumn("weight", level_weight())
        .groupBy(*READING_KEY)
        .agg(explode_structs(map(build_total_struct, PERCENT_MEASURES)))
        .filter(round_for_comparison(F.abs(col("total") - 100)) > tolerance)
    )


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find row keys still duplicated after cleaning, with the min and max of each percentage."""
    min_max_aggs = (
        agg_func(measure).alias(f"{prefix}_{measure}")
        for measure in PERCENT_MEASURES
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    )
    return (
        readings.filter(all_not_null(ROW_KEY))
        .groupBy(*ROW_KEY)
        .agg(count("*").alias("n_versions"), *min_max_aggs)
        .filter(col("n_versions") > 1)
    )


def find_reporting_gaps(raw: DataFrame) -> DataFrame:
    """Find gaps of more than a week between consecutive dates for each state.

    The window runs over distinct dates, so even the largest state's partition is bounded by the
    date range.
    """
    next_date = lead("map_date").over(
        Window.partitionBy("state_abb").orderBy("map_date")
    )
    gap_days = datediff("next_seen", "last_seen")
    return (
        cleaning.parse(raw)
        .select(*READING_KEY)
        .filter(all_not_null(READING_KEY))
        .distinct()
        .select(
            "state_abb",
            col("map_date").alias("last_seen"),
            next_date.alias("next_seen"),
        )
        .filter(gap_days > DAYS_PER_WEEK)
        .withColumn("n_missing_weeks", (ceil(gap_days / DAYS_PER_WEEK) - 1).cast("int"))
    )


def flag_quality_issues(feed: DataFrame) -> DataFrame:
    """Return each feed record's ID and UTC arrival date, with one flag per issue type."""
    map_date = parse_int_date(col("map_date"))
    received_day = utc_date("received_at")
    return feed.select(
        "record_id",
        received_day.alias("received_day"),
        map_date.isNull().alias("bad_dates"),
        level_weight().isNull().alias("bad_levels"),
        (~all_not_null(MEASURES)).alias("null_measures"),
        cleaning.exceeds_population_cap().alias("capped"),
        (datediff(received_day, map_date) > DAYS_PER_WEEK).alias("late"),
    )


def count_issues_per_day(flagged: DataFrame) -> DataFrame:
    """Count records per arrival date, in total and by issue type."""
    issue_columns = flagged.drop("record_id", "received_day").columns
    return flagged.groupBy("received_day").agg(
        count("*").alias("n_records"),
        *(count_if(name).alias(f"n_{name}") for name in issue_columns),
    )


def _null_counts(df: DataFrame) -> Column:
    counts = (
        make_struct(
            column_name=name, data_type=data_type, n_null=count_if(isnull(name))
        )
        for name, data_type in df.dtypes
    )
    return array(*counts)


def _column_stats(columns: Sequence[str]) -> Column:
    summaries = (
        make_struct(
            column_name=name,
            n=count(name),
            mean=avg(name),
            stddev=stddev_samp(name),
            min_value=F.min(name),
            max_value=F.max(name),
        )
        for name in columns
    )
    return array(*summaries)


def _build_summary(raw_stats: DataFrame, frequencies: DataFrame) -> DataFrame:
    column_name = col("column_name")
    date = when(column_name == "map_date", col("value")).cast("date")
    level_row_count = when(column_name == "drought_lvl", col("n_rows"))
    cleaned_stats = frequencies.agg(
        zeroifnull(F.sum(level_row_count)).alias("n_after"),
        count_if(column_name == "drought_lvl").alias("n_levels"),
        count_if(column_name == "state_abb").alias("n_states"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        count(date).alias("n_dates"),
    )
    return _collapse_to_single_row(union_tables([raw_stats, cleaned_stats])).select(
        *raw_stats.columns,
        "n_after",
        (col("n_before") - col("n_after")).alias("n_removed"),
        *cleaned_stats.columns[1:],
    )


def _collapse_to_single_row(df: DataFrame) -> DataFrame:
    """Collapse a union of single-row tables with disjoint columns into one row."""
    return df.agg(*(F.max(name).alias(name) for name in df.columns))
