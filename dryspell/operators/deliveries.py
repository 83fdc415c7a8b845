"""Incremental updates to the stored readings and severity index from new deliveries.

``incoming`` holds normalized feed rows and may contain duplicates. Applying a delivery is
idempotent. Only stored rows in the months affected by the delivery are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)

from dryspell.functions.dates import month_label, month_of
from dryspell.functions.levels import severity_index
from dryspell.functions.values import all_not_null, null_safe_isin
from dryspell.operators.cleaning import has_invalid_date
from dryspell.operators.combining import join_lookup, union_tables
from dryspell.schema import READING_KEY, ROW_KEY
from dryspell.sources.scratch import materialize


def split_by_key_validity(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into rows with and without a valid key: a valid date, state and level."""
    has_valid_key = all_not_null(ROW_KEY) & ~has_invalid_date()
    return feed.filter(has_valid_key), feed.filter(~has_valid_key)


def find_new_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that aren't already stored, using null-safe equality."""
    return (
        _merge_affected_months(stored, incoming)
        .filter(~col("is_stored"))
        .drop("is_stored")
    )


def apply_revisions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming rows, keeping the most recently received for each date, state and level.

    Both tables have ``received_at``, which is null for stored rows that didn't come from a
    delivery. Incoming rows must have a complete key. Distinct rows tied for the latest timestamp
    are all kept.
    """
    is_affected = coalesce(_in_affected_months(incoming), lit(False))
    candidates = materialize(
        union_tables([stored.filter(is_affected), incoming]).distinct()
    )
    received_at = col("received_at")
    latest = col("latest")
    has_older_rows = (F.min(received_at) < F.max(received_at)) | bool_or(
        received_at.isNull()
    )
    revised_keys = (
        candidates.groupBy(*ROW_KEY)
        .agg(when(has_older_rows, F.max(received_at)).alias("latest"))
        .filter(latest.isNotNull())
    )
    current = join_lookup(candidates, revised_keys, ROW_KEY, "left").filter(
        latest.isNull() | (received_at == latest)
    )
    return union_tables([stored.filter(~is_affected), current.drop("latest")])


def filter_raw_to_affected_months(raw: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter raw rows to the months affected by the delivery.

    The number of distinct months is bounded, so they are safe to collect. Consecutive months are
    merged into integer date ranges, which can be pushed down to the scan for data skipping.
    """
    month = F.year("map_date") * 100 + F.month("map_date")
    months = {
        value for (value,) in incoming.select(month).distinct().collect() if value
    }
    range_starts = sorted(months - set(map(_next_month, months)))
    range_ends = sorted(value for value in months if _next_month(value) not in months)
    predicates = (
        f"map_date >= {start}01 AND map_date <= {end}31"
        for start, end in zip(range_starts, range_ends)
    )
    return raw.filter(" OR ".join(predicates) or "false")


def compute_index_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the new row count and the old and new index for each state and month with new rows."""
    is_stored = col("is_stored")
    return (
        _merge_affected_months(stored, incoming.filter(isnotnull("map_date")))
        .groupBy("state_abb", month_of("map_date").alias("month"))
        .agg(
            count_if(~is_stored).alias("n_new_rows"),
            severity_index(where=is_stored).alias("old_index"),
            severity_index().alias("new_index"),
        )
        .filter(col("n_new_rows") > 0)
        .select(
            "state_abb",
            F.year("month").alias("year"),
            month_label("month").alias("year_month"),
            *("n_new_rows", "old_index", "new_index"),
        )
    )


def get_latest_rows(incoming: DataFrame) -> DataFrame:
    """Return the distinct rows from the latest delivery of each non-null state's latest date."""
    valid_rows = incoming.filter(all_not_null(READING_KEY))
    join_keys = [*READING_KEY, "received_at"]
    latest_per_state = (
        valid_rows.groupBy("state_abb")
        .agg(F.max(struct("map_date", "received_at")).alias("newest"))
        .select("state_abb", "newest.*")
    )
    return join_lookup(
        valid_rows.distinct(), latest_per_state, join_keys, "left_semi"
    ).select(*incoming.columns)


def compute_index_per_delivery(df: DataFrame) -> DataFrame:
    """Compute the severity index of deduplicated rows by state, date and ``received_at``."""
    return df.groupBy("state_abb", "map_date", "received_at").agg(
        severity_index().alias("severity_index")
    )


def _merge_affected_months(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate both tables for the affected months, adding an ``is_stored`` flag."""
    stored = stored.filter(_in_affected_months(incoming)).withColumn(
        "is_stored", lit(True)
    )
    return (
        union_tables([stored, incoming.withColumn("is_stored", lit(False))])
        .groupBy(*incoming.columns)
        .agg(bool_or("is_stored").alias("is_stored"))
    )


def _next_month(month: int) -> int:
    """Return the month after ``month``, both in yyyyMM format."""
    year, month_of_year = divmod(month, 100)
    return month + 1 if month_of_year < 12 else (year + 1) * 100 + 1


def _in_affected_months(incoming: DataFrame) -> Column:
    """Build a predicate for the delivery's months, which are few enough to collect safely."""
    month = unix_date(month_of("map_date"))
    return null_safe_isin(
        month, [value for (value,) in incoming.select(month).distinct().collect()]
    )
