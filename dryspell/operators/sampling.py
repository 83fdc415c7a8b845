"""Deterministic sampling of the cleaned readings.

Both methods select rows by hashing their values, so a retried task returns the same rows.
Duplicates are kept or dropped together, so sampling can run before deduplication, which then
shuffles only the sampled rows.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, substring

from dryspell.functions.values import uniform_hash

SAMPLE_FRACTION = 0.1

_HASH_DIGITS = 8


def sample_rows(
    readings: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 42
) -> DataFrame:
    """Sample each distinct row independently with probability ``fraction``."""
    _validate_fraction(fraction)
    return readings.filter(uniform_hash(readings.columns, seed) < fraction)


def sample_whole_readings(
    readings: DataFrame, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Sample (date, state) keys and keep all their rows. Null dates and states are dropped.

    Selection uses the MD5 digest of ``<state>|<yyyy-MM-dd>``, so it is reproducible in other tools
    and stable as the table grows.
    """
    _validate_fraction(fraction)
    digest = md5(concat("state_abb", lit("|"), col("map_date").cast("string")))
    hash_value = conv(substring(digest, 1, _HASH_DIGITS), 16, 10).cast("bigint")
    return readings.filter(hash_value < math.ceil(fraction * 16**_HASH_DIGITS))


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
