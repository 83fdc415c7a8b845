"""Drought level definitions and table schemas.

A *reading* is one state's report for one week. It breaks down the state's area and population
into six levels. The long table stores it as six rows; each of the four *companion* tables stores
one of its measures as a single wide row.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The levels from no drought to exceptional drought, with their weights in the severity index.
LEVEL_WEIGHTS = {"None": 0, "D0": 1, "D1": 2, "D2": 3, "D3": 4, "D4": 5}
LEVELS = tuple(LEVEL_WEIGHTS)
NO_DROUGHT = LEVELS[0]
DROUGHT_LEVELS = LEVELS[1:]

# Column name for each level in a wide table.
LEVEL_COLUMNS = {NO_DROUGHT: "no_drought"} | {
    level: level.lower() for level in DROUGHT_LEVELS
}
DROUGHT_COLUMNS = tuple(LEVEL_COLUMNS[level] for level in DROUGHT_LEVELS)

# The years covered by the study, and the last year of the first comparison period.
STUDY_YEARS = range(2001, 2022)
SPLIT_YEAR = 2011

MEASURES = ("area_pct", "area_total", "pop_pct", "pop_total")
PERCENT_MEASURES = ("area_pct", "pop_pct")
READING_KEY = ("map_date", "state_abb")
ROW_KEY = (*READING_KEY, "drought_lvl")
CLEAN_COLUMNS = (*ROW_KEY, *MEASURES)

RAW_SCHEMA = StructType(
    [
        StructField("map_date", IntegerType()),
        StructField("state_abb", StringType()),
        StructField("valid_start", DateType()),
        StructField("valid_end", DateType()),
        StructField("stat_fmt", IntegerType()),
        StructField("drought_lvl", StringType()),
        *(StructField(measure, DoubleType()) for measure in MEASURES),
    ]
)

COMPANION_SCHEMA = StructType(
    [
        *(RAW_SCHEMA[name] for name in READING_KEY),
        *(StructField(column, DoubleType()) for column in LEVEL_COLUMNS.values()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("received_at", TimestampType()),
        *RAW_SCHEMA,
    ]
)

LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)
