"""DuckDB SQL for the final results of the jobs in ``feed``."""

from dryspell.plans.readings_sql import (
    DROUGHT_LEVELS,
    NORMALIZED_COLUMNS,
    PARSED_DATE,
    SEVERITY,
    WEIGHT,
)

STREAM_CLEAN_READINGS = f"SELECT DISTINCT {NORMALIZED_COLUMNS} FROM drought_feed"

STREAM_SEVERITY_MONTHLY = f"""
SELECT state_abb, strftime(map_date, '%Y-%m') AS year_month, {SEVERITY} AS severity_index
FROM ({STREAM_CLEAN_READINGS}) GROUP BY ALL
"""

STREAM_WEEKLY_LEVEL_MEANS = f"""
SELECT map_date, drought_lvl, count(*) AS n_rows,
       avg(area_pct) AS mean_area_pct, avg(pop_pct) AS mean_pop_pct
FROM ({STREAM_CLEAN_READINGS}) WHERE drought_lvl IN {DROUGHT_LEVELS} GROUP BY ALL
"""

STREAM_CURRENT_SEVERITY = f"""
WITH newest AS (
    SELECT * FROM (SELECT DISTINCT {NORMALIZED_COLUMNS}, received_at FROM drought_feed)
    WHERE state_abb IS NOT NULL AND map_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY state_abb ORDER BY map_date DESC, received_at DESC) = 1
)
SELECT state_abb, map_date, received_at, {SEVERITY} AS severity_index FROM newest GROUP BY ALL
"""

STREAM_VALIDATION_COUNTS = f"""
WITH records AS (
    SELECT DISTINCT *, {PARSED_DATE} AS dated,
           make_timestamp(epoch_us(received_at))::DATE AS received_day
    FROM drought_feed
)
SELECT received_day, count(*) AS n_records, count(*) - count(dated) AS n_bad_dates,
       count(*) - count({WEIGHT}) AS n_bad_levels,
       count(*) - count(area_pct + area_total + pop_pct + pop_total) AS n_null_measures,
       count(*) FILTER (pop_pct > 100) AS n_capped,
       count(*) FILTER (received_day - dated > 7) AS n_late
FROM records GROUP BY received_day
"""
