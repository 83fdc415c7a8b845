"""DuckDB SQL for the jobs in ``quality``."""

from dryspell.plans.readings_sql import LEVEL_LIST, PARSED_DATE, WEIGHT, WITH_CLEANED

_MEASURES = ("area_pct", "area_total", "pop_pct", "pop_total")


def _union_over_measures(sql_template: str) -> str:
    return " UNION ALL ".join(
        sql_template.format(measure=measure) for measure in _MEASURES
    )


VALIDATION_REPORT = f"""
{WITH_CLEANED}
SELECT (SELECT count(*) FROM drought_readings) AS n_before,
       (SELECT count(map_date) - count({PARSED_DATE}) FROM drought_readings) AS n_invalid_dates,
       (SELECT count(*) FROM drought_readings WHERE pop_pct > 100) AS n_capped,
       count(*) AS n_after,
       (SELECT count(*) FROM drought_readings) - count(*) AS n_removed,
       count(DISTINCT [drought_lvl]) AS n_levels, count(DISTINCT [state_abb]) AS n_states,
       min(map_date) AS first_date, max(map_date) AS last_date, count(DISTINCT map_date) AS n_dates
FROM cleaned
"""

NULL_COUNTS = f"""
SELECT 'map_date' AS column_name, 'date' AS data_type, count(*) - count({PARSED_DATE}) AS n_null
FROM drought_readings
UNION ALL SELECT 'state_abb', 'string', count(*) - count(state_abb) FROM drought_readings
UNION ALL SELECT 'drought_lvl', 'string', count(*) - count(drought_lvl) FROM drought_readings
UNION ALL
""" + _union_over_measures(
    "SELECT '{measure}', 'double', count(*) - count({measure}) FROM drought_readings"
)

DESCRIBE_MEASURES = _union_over_measures("""
SELECT '{measure}' AS column_name, count({measure}) AS n, avg({measure}) AS mean,
       stddev_samp({measure}) AS stddev, min({measure}) AS min_value, max({measure}) AS max_value
FROM drought_readings
""")

DISTINCT_VALUES = f"""
{WITH_CLEANED}
SELECT 'drought_lvl' AS column_name, drought_lvl AS value, count(*) AS n_rows
FROM cleaned GROUP BY drought_lvl
UNION ALL
SELECT 'state_abb', state_abb, count(*) FROM cleaned GROUP BY state_abb
"""

INCOMPLETE_READINGS = f"""
{WITH_CLEANED}, readings AS (
    SELECT map_date, state_abb, count(*) AS n_rows, count(DISTINCT {WEIGHT})::INT AS n_levels,
           count(*) - count({WEIGHT}) AS n_unknown, list(DISTINCT drought_lvl) AS present
    FROM cleaned WHERE map_date IS NOT NULL AND state_abb IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (present), coalesce(list_aggregate(
           [level FOR level IN {LEVEL_LIST} IF NOT list_contains(present, level)],
           'string_agg', ','), '') AS missing_levels
FROM readings WHERE n_rows <> 6 OR n_levels <> 6
"""

UNBALANCED_READINGS = f"""
{WITH_CLEANED}
SELECT map_date, state_abb, measure, sum(share) AS total
FROM cleaned UNPIVOT (share FOR measure IN (area_pct, pop_pct))
WHERE map_date IS NOT NULL AND state_abb IS NOT NULL AND {WEIGHT} IS NOT NULL
GROUP BY ALL
HAVING count(*) = 6 AND count(DISTINCT drought_lvl) = 6 AND round(abs(total - 100), 6) > 0.5
"""

CONFLICTING_READINGS = f"""
{WITH_CLEANED}
SELECT map_date, state_abb, drought_lvl, count(*) AS n_versions,
       min(area_pct) AS min_area_pct, max(area_pct) AS max_area_pct,
       min(pop_pct) AS min_pop_pct, max(pop_pct) AS max_pop_pct
FROM cleaned WHERE map_date IS NOT NULL AND state_abb IS NOT NULL AND drought_lvl IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

OUT_OF_RANGE_VALUES = _union_over_measures("""
SELECT state_abb, '{measure}' AS measure, count(*) FILTER ({measure} < 0) AS n_low,
       count(*) FILTER ({measure} > 100 AND '{measure}' LIKE '%pct') AS n_high,
       min({measure}) AS min_value, max({measure}) AS max_value
FROM drought_readings GROUP BY state_abb HAVING n_low + n_high > 0
""")

REPORTING_GAPS = f"""
WITH seen AS (SELECT DISTINCT state_abb, {PARSED_DATE} AS last_seen FROM drought_readings)
SELECT *, (ceil((next_seen - last_seen) / 7) - 1)::INT AS n_missing_weeks
FROM (
    SELECT *, lead(last_seen) OVER (PARTITION BY state_abb ORDER BY last_seen) AS next_seen
    FROM seen WHERE state_abb IS NOT NULL AND last_seen IS NOT NULL
)
WHERE next_seen - last_seen > 7
"""

RECONCILE_KEYS = _union_over_measures("""
SELECT '{measure}' AS table_name, map_date, state_abb,
       CASE WHEN n_companion = 0 THEN 'missing' WHEN n_long = 0 THEN 'extra'
            ELSE 'repeated' END AS problem,
       n_long, n_companion
FROM (
    SELECT map_date, state_abb,
           count(*) FILTER (is_long) AS n_long, count(*) FILTER (NOT is_long) AS n_companion
    FROM (SELECT map_date, state_abb, true AS is_long FROM drought_readings
          UNION ALL SELECT map_date, state_abb, false FROM drought_{measure})
    GROUP BY ALL)
WHERE n_long = 0 OR n_companion <> 1
""")

_LONG_CELLS = _union_over_measures("""
SELECT '{measure}' AS measure, map_date, state_abb, drought_lvl, {measure} AS value
FROM drought_readings
""")

_WIDE_CELLS = _union_over_measures(f"""
SELECT '{{measure}}' AS measure, map_date, state_abb, unnest({LEVEL_LIST}) AS drought_lvl,
       unnest([no_drought, d0, d1, d2, d3, d4]) AS value
FROM drought_{{measure}}
""")

RECONCILE_VALUES = f"""
WITH long_side AS (
    SELECT * EXCLUDE (value), list(value) AS found FROM ({_LONG_CELLS})
    WHERE value IS NOT NULL GROUP BY ALL
), wide_side AS (
    SELECT * EXCLUDE (value), list(value) AS found FROM ({_WIDE_CELLS})
    WHERE value IS NOT NULL GROUP BY ALL
)
SELECT l.* EXCLUDE (found), list_min(l.found) AS long_min, list_max(l.found) AS long_max,
       list_min(w.found) AS wide_min, list_max(w.found) AS wide_max
FROM long_side l JOIN wide_side w
  ON l.measure = w.measure AND l.drought_lvl = w.drought_lvl
 AND l.map_date IS NOT DISTINCT FROM w.map_date AND l.state_abb IS NOT DISTINCT FROM w.state_abb
WHERE NOT list_has_any(l.found, w.found)
"""

COMPANIONS_TO_LONG = f"""
SELECT map_date, state_abb, drought_lvl,
       min(value) FILTER (measure = 'area_pct') AS area_pct,
       min(value) FILTER (measure = 'area_total') AS area_total,
       min(value) FILTER (measure = 'pop_pct') AS pop_pct,
       min(value) FILTER (measure = 'pop_total') AS pop_total
FROM ({_WIDE_CELLS}) GROUP BY ALL
"""
