"""DuckDB SQL for the jobs in ``indices``."""

from dryspell.plans.readings_sql import (
    LEVEL_LIST,
    NORMALIZED_COLUMNS,
    SEVERITY,
    WEIGHT,
    WITH_CLEANED,
)

SEVERITY_INDEX_MONTHLY = f"""
{WITH_CLEANED}
SELECT state_abb, year(map_date)::INT AS year, month(map_date)::INT AS month,
       strftime(map_date, '%Y-%m') AS year_month, {SEVERITY} AS severity_index
FROM cleaned GROUP BY ALL
"""

SEVERITY_INDEX_YEARLY = f"""
{WITH_CLEANED}
SELECT state_abb, year(map_date)::INT AS year, {SEVERITY} AS severity_index
FROM cleaned GROUP BY ALL
"""

SEVERITY_INDEX_WEEKLY = f"""
{WITH_CLEANED}
SELECT state_abb, map_date, {SEVERITY} AS severity_index,
       arg_max(drought_lvl, {WEIGHT}) FILTER (area_pct > 0) AS worst_level
FROM cleaned WHERE map_date IS NOT NULL GROUP BY ALL
"""

SEVERITY_PER_READING = f"""
{WITH_CLEANED}, periods AS (
    SELECT *, 'month' AS grain, strftime(map_date, '%Y-%m') AS period FROM cleaned
    UNION ALL
    SELECT *, 'year', strftime(map_date, '%Y') FROM cleaned
)
SELECT state_abb, grain, period, count(DISTINCT map_date) AS n_dates,
       {SEVERITY} / count(DISTINCT map_date) AS mean_severity
FROM periods WHERE map_date IS NOT NULL GROUP BY ALL
"""

SEVERITY_MAP_FRAMES = f"""
WITH scaled AS (
    SELECT *, CASE WHEN severity_index > 5 THEN 5 WHEN severity_index < 0 THEN 0
                   ELSE severity_index END AS scale_value
    FROM ({SEVERITY_INDEX_MONTHLY}) WHERE year IS NOT NULL
)
SELECT (dense_rank() OVER (ORDER BY year_month))::INT AS frame_no, year_month, state_abb,
       severity_index, scale_value, {LEVEL_LIST}[floor(round(scale_value, 6))::INT + 1] AS band
FROM scaled
"""

_YEAR_CELLS = ", ".join(
    f"max(severity_index) FILTER (year = {year}) AS y{year}"
    for year in range(2001, 2022)
)

SEVERITY_YEAR_HEATMAP = f"""
WITH matrix AS (
    SELECT state_abb, {_YEAR_CELLS}, avg(severity_index) AS row_mean
    FROM ({SEVERITY_INDEX_YEARLY}) WHERE year BETWEEN 2001 AND 2021 GROUP BY state_abb
)
SELECT row_number() OVER (
           ORDER BY round(row_mean, 6) DESC NULLS LAST, state_abb NULLS FIRST) AS position, *
FROM matrix
"""

EXTEND_YEAR_HEATMAP = f"""
WITH cleaned AS (
    SELECT DISTINCT {NORMALIZED_COLUMNS}
    FROM (FROM drought_readings UNION ALL BY NAME FROM drought_feed)
), yearly AS (
    SELECT state_abb, year(map_date)::INT AS year, {SEVERITY} AS severity_index
    FROM cleaned WHERE map_date IS NOT NULL GROUP BY ALL
), states AS (
    SELECT state_abb, avg(severity_index) AS row_mean,
           map(list(year), list(severity_index)) AS cells,
           row_number() OVER (
               ORDER BY round(row_mean, 6) DESC NULLS LAST, state_abb NULLS FIRST) AS position
    FROM yearly GROUP BY state_abb
)
SELECT position, state_abb, year, cells[year] AS severity_index, row_mean
FROM states, (SELECT DISTINCT year FROM yearly)
"""

SEASONAL_ANOMALIES = f"""
{WITH_CLEANED}, months AS (
    SELECT state_abb, year(map_date)::INT AS year, month(map_date)::INT AS month,
           {SEVERITY} / count(DISTINCT map_date) AS mean_severity
    FROM cleaned
    WHERE map_date IS NOT NULL AND state_abb IS NOT NULL AND area_pct * {WEIGHT} IS NOT NULL
    GROUP BY ALL
), normals AS (
    SELECT *, count(*) OVER season AS n_years, avg(mean_severity) OVER season AS normal,
           stddev_samp(mean_severity) OVER season AS spread
    FROM months WINDOW season AS (PARTITION BY state_abb, month)
)
SELECT * EXCLUDE spread, if(spread < 1e-6, 0, spread) AS deviation,
       (mean_severity - normal) / nullif(deviation, 0) AS z
FROM normals
"""

WORST_STATES_BY_YEAR = f"""
SELECT year,
       (row_number() OVER (
           PARTITION BY year ORDER BY round(severity_index, 6) DESC, state_abb))::INT AS position,
       state_abb, severity_index
FROM ({SEVERITY_INDEX_YEARLY})
WHERE year IS NOT NULL AND state_abb IS NOT NULL AND severity_index IS NOT NULL
QUALIFY position <= 5
"""

STATE_SCORECARD = f"""
{WITH_CLEANED}, means AS (
    SELECT state_abb, avg(area_pct) FILTER (drought_lvl <> 'None') AS mean_area_pct,
           avg(area_pct) FILTER (drought_lvl <> 'None' AND year(map_date) > 2011)
           - avg(area_pct) FILTER (drought_lvl <> 'None' AND year(map_date) <= 2011) AS change
    FROM cleaned WHERE state_abb IS NOT NULL GROUP BY state_abb
), peaks AS (
    SELECT state_abb, year_month AS peak_month, severity_index AS peak_index
    FROM ({SEVERITY_INDEX_MONTHLY}) WHERE year IS NOT NULL AND severity_index IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state_abb ORDER BY round(severity_index, 6) DESC, year_month) = 1
)
SELECT * FROM means LEFT JOIN peaks USING (state_abb)
"""

SEVERITY_TREND = f"""
SELECT state_abb, count(*) AS n_readings, min(map_date) AS first_date, max(map_date) AS last_date,
       avg(severity_index) AS mean_severity,
       if(count(*) > 1, regr_slope(severity_index, map_date - DATE '2010-01-01') * 3652.425, NULL)
           AS change_per_decade
FROM ({SEVERITY_INDEX_WEEKLY})
WHERE state_abb IS NOT NULL AND severity_index IS NOT NULL GROUP BY state_abb
"""

DROUGHT_SPELLS = f"""
WITH weeks AS (
    SELECT *, map_date - lag(map_date) OVER (PARTITION BY state_abb ORDER BY map_date) AS days
    FROM ({SEVERITY_INDEX_WEEKLY}) WHERE state_abb IS NOT NULL AND worst_level IN ('D2', 'D3', 'D4')
), numbered AS (
    SELECT *, count(*) FILTER (days IS NULL OR days > 7)
              OVER (PARTITION BY state_abb ORDER BY map_date) AS spell_no
    FROM weeks
)
SELECT state_abb, spell_no, min(map_date) AS first_date, max(map_date) AS last_date,
       count(*) AS n_readings, max(worst_level) AS worst_level
FROM numbered GROUP BY state_abb, spell_no
"""
