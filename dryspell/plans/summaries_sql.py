"""DuckDB SQL for the jobs in ``summaries``."""

from dryspell.plans.readings_sql import (
    DROUGHT_LEVELS,
    DROUGHT_ROWS_BY_PERIOD,
    WEIGHT,
    WITH_CLEANED,
)

_WITH_DROUGHT = (
    f"{WITH_CLEANED}, drought AS (SELECT * FROM cleaned WHERE drought_lvl <> 'None')"
)

_LEVEL_CELLS = ", ".join(
    f"avg(area_pct) FILTER (drought_lvl = 'D{n}') AS d{n}" for n in range(5)
)

EXPLORATION_REPORT = f"""
{_WITH_DROUGHT}
SELECT 'week' AS section, map_date, NULL AS state_abb, NULL AS drought_lvl,
       avg(area_pct) AS mean_area_pct, NULL AS mean_pop_pct
FROM drought GROUP BY map_date
UNION ALL
SELECT 'week_level', map_date, NULL, drought_lvl, avg(area_pct), NULL
FROM drought WHERE drought_lvl IN {DROUGHT_LEVELS} GROUP BY map_date, drought_lvl
UNION ALL
SELECT 'state', NULL, state_abb, NULL, avg(area_pct), NULL FROM drought GROUP BY state_abb
UNION ALL
SELECT 'level', NULL, NULL, drought_lvl, avg(area_pct), avg(pop_pct)
FROM drought GROUP BY drought_lvl
UNION ALL
SELECT 'state_level', NULL, state_abb, drought_lvl, avg(area_pct), NULL
FROM drought GROUP BY state_abb, drought_lvl
UNION ALL
SELECT 'state_before', NULL, state_abb, NULL, avg(area_pct), NULL
FROM drought WHERE year(map_date) <= 2011 GROUP BY state_abb
UNION ALL
SELECT 'state_after', NULL, state_abb, NULL, avg(area_pct), NULL
FROM drought WHERE year(map_date) > 2011 GROUP BY state_abb
"""

NATIONAL_WEEKLY_MEAN = f"""
{_WITH_DROUGHT}
SELECT map_date, avg(area_pct) AS mean_area_pct FROM drought GROUP BY map_date
"""

NATIONAL_WEIGHTED_SHARES = f"""
{WITH_CLEANED}, totals AS (
    SELECT map_date, drought_lvl, sum(area_total) FILTER (area_total >= 0) AS area_total,
           sum(pop_total) FILTER (pop_total >= 0) AS pop_total
    FROM cleaned WHERE map_date IS NOT NULL AND {WEIGHT} IS NOT NULL GROUP BY map_date, drought_lvl
)
SELECT *, 100 * area_total / nullif(sum(area_total) OVER dated, 0) AS area_share_pct,
       100 * pop_total / nullif(sum(pop_total) OVER dated, 0) AS pop_share_pct
FROM totals WINDOW dated AS (PARTITION BY map_date)
"""

STACKED_LEVEL_BANDS = f"""
{WITH_CLEANED}, means AS (
    SELECT map_date, drought_lvl, avg(area_pct) AS mean_area_pct
    FROM cleaned WHERE drought_lvl IN {DROUGHT_LEVELS} GROUP BY ALL
)
SELECT *, sum(coalesce(mean_area_pct, 0)) OVER upwards - coalesce(mean_area_pct, 0) AS band_low,
       sum(coalesce(mean_area_pct, 0)) OVER upwards AS band_high
FROM means WINDOW upwards AS (PARTITION BY map_date ORDER BY drought_lvl)
"""

WEEKLY_LEVEL_MATRIX = f"""
{WITH_CLEANED}
SELECT map_date, {_LEVEL_CELLS} FROM cleaned WHERE drought_lvl IN {DROUGHT_LEVELS} GROUP BY map_date
"""

AREA_VS_POPULATION_BY_LEVEL = f"""
{_WITH_DROUGHT}
SELECT drought_lvl, avg(area_pct) AS mean_area_pct, avg(pop_pct) AS mean_pop_pct
FROM drought GROUP BY drought_lvl
"""

STATE_RANKING = f"""
{_WITH_DROUGHT}
SELECT row_number() OVER (
           ORDER BY round(avg(area_pct), 6) DESC NULLS LAST, state_abb NULLS FIRST) AS position,
       state_abb, avg(area_pct) AS mean_area_pct
FROM drought GROUP BY state_abb
"""

MOST_AND_LEAST_AFFECTED_STATES = f"""
WITH ranked AS (SELECT * FROM ({STATE_RANKING}) WHERE mean_area_pct IS NOT NULL), sides AS (
    SELECT 'most' AS side, position, state_abb, mean_area_pct FROM ranked
    UNION ALL
    SELECT 'least', row_number() OVER (ORDER BY round(mean_area_pct, 6), state_abb NULLS FIRST),
           state_abb, mean_area_pct
    FROM ranked
)
SELECT side, position::INT AS position, state_abb, mean_area_pct FROM sides WHERE position <= 5
"""

STATE_LEVEL_MATRIX = f"""
{_WITH_DROUGHT}
SELECT state_abb, {_LEVEL_CELLS} FROM drought GROUP BY state_abb
"""

STATE_LEVEL_HEATMAP = f"""
SELECT row_number() OVER (ORDER BY round(row_total, 6) DESC, state_abb NULLS FIRST) AS position, *
FROM (SELECT *, list_sum([0, d0, d1, d2, d3, d4]) AS row_total FROM ({STATE_LEVEL_MATRIX}))
"""

PERIOD_MEANS = f"""
SELECT state_abb, period, count(*) AS n_rows, avg(area_pct) AS mean_area_pct
FROM ({DROUGHT_ROWS_BY_PERIOD}) GROUP BY ALL
"""

PERIOD_CHANGE = f"""
WITH means AS ({PERIOD_MEANS})
SELECT state_abb, early.mean_area_pct AS mean_before, late.mean_area_pct AS mean_after,
       mean_after - mean_before AS change, coalesce(round(change, 6) > 0, false) AS increased
FROM means early JOIN means late USING (state_abb)
WHERE early.period = 'before' AND late.period = 'after'
"""

LARGEST_INCREASES = f"""
SELECT (row_number() OVER (ORDER BY round(change, 6) DESC, state_abb))::INT AS position,
       state_abb, mean_before, mean_after, change
FROM ({PERIOD_CHANGE}) WHERE change IS NOT NULL QUALIFY position <= 10
"""
