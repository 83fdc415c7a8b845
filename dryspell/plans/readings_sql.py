"""DuckDB SQL for the jobs in ``readings``, plus fragments shared by all other queries."""

CLEAN_COLUMNS = (
    "map_date, state_abb, drought_lvl, area_pct, area_total, pop_pct, pop_total"
)

DROUGHT_LEVELS = "('D0', 'D1', 'D2', 'D3', 'D4')"

LEVEL_LIST = "['None', 'D0', 'D1', 'D2', 'D3', 'D4']"

WEIGHT = f"(list_position({LEVEL_LIST}, drought_lvl) - 1)"

SEVERITY = f"sum(area_pct * {WEIGHT}) / 100"

PARSED_DATE = """
CASE WHEN regexp_full_match(map_date::VARCHAR, '[0-9]{8}')
     THEN TRY_CAST(regexp_replace(map_date::VARCHAR, '(....)(..)(..)', '\\1-\\2-\\3') AS DATE) END
"""

NORMALIZED_COLUMNS = f"""
{PARSED_DATE} AS map_date, state_abb, drought_lvl, area_pct, area_total,
CASE WHEN pop_pct > 100 THEN 100 ELSE pop_pct END AS pop_pct, pop_total
"""

CLEAN_READINGS = f"SELECT DISTINCT {NORMALIZED_COLUMNS} FROM drought_readings"

WITH_CLEANED = f"WITH cleaned AS ({CLEAN_READINGS})"

STORE_READINGS_BY_YEAR = f"""
{WITH_CLEANED}
SELECT year(map_date)::INT AS year, count(*) AS n_rows, count(DISTINCT [state_abb]) AS n_states,
       min(map_date) AS first_date, max(map_date) AS last_date,
       sum(area_pct) AS sum_area_pct, sum(pop_pct) AS sum_pop_pct
FROM cleaned GROUP BY 1
"""

EXPORT_SORTED_READINGS = f"""
{WITH_CLEANED}
SELECT row_number() OVER (
           ORDER BY map_date NULLS FIRST, state_abb NULLS FIRST, drought_lvl NULLS FIRST,
                    area_pct NULLS FIRST, area_total NULLS FIRST,
                    pop_pct NULLS FIRST, pop_total NULLS FIRST) AS position, *
FROM cleaned
"""

PREVIEW_READINGS = f"""
{WITH_CLEANED}
SELECT (row_number() OVER (ORDER BY {CLEAN_COLUMNS}))::INT AS position,
       map_date, state_abb, drought_lvl, area_pct
FROM cleaned QUALIFY position <= 5
"""

WEIGHTED_READINGS = f"""
{WITH_CLEANED}
SELECT *, {WEIGHT}::INT AS weight, area_pct * {WEIGHT} / 100 AS contribution FROM cleaned
"""

DROUGHT_ROWS_BY_PERIOD = f"""
{WITH_CLEANED}
SELECT *, if(year(map_date) <= 2011, 'before', 'after') AS period,
       drought_lvl IN {DROUGHT_LEVELS} AS known_level
FROM cleaned WHERE drought_lvl <> 'None' AND map_date IS NOT NULL
"""

SAMPLE_READINGS_BY_KEY = f"""
{WITH_CLEANED}
SELECT * FROM cleaned
WHERE left(md5(state_abb || '|' || strftime(map_date, '%Y-%m-%d')), 8) < printf('%08x', 429496730)
"""
