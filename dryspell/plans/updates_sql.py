"""DuckDB SQL for the first run of the jobs in ``updates``."""

from dryspell.plans.readings_sql import (
    NORMALIZED_COLUMNS,
    SEVERITY,
    WEIGHT,
    WITH_CLEANED,
)

APPEND_NEW_READINGS = f"""
{WITH_CLEANED}
SELECT {NORMALIZED_COLUMNS} FROM drought_feed EXCEPT SELECT * FROM cleaned
"""

UPSERT_REVISED_READINGS = f"""
{WITH_CLEANED}, latest AS (
    SELECT * FROM (SELECT DISTINCT {NORMALIZED_COLUMNS}, received_at FROM drought_feed)
    WHERE map_date IS NOT NULL AND state_abb IS NOT NULL AND drought_lvl IS NOT NULL
    QUALIFY received_at = max(received_at) OVER (PARTITION BY map_date, state_abb, drought_lvl)
)
SELECT * FROM latest
UNION ALL
SELECT *, NULL FROM cleaned ANTI JOIN latest USING (map_date, state_abb, drought_lvl)
"""

REFRESH_SEVERITY_INDEX = f"""
{WITH_CLEANED}, together AS (
    SELECT *, false AS is_new FROM cleaned UNION ALL SELECT *, true FROM ({APPEND_NEW_READINGS})
)
SELECT state_abb, strftime(map_date, '%Y-%m') AS year_month, count(*) FILTER (is_new) AS n_new_rows,
       sum(area_pct * {WEIGHT}) FILTER (NOT is_new) / 100 AS old_index, {SEVERITY} AS new_index
FROM together WHERE map_date IS NOT NULL GROUP BY ALL HAVING n_new_rows > 0
"""
