"""DuckDB SQL for the jobs in ``statistics`` that produce exact results."""

from dryspell.plans.readings_sql import DROUGHT_LEVELS, WITH_CLEANED

_MEASURES = ("area_pct", "area_total", "pop_pct", "pop_total")


def _pearson(a: str, b: str) -> str:
    corr_expr = (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )
    return f"""
        count(*) AS n, {"1::DOUBLE" if a == b else corr_expr} AS r
        FROM cleaned WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""


CORRELATION_BY_LEVEL = WITH_CLEANED + " UNION ALL ".join(
    f"""SELECT 'D{n}' AS drought_lvl, {_pearson("area_pct", "pop_pct")}
        AND cleaned.drought_lvl = 'D{n}'""" for n in range(5)
)

CORRELATION_MATRIX = WITH_CLEANED + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_pearson(a, b)}"
    for a in _MEASURES
    for b in _MEASURES
)

LEVEL_BOX_STATS = f"""
{WITH_CLEANED}, quartiles AS (
    SELECT drought_lvl, quantile_cont(area_pct, 0.25) AS q1,
           quantile_cont(area_pct, 0.5) AS median, quantile_cont(area_pct, 0.75) AS q3
    FROM cleaned WHERE drought_lvl IN {DROUGHT_LEVELS} GROUP BY drought_lvl
), fenced AS (
    SELECT *, area_pct BETWEEN round(q1 - 1.5 * (q3 - q1), 6)
                           AND round(q3 + 1.5 * (q3 - q1), 6) AS inside
    FROM cleaned JOIN quartiles USING (drought_lvl) WHERE area_pct IS NOT NULL
)
SELECT drought_lvl, count(*) AS n, q1, median, q3, min(area_pct) FILTER (inside) AS whisker_low,
       max(area_pct) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
"""
