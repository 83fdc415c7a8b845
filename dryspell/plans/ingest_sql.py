"""DuckDB SQL for the jobs in ``ingest``."""

from dryspell.plans.readings_sql import NORMALIZED_COLUMNS, SEVERITY

_PATTERNS = {
    "INT": "[+-]?[0-9]+",
    "BIGINT": "[+-]?[0-9]+",
    "DOUBLE": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _is_castable_sql(text: str, sql_type: str) -> str:
    return f"""({text} IS NULL OR regexp_full_match({text}, '{_PATTERNS[sql_type]}')
                               AND TRY_CAST({text} AS {sql_type}) IS NOT NULL)"""


_WITH_FIELDS = """
WITH split AS (
    SELECT *, [
        nullif(if(field LIKE '"%',
                  replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"'),
                  field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS f
    FROM drought_lines WHERE line_text <> ''
)"""

_WITH_CHECKED = f"""
{_WITH_FIELDS}, checked AS (
    SELECT *, CASE WHEN len(f) <> 10 THEN NULL
                   WHEN NOT {_is_castable_sql("f[1]", "INT")} THEN 'map_date'
                   WHEN NOT {_is_castable_sql("f[3]", "DATE")} THEN 'valid_start'
                   WHEN NOT {_is_castable_sql("f[4]", "DATE")} THEN 'valid_end'
                   WHEN NOT {_is_castable_sql("f[5]", "INT")} THEN 'stat_fmt'
                   WHEN NOT {_is_castable_sql("f[7]", "DOUBLE")} THEN 'area_pct'
                   WHEN NOT {_is_castable_sql("f[8]", "DOUBLE")} THEN 'area_total'
                   WHEN NOT {_is_castable_sql("f[9]", "DOUBLE")} THEN 'pop_pct'
                   WHEN NOT {_is_castable_sql("f[10]", "DOUBLE")} THEN 'pop_total' END AS bad_column
    FROM split WHERE f[1] IS DISTINCT FROM 'map_date'
)"""

INGEST_CSV_READINGS = f"""
{_WITH_CHECKED}
SELECT file_name, TRY_CAST(f[1] AS INT) AS map_date, f[2] AS state_abb,
       TRY_CAST(f[3] AS DATE) AS valid_start, TRY_CAST(f[4] AS DATE) AS valid_end,
       TRY_CAST(f[5] AS INT) AS stat_fmt, f[6] AS drought_lvl,
       TRY_CAST(f[7] AS DOUBLE) AS area_pct, TRY_CAST(f[8] AS DOUBLE) AS area_total,
       TRY_CAST(f[9] AS DOUBLE) AS pop_pct, TRY_CAST(f[10] AS DOUBLE) AS pop_total
FROM checked WHERE len(f) = 10 AND bad_column IS NULL
"""

CSV_REJECTED_LINES = f"""
{_WITH_CHECKED}
SELECT file_name, line_no, line_text, if(len(f) = 10, 'bad_value', 'field_count') AS reason,
       bad_column
FROM checked WHERE len(f) <> 10 OR bad_column IS NOT NULL
"""

CSV_INFER_SCHEMA = f"""
{_WITH_FIELDS}, headers AS (
    SELECT file_name, line_text AS header, f AS names FROM split
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1
), cells AS (
    SELECT file_name, generate_subscripts(f, 1) AS position, unnest(f) AS value
    FROM split JOIN headers USING (file_name) WHERE line_text <> header AND len(f) = len(names)
), named AS (
    SELECT file_name, generate_subscripts(names, 1) AS position, unnest(names) AS name FROM headers
)
SELECT file_name, position::INT AS position, coalesce(name, '') AS column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and({_is_castable_sql("value", "INT")}) THEN 'int'
            WHEN bool_and({_is_castable_sql("value", "BIGINT")}) THEN 'bigint'
            WHEN bool_and({_is_castable_sql("value", "DOUBLE")}) THEN 'double'
            WHEN bool_and({_is_castable_sql("value", "DATE")}) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_values
FROM named LEFT JOIN cells USING (file_name, position) GROUP BY file_name, position, name
"""

CSV_TO_SEVERITY_INDEX = f"""
SELECT state_abb, strftime(map_date, '%Y-%m') AS year_month, {SEVERITY} AS severity_index
FROM (SELECT DISTINCT {NORMALIZED_COLUMNS} FROM ({INGEST_CSV_READINGS})) GROUP BY ALL
"""
