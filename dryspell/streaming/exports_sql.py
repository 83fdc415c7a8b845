"""DuckDB SQL for the final result of the job in ``exports``."""

from dryspell.plans.ingest_sql import CSV_REJECTED_LINES, INGEST_CSV_READINGS

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) FILTER (good) AS n_accepted, count(*) FILTER (NOT good) AS n_rejected
FROM (
    SELECT file_name, true AS good FROM ({INGEST_CSV_READINGS})
    UNION ALL
    SELECT file_name, false FROM ({CSV_REJECTED_LINES})
)
GROUP BY file_name
"""
