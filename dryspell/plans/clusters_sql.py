"""DuckDB SQL for the jobs in ``clusters`` that don't use random initialization."""

from dryspell.plans.summaries_sql import STATE_LEVEL_MATRIX

STATE_FEATURE_MATRIX = f"""
SELECT *, d0 + d1 + d2 + d3 + d4 IS NOT NULL AS complete_with_d0,
       d1 + d2 + d3 + d4 IS NOT NULL AS complete_without_d0
FROM ({STATE_LEVEL_MATRIX})
"""

STANDARDIZED_FEATURES = f"""
WITH matrix AS (SELECT * FROM ({STATE_FEATURE_MATRIX}) WHERE state_abb IS NOT NULL), cells AS (
    SELECT 'with_d0' AS feature_set, state_abb, unnest(['D0', 'D1', 'D2', 'D3', 'D4']) AS feature,
           unnest([d0, d1, d2, d3, d4]) AS raw_value
    FROM matrix WHERE complete_with_d0
    UNION ALL
    SELECT 'without_d0', state_abb, unnest(['D1', 'D2', 'D3', 'D4']), unnest([d1, d2, d3, d4])
    FROM matrix WHERE complete_without_d0
), scaled AS (
    SELECT *, avg(raw_value) OVER feature AS feature_mean,
           coalesce(stddev_samp(raw_value) OVER feature, 0) AS feature_stddev
    FROM cells WINDOW feature AS (PARTITION BY feature_set, feature)
)
SELECT *, if(feature_stddev > 1e-12, (raw_value - feature_mean) / feature_stddev, 0) AS z
FROM scaled
"""

SIMILAR_STATES = f"""
WITH points AS (FROM ({STANDARDIZED_FEATURES}) WHERE feature_set = 'with_d0'), pairs AS (
    SELECT own.state_abb, other.state_abb AS neighbour,
           sqrt(sum((own.z - other.z) ** 2)) AS distance
    FROM points own JOIN points other USING (feature)
    WHERE own.state_abb <> other.state_abb GROUP BY ALL
)
SELECT state_abb, (row_number() OVER closest)::INT AS position, neighbour, distance
FROM pairs WINDOW closest AS (PARTITION BY state_abb ORDER BY round(distance, 6), neighbour)
QUALIFY position <= 5
"""


def _kmeans_iteration_sql(number: int) -> str:
    """Build the CTEs for k-means iteration ``number``: assign states, then update centroids."""
    return f"""
    members_{number} AS MATERIALIZED (
        SELECT state_abb, first(cluster ORDER BY round(distance, 12), cluster) AS cluster
        FROM (SELECT state_abb, cluster, sum((z - centre) ** 2) AS distance
              FROM points JOIN centres_{number} USING (feature) GROUP BY ALL)
        GROUP BY state_abb
    ), centres_{number + 1} AS MATERIALIZED (
        SELECT cluster, feature, coalesce(mean, centre) AS centre
        FROM centres_{number} LEFT JOIN (
            SELECT cluster, feature, avg(z) AS mean
            FROM points JOIN members_{number} USING (state_abb) GROUP BY ALL
        ) USING (cluster, feature)
    )"""


KMEANS_FIXED_START = f"""
WITH points AS MATERIALIZED (
    SELECT * FROM ({STANDARDIZED_FEATURES}) WHERE feature_set = 'with_d0'
), ranked AS (
    SELECT state_abb, count(*) OVER () AS n, row_number() OVER (
               ORDER BY round(sum(raw_value * (feature[2]::INT + 1)), 6), state_abb) - 1 AS place
    FROM points GROUP BY state_abb
), centres_0 AS MATERIALIZED (
    SELECT cluster, feature, z AS centre
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS cluster FROM ranked) JOIN points USING (state_abb)
    WHERE place = (2 * cluster + 1) * n // 8
), {", ".join(_kmeans_iteration_sql(number) for number in range(21))}
SELECT state_abb, cluster, count(*) OVER (PARTITION BY cluster) AS n_members FROM members_20
"""

SILHOUETTE_OF_LABELS = """
WITH coordinates AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64
      AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), moments AS (
    SELECT label AS other, place, count(*) AS size, avg(x) AS mean, var_pop(x) AS variance
    FROM coordinates GROUP BY ALL
), distances AS (
    SELECT vec_id, label, other, size, sum((x - mean) ** 2 + variance) AS to_members
    FROM coordinates JOIN moments USING (place) GROUP BY ALL
), sides AS (
    SELECT vec_id, label,
           max(to_members * size / nullif(size - 1, 0)) FILTER (other = label) AS a,
           min(to_members) FILTER (other <> label) AS b
    FROM distances GROUP BY ALL
), scores AS (
    SELECT label, if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS score
    FROM sides
)
SELECT label, count(*) AS n_members, avg(score) AS label_silhouette,
       (SELECT avg(score) FROM scores) AS silhouette
FROM scores GROUP BY label
"""
