"""Reference SQL (DuckDB dialect) for the embedding statistics jobs."""

EMBEDDING_VECTOR_STATS = """
WITH e AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings)
SELECT vec_id, label, CAST(len(v) AS INTEGER) AS dims, list_sum(v) AS total, list_sum(v) / len(v) AS mean,
       sqrt(greatest(list_sum(list_transform(v, lambda x: x * x)) / len(v) - (list_sum(v) / len(v)) ^ 2, 0)) AS std,
       list_aggregate(v, 'median') AS median, list_min(v) AS min, list_max(v) AS max,
       sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm, v[1] AS first, v[-1] AS last
FROM e
"""

EMBEDDING_POSITION_STATS = """
WITH p AS (
    SELECT label, unnest(generate_series(0, len(embedding) - 1)) AS position,
           unnest(CAST(embedding AS DOUBLE[])) AS x
    FROM embeddings
)
SELECT label, CAST(position AS INTEGER) AS position, count(*) AS vectors, avg(x) AS mean, stddev_pop(x) AS std,
       min(x) AS min, max(x) AS max
FROM p GROUP BY ALL
"""
