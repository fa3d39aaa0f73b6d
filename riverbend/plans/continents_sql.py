"""Reference SQL (DuckDB dialect) for the continent statistics jobs.

The run timestamp is the jobs' fixed ``RUN_TIMESTAMP``.
"""

_COUNTERS = ("cases", "deaths", "recovered", "active", "critical", "tests", "population")

_DOCS = """
ok AS (
    SELECT response_id, CAST(body AS JSON) AS j FROM continent_feeds
    WHERE http_status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), docs AS (
    SELECT response_id, unnest(from_json(j, '["JSON"]')) AS d FROM ok
), objs AS (
    SELECT response_id, d,
           CASE WHEN json_type(d, '$.continent') IS NULL THEN ''
                WHEN json_type(d, '$.continent') = 'VARCHAR' THEN d->>'$.continent' END AS continent
    FROM docs WHERE json_type(d) = 'OBJECT'
)
"""


def _counter(c: str) -> str:
    return (
        f"CASE WHEN json_type(d, '$.{c}') IS NULL THEN 0 "
        f"WHEN json_type(d, '$.{c}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(d->>'$.{c}' AS BIGINT) END AS {c}"
    )


def _coord(c: str) -> str:
    return (
        f"CASE WHEN json_type(d, '$.continentInfo.{c}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(d->>'$.continentInfo.{c}' AS DOUBLE) END AS {c}"
    )


CONTINENT_STATS_ETL = f"""
WITH {_DOCS},
stats AS (
    SELECT response_id, continent, {", ".join(_counter(c) for c in _COUNTERS)},
           CASE WHEN json_type(d, '$.updated') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(d->>'$.updated' AS DOUBLE) END AS ms,
           {_coord("lat")}, {_coord("long")}
    FROM objs
)
SELECT response_id, continent, {", ".join(_COUNTERS)},
       CASE WHEN ms >= -62135596800000 AND ms < 253402300800000
            THEN make_timestamp(CAST(floor(ms) AS BIGINT) * 1000) END AS updated,
       lat, long, TIMESTAMP '2026-03-01 00:00:00' AS etl_timestamp
FROM stats
"""

CONTINENT_MEMBERS = f"""
WITH {_DOCS},
elems AS (
    SELECT response_id, continent, unnest(from_json(d->'$.countries', '["JSON"]')) AS e
    FROM objs WHERE json_type(d, '$.countries') = 'ARRAY'
)
SELECT response_id, continent, CASE WHEN json_type(e) = 'VARCHAR' THEN e->>'$' END AS country,
       TIMESTAMP '2026-03-01 00:00:00' AS etl_timestamp
FROM elems
"""

LATEST_CONTINENT_SNAPSHOT = f"""
WITH s AS ({CONTINENT_STATS_ETL})
SELECT continent, cases, deaths, recovered, date_trunc('second', updated) AS date, etl_timestamp AS loaded_at
FROM s
QUALIFY row_number() OVER (PARTITION BY continent
    ORDER BY updated DESC NULLS LAST, response_id DESC, cases DESC NULLS LAST) = 1
"""

CONTINENT_CASE_BANDS = f"""
WITH s AS ({LATEST_CONTINENT_SNAPSHOT})
SELECT continent, cases, deaths,
       CASE WHEN cases > 800000 THEN 'Very High' WHEN cases > 400000 THEN 'High' ELSE 'Moderate' END AS band,
       CASE WHEN cases <> 0 THEN CAST(deaths AS DOUBLE) / cases * 100 END AS mortality_pct
FROM s
"""

CONTINENT_DAILY_CHANGES = f"""
WITH s AS ({CONTINENT_STATS_ETL}),
d AS (
    SELECT continent, CAST(updated AS DATE) AS report_date, cases FROM s
    WHERE updated IS NOT NULL AND cases IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY continent, CAST(updated AS DATE)
                               ORDER BY updated DESC, response_id DESC) = 1
)
SELECT continent, report_date, cases,
       cases - lag(cases) OVER w AS new_cases,
       CAST(report_date - lag(report_date) OVER w AS INTEGER) AS days_since_previous
FROM d WINDOW w AS (PARTITION BY continent ORDER BY report_date)
"""

CONTINENT_FEED_ERRORS = """
WITH f AS (
    SELECT response_id, fetched_at, http_status, body,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM continent_feeds
)
SELECT response_id, fetched_at, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL THEN 'empty_body'
            WHEN j IS NULL THEN 'not_json'
            WHEN json_type(j) <> 'ARRAY' THEN 'not_array'
            ELSE 'empty_array' END AS cause
FROM f
WHERE http_status <> 200 OR body IS NULL OR j IS NULL OR json_type(j) <> 'ARRAY'
   OR len(list_filter(from_json(j, '["JSON"]'), lambda e: json_type(e) = 'OBJECT')) = 0
"""

CONTINENT_NULL_PROFILE = f"""
WITH s AS ({CONTINENT_STATS_ETL})
SELECT column_name, nulls, rows, nulls > 0 AS any_null FROM (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE continent IS NULL) AS continent,
           {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _COUNTERS)},
           count(*) FILTER (WHERE updated IS NULL) AS updated,
           count(*) FILTER (WHERE lat IS NULL OR isnan(lat)) AS lat,
           count(*) FILTER (WHERE long IS NULL OR isnan(long)) AS long
    FROM s
) UNPIVOT (nulls FOR column_name IN (continent, {", ".join(_COUNTERS)}, updated, lat, long))
"""

CONTINENT_MEMBER_LISTS = f"""
WITH m AS ({CONTINENT_MEMBERS}),
d AS (SELECT DISTINCT continent, country FROM m WHERE country IS NOT NULL)
SELECT continent, list_sort(list(country)) AS countries, array_to_string(list_sort(list(country)), ', ') AS joined,
       CAST(count(*) AS INTEGER) AS n_countries
FROM d GROUP BY continent
"""

_FIELDS = {"continent": "VARCHAR", "continentInfo": "OBJECT", "countries": "ARRAY", **dict.fromkeys((*_COUNTERS, "updated"), "number")}

CONTINENT_FIELD_DRIFT = f"WITH {_DOCS}, days AS (SELECT CAST(fetched_at AS DATE) AS feed_date, d FROM objs JOIN continent_feeds USING (response_id))" + (
    "\nUNION ALL".join(
        f"""
SELECT feed_date, '{name}' AS field, count(*) AS documents, count(*) FILTER (json_type(d, '$.{name}') IS NULL) AS absent,
       count(*) FILTER (json_type(d, '$.{name}') = 'NULL') AS null_values,
       count(*) FILTER (json_type(d, '$.{name}') <> 'NULL' AND NOT {
            f"(json_type(d, '$.{name}') IN ('BIGINT', 'UBIGINT', 'HUGEINT'))" if kind == "number" else f"(json_type(d, '$.{name}') = '{kind}')"
       }) AS wrong_type
FROM days GROUP BY feed_date"""
        for name, kind in _FIELDS.items()
    )
)
