"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from labourpanel.plans.common_sql import (
    CUBES,
    DOCUMENTS,
    HAS_POSITION_WITHOUT_INDEX,
    IS_MONTH,
    MONTH,
    OBSERVATIONS,
    SERIES_ENTRIES,
)

RAW_ANNUAL_ROWS = f"""
WITH {CUBES}
SELECT response_id, area_id, dataset,
       labels[list_position(dimensions, 'Sex')] AS sex,
       labels[list_position(dimensions, 'Age')] AS age,
       labels[list_position(dimensions, 'Industry')] AS industry,
       labels[list_position(dimensions, 'Contents')] AS contents,
       labels[list_position([lower(name) IN ('tid', 'year', 'time') FOR name IN dimensions], true)] AS year,
       text AS value
FROM cells
WHERE year >= '2010' AND CASE dataset
    WHEN 'unemployment' THEN codes[list_position(dimensions, 'Sex')] = '0'
                         AND codes[list_position(dimensions, 'Age')] = '15-74'
                         AND codes[list_position(dimensions, 'Contents')] = 'Rate'
    WHEN 'wages' THEN codes[list_position(dimensions, 'Contents')] IN ('Bill', 'Heads')
    WHEN 'employment' THEN codes[list_position(dimensions, 'Contents')] = 'Heads'
END
"""

RAW_MONTHLY_ROWS = f"""
SELECT response_id, series_id, area_id, measure, year, period, value
FROM {OBSERVATIONS} JOIN series_catalog USING (series_id)
WHERE is_valid AND year BETWEEN 2010 AND 2024 AND {IS_MONTH}
"""

INGEST_CUBE_FEED = (
    f"SELECT * REPLACE (try_cast(value AS DOUBLE) AS value) FROM ({RAW_ANNUAL_ROWS})"
)

INGEST_SERIES_FEED = f"""
SELECT response_id, series_id, area_id, measure, year, {MONTH} AS month, value::DOUBLE AS value
FROM ({RAW_MONTHLY_ROWS})
"""

ARCHIVE_PAYLOADS = """
SELECT response_id, feed, area_id, dataset, fetched_at, http_status,
       strlen(body) AS body_bytes, sha256(body) AS body_sha256,
       CASE WHEN body IS NOT NULL THEN min(response_id) OVER (PARTITION BY body) END AS first_response_id
FROM responses
"""

DECODE_JSONSTAT = f"""
WITH {CUBES}
SELECT response_id, cell, dimensions, codes, labels, try_cast(text AS DOUBLE) AS value FROM cells
"""

UNSOUND_CUBES = f"""
WITH {CUBES}
SELECT response_id, d.area_id, d.dataset, d.fetched_at,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN d.doc IS NULL THEN 'unreadable' ELSE flaw END AS reason
FROM {DOCUMENTS} d LEFT JOIN verdicts USING (response_id)
WHERE feed = 'cube' AND reason IS NOT NULL
"""

CUBE_DIMENSIONS = f"""
WITH {CUBES.replace(HAS_POSITION_WITHOUT_INDEX, "true")}
SELECT dataset, dimension, code, label, count(DISTINCT response_id) AS responses, count(DISTINCT area_id) AS areas,
       max(fetched_at) AS last_fetched_at
FROM categories JOIN sound USING (response_id) WHERE dataset IS NOT NULL GROUP BY ALL
"""

FLATTEN_SERIES = f"SELECT * EXCLUDE (fetched_at) REPLACE (value::DOUBLE AS value) FROM {OBSERVATIONS}"

AUDIT_RESPONSES = f"""
SELECT response_id, coalesce(series_pos, -1)::INT AS series_pos,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN (doc->>'status') IS DISTINCT FROM 'REQUEST_SUCCEEDED' THEN 'warning' ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'warning'
            THEN coalesce(list_aggregate(doc->>'$.message[*]', 'string_agg', '; '), 'Unknown error') END AS message,
       entry->>'seriesID' AS series_id, coalesce(json_array_length(entry->'data'), 0)::BIGINT AS observations
FROM {DOCUMENTS} LEFT JOIN {SERIES_ENTRIES} USING (response_id) WHERE feed = 'series'
"""
