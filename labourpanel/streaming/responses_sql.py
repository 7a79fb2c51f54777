"""DuckDB SQL equivalents of the final outputs of the ``responses`` streaming jobs."""

from labourpanel.plans.common_sql import CUBES, DOCUMENTS, IS_MONTH, MONTH, OBSERVATIONS
from labourpanel.plans.merges_sql import NEWEST_CUBES

STREAM_SERIES_INGEST = f"""
SELECT DISTINCT series_id, year, {MONTH} AS month, value::DOUBLE AS value, area_id, measure
FROM {OBSERVATIONS} JOIN series_catalog USING (series_id) WHERE is_valid AND {IS_MONTH}
"""

STREAM_CUBE_SNAPSHOTS = f"""
WITH {CUBES}
SELECT area_id, dataset, cell, response_id, codes, try_cast(text AS DOUBLE) AS value
FROM cells SEMI JOIN {NEWEST_CUBES} USING (response_id)
"""

STREAM_FEED_HEALTH = f"""
SELECT feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND doc IS NULL) AS unreadable,
       count(doc) FILTER (feed = 'series' AND (doc->>'status') IS DISTINCT FROM 'REQUEST_SUCCEEDED') AS warnings,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM {DOCUMENTS} GROUP BY ALL
"""
