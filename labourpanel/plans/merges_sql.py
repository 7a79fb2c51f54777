"""DuckDB SQL equivalents of the first run of each ``merges`` job."""

from labourpanel.plans.common_sql import (
    CUBES,
    IS_MONTH,
    OBSERVATIONS,
    latest_points,
    rates,
)

NEWEST_CUBES = """(
    SELECT * FROM sound WHERE dataset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, dataset ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

REPLACE_CUBE_SNAPSHOTS = f"""
WITH {CUBES},
held AS (SELECT area_id, dataset, max(fetched_at) AS held_at, count(*) AS held_cells FROM cube_cells GROUP BY ALL)
SELECT area_id, dataset,
       CASE WHEN held_at IS NULL THEN 'inserted' WHEN n.fetched_at > held_at THEN 'replaced' ELSE 'kept' END AS action,
       if(action = 'kept', NULL, n.response_id) AS response_id,
       if(action = 'kept', held_at, n.fetched_at) AS fetched_at,
       if(action = 'kept', held_cells, cell_count) AS cells,
       if(action = 'replaced', held_cells, 0) AS cells_removed
FROM held FULL JOIN {NEWEST_CUBES} n USING (area_id, dataset)
"""

MERGE_SERIES_REVISIONS = f"""
WITH landed AS (SELECT * FROM {OBSERVATIONS} WHERE is_valid)
SELECT series_id, year, period,
       if(s.fetched_at IS NULL OR i.fetched_at > s.fetched_at, i.value, s.value)::DOUBLE AS value,
       greatest(i.fetched_at, s.fetched_at) AS fetched_at,
       CASE WHEN s.fetched_at IS NULL THEN 'inserted'
            WHEN i.fetched_at > s.fetched_at THEN if(i.value IS DISTINCT FROM s.value, 'revised', 'confirmed')
            ELSE 'kept' END AS action
FROM {latest_points()} s FULL JOIN {latest_points("landed")} i USING (series_id, year, period)
"""

UPSERT_UNEMPLOYMENT_PANEL = f"""
WITH complete AS (
    SELECT * FROM {latest_points()} WHERE {IS_MONTH} QUALIFY count(value) OVER (PARTITION BY series_id, year) = 12
),
updates AS (
    SELECT area_name AS area, year, avg(value) AS rate
    FROM complete JOIN series_catalog USING (series_id) JOIN areas USING (area_id)
    WHERE measure = 'unemployment' GROUP BY ALL
)
SELECT area, year, coalesce(rate, v) AS unemployment_rate, v AS previous_rate,
       CASE WHEN rate IS NULL THEN 'kept' WHEN target.area IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM {rates("true")} target FULL JOIN updates USING (area, year)
"""
