"""DuckDB SQL equivalent of ``incremental``, comparing full rebuilds from the raw rows before and after the delivery."""

from labourpanel.plans.common_sql import OBSERVATIONS, latest_points
from labourpanel.plans.ingest_sql import RAW_ANNUAL_ROWS
from labourpanel.plans.refresh_sql import build_facts_query

CELL_COLUMNS = "area_id, dataset, sex, age, industry, contents, year, value"

INCREMENTAL_REFRESH = f"""
WITH old_cells AS MATERIALIZED (FROM cube_cells),
old_points AS MATERIALIZED (FROM {latest_points()}),
delivered AS MATERIALIZED (
    FROM ({RAW_ANNUAL_ROWS}) JOIN (SELECT response_id, fetched_at FROM responses) USING (response_id)
    QUALIFY rank() OVER (PARTITION BY area_id, dataset ORDER BY fetched_at DESC, response_id DESC) = 1
),
winners AS MATERIALIZED (
    FROM delivered d ANTI JOIN (SELECT area_id, dataset, max(fetched_at) AS held FROM old_cells GROUP BY ALL) o
    ON o.area_id = d.area_id AND o.dataset = d.dataset AND held >= fetched_at
),
new_cells AS MATERIALIZED (
    SELECT {CELL_COLUMNS} FROM winners UNION ALL SELECT {CELL_COLUMNS} FROM old_cells ANTI JOIN winners USING (area_id, dataset)
),
new_points AS MATERIALIZED (
    FROM (
        SELECT series_id, year, period, value, fetched_at, true AS is_stored FROM old_points
        UNION ALL SELECT series_id, year, period, value, fetched_at, false FROM {OBSERVATIONS} WHERE is_valid
    ) QUALIFY row_number() OVER (
        PARTITION BY series_id, year, period ORDER BY fetched_at DESC, is_stored DESC, value DESC NULLS LAST) = 1
)
SELECT fact, area_id, industry_id, year, value, employment_count,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after
FROM (
    SELECT *, false AS is_after FROM ({build_facts_query("FROM old_cells", "FROM old_points")})
    UNION ALL SELECT *, true FROM ({build_facts_query("FROM new_cells", "FROM new_points")})
) GROUP BY ALL
"""
