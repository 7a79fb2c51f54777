"""DuckDB SQL equivalent of ``refresh``, built by chaining the queries of its stages."""

from labourpanel.plans.cleaning_sql import BUILD_PANELS
from labourpanel.plans.ingest_sql import RAW_ANNUAL_ROWS, RAW_MONTHLY_ROWS
from labourpanel.plans.warehouse_sql import (
    EMPLOYMENT_FACT,
    UNEMPLOYMENT_FACT,
    WAGES_FACT,
)


def _round_two_decimals(column: str) -> str:
    """Return SQL that rounds a double to two decimals via its shortest decimal string, which represents ties exactly."""
    return f"round({column}::VARCHAR::DECIMAL(38,14), 2) AS {column}"


def build_facts_query(cells_sql: str, points_sql: str) -> str:
    """Build the query that cleans the given raw cells and points and transforms them into fact rows."""
    return f"""
    WITH cube_cells AS MATERIALIZED ({cells_sql}),
    series_points AS MATERIALIZED (SELECT series_id, year, period, value FROM ({points_sql})),
    panels AS MATERIALIZED (
        SELECT * REPLACE ({_round_two_decimals("unemployment_rate")}, {_round_two_decimals("wage_local")},
                          {_round_two_decimals("wage_annual_usd_ppp")}, {_round_two_decimals("employment_pct")})
        FROM ({BUILD_PANELS})
    ),
    unemployment_panel AS (SELECT * FROM panels WHERE panel = 'unemployment'),
    wage_panel AS (SELECT * FROM panels WHERE panel = 'wages'),
    employment_panel AS (SELECT * FROM panels WHERE panel = 'employment')
    SELECT 'employment' AS fact, area_id, industry_id, year, employment_pct::DECIMAL(12,2) AS value,
           employment_count, source
    FROM ({EMPLOYMENT_FACT})
    UNION ALL SELECT 'wages', area_id, industry_id, year, wage_annual_usd_ppp::DECIMAL(12,2), NULL, source
    FROM ({WAGES_FACT})
    UNION ALL SELECT 'unemployment', area_id, NULL, year, unemployment_rate, NULL, source FROM ({UNEMPLOYMENT_FACT})
    """


FULL_REFRESH = build_facts_query(RAW_ANNUAL_ROWS, RAW_MONTHLY_ROWS)
