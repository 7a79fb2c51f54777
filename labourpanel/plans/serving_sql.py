"""DuckDB SQL equivalents of the ``serving`` plans."""

from labourpanel.plans.warehouse_sql import (
    EMPLOYMENT_FACT,
    UNEMPLOYMENT_FACT,
    WAGES_FACT,
)

STAR_SCHEMA_SQL = f"""
SELECT area_id, industry_id, year, area_name, common_name AS industry, wage AS wage_annual_usd_ppp,
       heads AS employment_count, pct AS employment_pct, rate AS unemployment_rate
FROM (SELECT area_id, industry_id, year, avg(wage_annual_usd_ppp) AS wage FROM ({WAGES_FACT}) GROUP BY ALL)
FULL JOIN (
    SELECT area_id, industry_id, year, avg(employment_count) AS heads, avg(employment_pct) AS pct
    FROM ({EMPLOYMENT_FACT}) GROUP BY ALL
) USING (area_id, industry_id, year)
LEFT JOIN (SELECT area_id, year, avg(unemployment_rate) AS rate FROM ({UNEMPLOYMENT_FACT}) GROUP BY ALL)
    USING (area_id, year)
JOIN areas USING (area_id) JOIN industries USING (industry_id)
WHERE year BETWEEN 2010 AND 2024
"""

LOAD_DATABASE = f"""
SELECT fact, area_name, factor AS ppp_factor_2023, common_name AS industry, year, month, age_group, unemployment_rate,
       wage_local, wage_local_currency, wage_annual_usd_ppp, employment_count, employment_pct, source
FROM (
    SELECT 'unemployment' AS fact, * FROM ({UNEMPLOYMENT_FACT})
    UNION ALL BY NAME SELECT 'wages' AS fact, * FROM ({WAGES_FACT})
    UNION ALL BY NAME SELECT 'employment' AS fact, * FROM ({EMPLOYMENT_FACT})
)
JOIN areas USING (area_id) LEFT JOIN industries USING (industry_id)
LEFT JOIN (SELECT country, factor FROM ppp_factors WHERE year = 2023) USING (country)
"""
