"""DuckDB SQL equivalents of the ``warehouse`` plans. Fact queries omit the surrogate ids, which are arbitrary."""

from labourpanel.plans.common_sql import IS_KNOWN_AREA, IS_MONTH, MONTH, latest_points

AREA_KEYS = """(
    SELECT area_name AS area, min(area_id) AS area_id, arg_min(agency, area_id) AS source FROM areas GROUP BY 1
)"""
INDUSTRY_KEYS = "(SELECT common_name AS industry, min(industry_id) AS industry_id FROM industries GROUP BY 1)"

# All panel rows, with a flag for each load validation rule.
VALIDATED_ROWS = f"""(
    SELECT *, {IS_KNOWN_AREA} AS has_area,
           industry IS NULL OR industry IN (SELECT common_name FROM industries) AS has_industry
    FROM (
        SELECT 'unemployment' AS fact, 'unemployment_panel' AS panel, area, year, NULL AS industry,
               abs(unemployment_rate) >= 1000 AS overflows FROM unemployment_panel
        UNION ALL SELECT 'wages', 'wage_panel', area, year, industry,
               greatest(abs(round(wage_local, 2)), abs(wage_annual_usd_ppp)) >= 10000000000 FROM wage_panel
        UNION ALL SELECT 'employment', 'employment_panel', area, year, industry,
               abs(employment_pct) >= 1000 FROM employment_panel
    )
)"""

BUILD_DIMENSIONS = """
SELECT 'area' AS dimension, area_id AS id, area_name AS name, currency, factor AS ppp_factor_2023
FROM areas a LEFT JOIN ppp_factors p ON p.country = a.country AND p.year = 2023
UNION ALL BY NAME
SELECT 'industry' AS dimension, industry_id AS id, common_name AS name, nace_code, naics_code, notes FROM industries
"""

UNEMPLOYMENT_FACT = f"""
SELECT area_id, year, NULL::INT AS month, unemployment_rate::DECIMAL(5,2) AS unemployment_rate,
       'total' AS age_group, source
FROM unemployment_panel p JOIN {AREA_KEYS} USING (area) WHERE (abs(p.unemployment_rate) >= 1000) IS NOT TRUE
"""

WAGES_FACT = f"""
SELECT area_id, industry_id, year, round(wage_local, 2)::DECIMAL(12,2) AS wage_local, wage_local_currency,
       wage_annual_usd_ppp, source
FROM wage_panel p JOIN {AREA_KEYS} USING (area) JOIN {INDUSTRY_KEYS} USING (industry)
WHERE (greatest(abs(round(p.wage_local, 2)), abs(wage_annual_usd_ppp)) >= 10000000000) IS NOT TRUE
"""

EMPLOYMENT_FACT = f"""
SELECT area_id, industry_id, year, trunc(employment_count)::BIGINT AS employment_count,
       employment_pct::DECIMAL(5,2) AS employment_pct, source
FROM employment_panel p JOIN {AREA_KEYS} USING (area) JOIN {INDUSTRY_KEYS} USING (industry)
WHERE (abs(p.employment_pct) >= 1000) IS NOT TRUE
"""

REFRESH_WAREHOUSE = f"""
SELECT fact AS table_name, count(area) AS rows_read,
       count(*) FILTER (has_area AND has_industry AND overflows IS NOT TRUE) AS rows_loaded,
       count(*) FILTER (NOT has_area) AS unknown_area,
       count(*) FILTER (has_area AND NOT has_industry) AS unknown_industry,
       count(*) FILTER (has_area AND has_industry AND overflows) AS overflow
FROM (VALUES ('unemployment'), ('wages'), ('employment')) facts(fact) LEFT JOIN {VALIDATED_ROWS} USING (fact) GROUP BY 1
UNION ALL SELECT 'areas', count(*), count(*), 0, 0, 0 FROM areas
UNION ALL SELECT 'industries', count(*), count(*), 0, 0, 0 FROM industries
"""

LOAD_REJECTS = f"""
SELECT fact, area, industry,
       CASE WHEN NOT has_area THEN 'unknown_area' WHEN NOT has_industry THEN 'unknown_industry'
            WHEN overflows THEN 'overflow' END AS reason,
       count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
FROM {VALIDATED_ROWS} WHERE reason IS NOT NULL GROUP BY ALL
"""

CHECK_CONSTRAINTS = f"""
WITH counts AS (
    SELECT panel AS table_name,
           count(area) - count(DISTINCT (area, year, industry)) FILTER (area IS NOT NULL) AS duplicate_key,
           count(*) FILTER (NOT has_area) AS unknown_area,
           if(panel = 'unemployment_panel', NULL, count(*) FILTER (NOT has_industry)) AS unknown_industry,
           count(*) FILTER (overflows) AS overflow
    FROM (VALUES ('unemployment_panel'), ('wage_panel'), ('employment_panel')) panels(panel)
    LEFT JOIN {VALIDATED_ROWS} USING (panel) GROUP BY panel
)
SELECT * FROM counts UNPIVOT (violations FOR rule IN (duplicate_key, unknown_area, unknown_industry, overflow))
UNION ALL SELECT 'industries', 'duplicate_key', count(*) - count(DISTINCT common_name) FROM industries
UNION ALL SELECT 'areas', 'unknown_area', count(*) FROM areas WHERE control_area_id NOT IN (SELECT area_id FROM areas)
UNION ALL SELECT 'areas', 'too_long', count(*) FROM areas
          WHERE length(area_name) > 50 OR length(currency) > 3 OR length(agency) > 10
UNION ALL SELECT 'industries', 'too_long', count(*) FROM industries
          WHERE length(common_name) > 50 OR length(nace_code) > 10 OR length(naics_code) > 10
UNION ALL SELECT 'wage_panel', 'too_long', count(*) FROM wage_panel WHERE length(wage_local_currency) > 15
"""

APPEND_UNEMPLOYMENT_DETAIL = f"""
SELECT series_id, area_id, year, nullif({MONTH}, 13) AS month, value::DECIMAL(5,2) AS unemployment_rate,
       if(measure = 'unemployment', 'total', '20-24') AS age_group, agency AS source,
       measure = 'unemployment' AND period = 'M13' AS is_headline
FROM {latest_points()} JOIN series_catalog USING (series_id) JOIN areas USING (area_id)
WHERE measure IN ('unemployment', 'youth_unemployment') AND ({IS_MONTH} OR period = 'M13')
  AND (abs(value) >= 1000) IS NOT TRUE
"""
