"""DuckDB SQL equivalents of the ``exploration`` queries."""

from labourpanel.plans.sharing_sql import ALL_PANELS
from labourpanel.schemas import INPUT_SCHEMAS
from labourpanel.study import PANELS

PROFILE_PANELS = "\nUNION ALL\n".join(
    f"""SELECT '{panel}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               min(year) FILTER ({name} IS NOT NULL) AS first_year, max(year) FILTER ({name} IS NOT NULL) AS last_year
        FROM {panel}"""
    for panel in PANELS
    for name, data_type in map(str.split, INPUT_SCHEMAS[panel].split(", "))
)

DESCRIBE_NUMERIC = """
SELECT industry, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS maximum
FROM (
    SELECT industry, unnest(['year', 'wage_local', 'wage_annual_usd_ppp']) AS column_name,
           unnest([year::DOUBLE, wage_local::DOUBLE, wage_annual_usd_ppp::DOUBLE]) AS v
    FROM wage_panel
) GROUP BY industry, column_name
"""

VALUE_COUNTS = """
SELECT *, count(*) AS frequency FROM (
    SELECT 'wage_panel' AS table_name, unnest(['industry', 'industry_code', 'wage_local_currency']) AS column_name,
           unnest([industry, industry_code, wage_local_currency]) AS category FROM wage_panel
    UNION ALL
    SELECT 'employment_panel', unnest(['industry', 'industry_code']), unnest([industry, industry_code])
    FROM employment_panel
) GROUP BY ALL ORDER BY table_name, column_name, frequency DESC, category
"""

PREVIEW = """
SELECT area, year, unemployment_rate FROM unemployment_panel ORDER BY year, area, unemployment_rate NULLS LAST LIMIT 8
"""

COVERAGE_GAPS = f"""
WITH figures AS (SELECT panel, area, coalesce(industry, 'Total') AS industry, year, figure FROM {ALL_PANELS}),
uncovered AS (
    SELECT *, year - row_number() OVER (PARTITION BY panel, area, industry ORDER BY year) AS run
    FROM (SELECT *, unnest(range(2010, 2025))::INT AS year FROM (SELECT DISTINCT panel, area, industry FROM figures))
    ANTI JOIN (SELECT * FROM figures WHERE figure IS NOT NULL) USING (panel, area, industry, year)
)
SELECT panel, area, industry, min(year) AS from_year, max(year) AS to_year, count(*)::INT AS years,
       CASE WHEN years = 15 THEN 'whole' WHEN from_year = 2010 THEN 'leading'
            WHEN to_year = 2024 THEN 'trailing' ELSE 'inner' END AS kind
FROM uncovered GROUP BY panel, area, industry, run
"""
