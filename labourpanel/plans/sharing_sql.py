"""DuckDB SQL equivalents of the ``sharing`` plans."""

ALL_PANELS = """(
    SELECT 'unemployment_panel' AS panel, *, unemployment_rate AS figure FROM unemployment_panel
    UNION ALL BY NAME SELECT 'wage_panel' AS panel, *, wage_annual_usd_ppp AS figure FROM wage_panel
    UNION ALL BY NAME SELECT 'employment_panel' AS panel, *, employment_pct AS figure FROM employment_panel
)"""

PUBLISH_PANELS = f"""
SELECT panel, year, count(*) AS row_count, count(DISTINCT area) AS areas, sum(figure)::DECIMAL(28,2) AS figure_sum
FROM {ALL_PANELS} GROUP BY ALL
"""

EXPORT_RANGE = f"""
SELECT panel, area, year, industry_code, industry, unemployment_rate, wage_local, wage_local_currency,
       wage_annual_usd_ppp, employment_count, employment_pct
FROM {ALL_PANELS} WHERE year BETWEEN 2015 AND 2023
"""
