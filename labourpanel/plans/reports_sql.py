"""DuckDB SQL equivalents of the ``reports`` plans."""

from labourpanel.plans.common_sql import (
    IS_FOCUS,
    IS_KNOWN_AREA,
    rates,
    round_quotient,
    shares,
    wages,
)
from labourpanel.plans.warehouse_sql import (
    EMPLOYMENT_FACT,
    UNEMPLOYMENT_FACT,
    WAGES_FACT,
)

KNOWN_FOCUS = f"{IS_FOCUS} AND {IS_KNOWN_AREA}"

# Aggregates over annual rates: post-shock mean minus pre-shock mean, as the fraction ``change_top / change_bottom``.
SHOCK_CHANGE = """
    sum(units) FILTER (year BETWEEN 2020 AND 2022) * count(units) FILTER (year BETWEEN 2015 AND 2019)
        - sum(units) FILTER (year BETWEEN 2015 AND 2019) * count(units) FILTER (year BETWEEN 2020 AND 2022)
        AS change_top,
    max(unit) * count(units) FILTER (year BETWEEN 2015 AND 2019) * count(units) FILTER (year BETWEEN 2020 AND 2022)
        AS change_bottom
"""

# Wage growth rounded to integer basis points.
ROUNDED_GROWTH = f"""(
    SELECT area AS area_name, year, {round_quotient("(units - before) * 10000", "before", 0)}::HUGEINT AS growth
    FROM (SELECT *, lag(units) OVER (PARTITION BY area ORDER BY year) AS before FROM {wages(KNOWN_FOCUS)})
    WHERE growth IS NOT NULL
)"""

EMPLOYMENT_SHARE_TREND = f"""
SELECT year, area AS area_name, v AS employment_pct, lag(v) OVER in_time AS prev_year_pct,
       {round_quotient("units - lag(units) OVER in_time", "unit", 2)} AS yoy_change
FROM {shares(KNOWN_FOCUS)} WINDOW in_time AS (PARTITION BY area ORDER BY year) ORDER BY year, area_name
"""

WAGE_INDEX = f"""
SELECT year, area AS area_name, v AS wage_annual_usd_ppp,
       {round_quotient("units * 100 * count(units) OVER that_year", "sum(units) OVER that_year", 1)} AS index_vs_average
FROM {wages(KNOWN_FOCUS)} WINDOW that_year AS (PARTITION BY year) ORDER BY year, area_name
"""

SHOCK_IMPACT = f"""
SELECT year, area AS area_name, v AS unemployment_rate,
       {round_quotient("units - first_value(units) OVER in_time", "unit", 2)} AS change_from_2019_baseline
FROM {rates(IS_KNOWN_AREA)} WHERE year BETWEEN 2019 AND 2023
WINDOW in_time AS (PARTITION BY area ORDER BY year) ORDER BY year, area_name
"""

INDUSTRY_COMPOSITION = f"""
SELECT area AS area_name, industry, employment_pct FROM employment_panel
WHERE {IS_KNOWN_AREA} AND industry IN (SELECT common_name FROM industries)
QUALIFY year = max(year) OVER () AND industry <> 'Total'
ORDER BY area_name, employment_pct DESC NULLS FIRST
"""

WAGE_PREMIUM = f"""
SELECT year, area AS area_name, f.v AS tech_wage_ppp, t.v AS avg_wage_ppp,
       {round_quotient("f.units * t.unit", "t.units * f.unit", 2)} AS tech_premium_ratio
FROM {wages(KNOWN_FOCUS)} f JOIN {wages("industry = 'Total'")} t USING (area, year) ORDER BY year, area_name
"""

DID_TABLE = f"""
SELECT area AS area_name, {round_quotient("change_top", "change_bottom", 3)} AS delta,
       round(delta - lag(delta) OVER (ORDER BY area), 3) AS did_estimate
FROM (SELECT area, {SHOCK_CHANGE} FROM {rates(IS_KNOWN_AREA)} WHERE year BETWEEN 2015 AND 2022 GROUP BY area)
ORDER BY area_name
"""

WAGE_GROWTH_QUARTILES = f"""
SELECT area_name, year, growth::DOUBLE / 100 AS yoy_growth_pct,
       (ntile(4) OVER (PARTITION BY area_name ORDER BY growth, year))::INT AS growth_quartile
FROM {ROUNDED_GROWTH} ORDER BY area_name, year
"""

WAGE_MEDIAN = f"""
SELECT area AS area_name, median_tech_wage_ppp, mean_tech_wage_ppp,
       {round_quotient("2 * total - n * (sorted[(n + 1) // 2] + sorted[n // 2 + 1])", "2 * n * unit", 0)} AS mean_minus_median
FROM (
    SELECT area, unit, median(v) AS median_tech_wage_ppp, avg(v) AS mean_tech_wage_ppp,
           list(units ORDER BY units NULLS LAST) AS sorted, sum(units) AS total, count(units) AS n
    FROM {wages(KNOWN_FOCUS)} GROUP BY ALL
)
"""

WAGE_GROWTH_OUTLIERS = f"""
SELECT area_name, year, growth::DOUBLE / 100 AS yoy_growth_pct, {round_quotient("total", "n * 100", 2)} AS area_mean,
       round(sqrt(spread::DOUBLE / nullif(n * (n - 1), 0))) / 100 AS area_stddev,
       CASE WHEN (n * growth - total) * (n * growth - total) * (n - 1) <= n * spread THEN 'normal'
            WHEN n * growth > total THEN 'high outlier' ELSE 'low outlier' END AS classification
FROM (
    SELECT *, count(*) OVER series AS n, sum(growth) OVER series AS total,
           n * sum(growth * growth) OVER series - total * total AS spread
    FROM {ROUNDED_GROWTH} WINDOW series AS (PARTITION BY area_name)
) ORDER BY area_name, year
"""

UNEMPLOYMENT_SERIES = f"""
SELECT year, area AS area_name, unemployment_rate FROM unemployment_panel
WHERE {IS_KNOWN_AREA} AND year BETWEEN 2010 AND 2024 ORDER BY year, area_name
"""

REPORT_SUITE = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, count(DISTINCT area_name) AS areas FROM ({query})"
    for name, query in {
        "employment_share_trend": EMPLOYMENT_SHARE_TREND,
        "wage_index": WAGE_INDEX,
        "shock_impact": SHOCK_IMPACT,
        "industry_composition": INDUSTRY_COMPOSITION,
        "wage_premium": WAGE_PREMIUM,
        "did_table": DID_TABLE,
        "wage_growth_quartiles": WAGE_GROWTH_QUARTILES,
        "wage_median": WAGE_MEDIAN,
        "wage_growth_outliers": WAGE_GROWTH_OUTLIERS,
    }.items()
)

ANALYST_REPORTS = f"""
SELECT 'employment_share_trend' AS report, year, area_name, NULL::VARCHAR AS industry, employment_pct AS value,
       yoy_change AS comparison
FROM ({EMPLOYMENT_SHARE_TREND})
UNION ALL SELECT 'wage_index', year, area_name, NULL, wage_annual_usd_ppp, index_vs_average FROM ({WAGE_INDEX})
UNION ALL SELECT 'wage_premium', year, area_name, NULL, tech_wage_ppp, tech_premium_ratio FROM ({WAGE_PREMIUM})
UNION ALL SELECT 'unemployment_series', year, area_name, NULL, unemployment_rate, NULL FROM ({UNEMPLOYMENT_SERIES})
UNION ALL SELECT 'industry_composition', year, area, industry, employment_pct, NULL FROM employment_panel
WHERE {IS_KNOWN_AREA} AND industry IN (SELECT common_name FROM industries) AND industry <> 'Total' AND year = 2023
"""


def rewrite_for_star_schema(
    query: str, unemployment_query: str = UNEMPLOYMENT_FACT
) -> str:
    """Wrap a query in CTEs so that it reads the warehouse facts instead of the panels."""
    return f"""
    WITH area_names AS (SELECT area_id, area_name AS area FROM areas),
    industry_names AS (SELECT industry_id, common_name AS industry FROM industries),
    loaded_rates AS (FROM ({unemployment_query}) JOIN area_names USING (area_id) WHERE age_group = 'total' AND month IS NULL),
    loaded_wages AS (FROM ({WAGES_FACT}) JOIN area_names USING (area_id) JOIN industry_names USING (industry_id)),
    loaded_shares AS (FROM ({EMPLOYMENT_FACT}) JOIN area_names USING (area_id) JOIN industry_names USING (industry_id))
    SELECT * FROM (
        WITH unemployment_panel AS (FROM loaded_rates), wage_panel AS (FROM loaded_wages),
             employment_panel AS (FROM loaded_shares)
        {query}
    )"""


WAREHOUSE_REPORT_SUITE = rewrite_for_star_schema(REPORT_SUITE)
