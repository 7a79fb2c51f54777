"""DuckDB reference queries for ``charts``."""

from labourpanel.plans.common_sql import (
    IS_FOCUS,
    rates,
    round_quotient,
    wages,
    yearly_means,
)

BASELINE_CHANGE = f"""
SELECT area, year, v AS unemployment_rate,
       {round_quotient("units - first_value(units) OVER in_time", "unit", 2)} AS change_from_baseline
FROM {rates("true")} WINDOW in_time AS (PARTITION BY area ORDER BY year) QUALIFY year BETWEEN 2015 AND 2023
"""

PANEL_PREMIUM = f"""
WITH shown AS {wages("year BETWEEN 2015 AND 2023")}
SELECT area, w.industry, year, w.v AS wage, t.v AS avg_wage, {round_quotient("w.units", "t.units", 3)} AS premium_ratio
FROM shown w JOIN shown t USING (area, year) WHERE w.industry <> 'Total' AND t.industry = 'Total'
"""

WAGE_GROWTH_SERIES = f"""
SELECT area, year, v AS wage_annual_usd_ppp,
       (v - lag(v) OVER in_time) / nullif(lag(v) OVER in_time, 0) * 100 AS yoy_growth,
       (padded - lag(padded) OVER in_time) / nullif(lag(padded) OVER in_time, 0) * 100 AS yoy_growth_padded
FROM (SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY area ORDER BY year) AS padded FROM {wages(IS_FOCUS)})
WINDOW in_time AS (PARTITION BY area ORDER BY year)
QUALIFY year BETWEEN 2015 AND 2023 AND yoy_growth_padded IS NOT NULL
"""

PARALLEL_TRENDS = f"""
SELECT area, year, v AS unemployment_rate, {round_quotient("units * 100", "base", 1, ties_to_even=True)} AS indexed
FROM (SELECT *, max(units) FILTER (year = 2015) OVER (PARTITION BY area) AS base
      FROM {rates("year BETWEEN 2015 AND 2019")})
"""

PERIOD_MEANS = f"""
WITH shown AS {rates("year BETWEEN 2015 AND 2022")}
SELECT area, 'pre' AS period, count(v) FILTER (year < 2020) AS years, avg(v) FILTER (year < 2020) AS mean_rate
FROM shown GROUP BY area
UNION ALL SELECT area, 'post', count(v) FILTER (year >= 2020), avg(v) FILTER (year >= 2020) FROM shown GROUP BY area
"""

LATEST_WAGES = """
SELECT area, year, industry, wage_annual_usd_ppp FROM wage_panel
WHERE year BETWEEN 2015 AND 2023 AND industry <> 'Total' QUALIFY year = max(year) OVER ()
"""

EMPLOYMENT_VIEW = f"""
WITH panel AS (SELECT area, year, industry, employment_count, employment_pct FROM employment_panel)
SELECT 'composition' AS view_name, * FROM panel WHERE year BETWEEN 2015 AND 2023
QUALIFY year = max(year) OVER () AND industry <> 'Total'
UNION ALL SELECT 'focus_trend', * FROM panel WHERE {IS_FOCUS} AND year BETWEEN 2015 AND 2023
UNION ALL SELECT 'focus_latest', * FROM panel WHERE {IS_FOCUS} QUALIFY year = max(year) OVER ()
"""

ENDPOINT_GROWTH = f"""
SELECT area, industry, min(year) AS first_year, max(year) AS last_year,
       first(v ORDER BY year) AS first_wage, last(v ORDER BY year) AS last_wage,
       (last_wage - first_wage) / nullif(first_wage, 0) * 100 AS growth_pct
FROM {wages("true")} GROUP BY area, industry
"""

COUNTRY_COMPARISON = f"""
SELECT *, weighted_wage / nullif(avg(weighted_wage) OVER (PARTITION BY industry, year), 0) * 100 AS index_vs_average
FROM (
    SELECT country, industry, year, count(*) AS areas, sum(e.v) AS employment,
           sum(e.v * w.v) / sum(e.v) AS weighted_wage
    FROM {wages()} w
    JOIN {yearly_means("employment_panel", "employment_count", keys="area, industry")} e USING (area, industry, year)
    JOIN (SELECT DISTINCT area_name AS area, country FROM areas) USING (area)
    WHERE e.v > 0 GROUP BY ALL
)
"""
