"""DuckDB SQL equivalents of the ``trends`` plans."""

from labourpanel.plans.common_sql import IS_FOCUS, PAIRS, p_value, wages


def _fitted_wages_query(where: str) -> str:
    """Build a subquery of annual wages with per-series ``slope`` and ``intercept`` and a per-row ``residual``."""
    return f"""(
        SELECT *, if(count(*) OVER series > 1, regr_slope(v, year) OVER series, NULL) AS slope,
               avg(v) OVER series - slope * avg(year) OVER series AS intercept,
               v - avg(v) OVER series - slope * (year - avg(year) OVER series) AS residual
        FROM {wages(f"wage_annual_usd_ppp IS NOT NULL AND {where}")} WINDOW series AS (PARTITION BY area, industry)
    )"""


def _trend_lines_query(where: str = "true") -> str:
    return f"""(
        SELECT area, industry, count(*) AS n, max(slope) AS slope, max(intercept) AS intercept,
               sqrt(avg(residual * residual)) AS residual_std, avg(year) AS mean_year, var_pop(year) * n AS sxx
        FROM {_fitted_wages_query(where)} GROUP BY area, industry
    )"""


WAGE_TREND = f"""
SELECT area, year, v AS wage, slope, v - residual AS fitted_wage, residual
FROM {_fitted_wages_query(f"{IS_FOCUS} AND year BETWEEN 2015 AND 2023")}
"""

WAGE_OUTLOOK = f"""
SELECT area, 'forecast' AS kind, year, intercept + slope * year AS wage,
       wage - 1.96 * residual_std AS band_low, wage + 1.96 * residual_std AS band_high
FROM (SELECT *, unnest([2025, 2026, 2027, 2028]) AS year FROM {_trend_lines_query(IS_FOCUS)} WHERE n >= 2)
UNION ALL SELECT area, 'history', year, v, NULL, NULL FROM {_fitted_wages_query(IS_FOCUS)}
"""

LINEAR_TREND = f"SELECT area, industry, n, slope, intercept, residual_std FROM {_trend_lines_query()}"

PROJECTED_GAP = f"""
WITH lines AS (SELECT * FROM {_trend_lines_query()} WHERE n >= 2)
SELECT area_id, control_area_id, t.industry, t.slope AS treated_slope, c.slope AS control_slope,
       (c.intercept + c.slope * 2028) - (t.intercept + t.slope * 2028) AS projected_gap
FROM {PAIRS} JOIN lines t ON t.area = treated JOIN lines c ON c.area = control AND c.industry = t.industry
"""

WIDENING_FORECAST = f"""
WITH RECURSIVE lines AS (SELECT * FROM {_trend_lines_query()} WHERE n >= 3),
bisection(n, t, step) AS (
    SELECT DISTINCT n, 8::DOUBLE, 4::DOUBLE FROM lines
    UNION ALL
    SELECT n, t + if({p_value("t", "n - 2")} > 0.05, step, -step), step / 2 FROM bisection WHERE step > 1e-14
)
SELECT area, industry, year, forecast, forecast - margin AS interval_low, forecast + margin AS interval_high
FROM (
    SELECT *, intercept + slope * year AS forecast,
           t * residual_std * sqrt(n / (n - 2)) * sqrt(1 + 1 / n + (year - mean_year) ** 2 / sxx) AS margin
    FROM (SELECT *, unnest([2025, 2026, 2027, 2028]) AS year FROM lines)
    JOIN (SELECT n, arg_min(t, step) AS t FROM bisection GROUP BY n) USING (n)
)
"""

FORECAST_BACKTEST = f"""
SELECT industry, year, count(*) AS tests, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
       median(abs(error) / v * 100) AS median_abs_pct_error,
       count(*) FILTER (abs(error) <= 1.96 * residual_std + 0.01) AS inside_band
FROM (
    SELECT *, intercept + slope * year - v AS error
    FROM {wages("wage_annual_usd_ppp > 0 AND year BETWEEN 2021 AND 2024")}
    JOIN {_trend_lines_query("wage_annual_usd_ppp > 0 AND year <= 2020")} USING (area, industry) WHERE n >= 3
) GROUP BY industry, year
"""
