"""DuckDB SQL equivalents of the ``correlations`` queries."""

from labourpanel.plans.common_sql import IS_FOCUS, p_value, rates, shares

POINTS = f"""(
    SELECT area, industry, year, s.v AS share, u.v AS rate FROM {shares()} s JOIN {rates()} u USING (area, year)
)"""

FIT = """
    count(*) AS n, min(share) AS least_share, max(share) AS greatest_share,
    if(least_share < greatest_share, regr_slope(rate, share), NULL) AS slope,
    if(least_share < greatest_share, regr_intercept(rate, share), NULL) AS intercept,
    if(n >= 3 AND least_share < greatest_share AND min(rate) < max(rate), corr(rate, share), NULL) AS r
"""

TEST = f"""
    if(abs(r) > 1 - 2e-15, 0, {p_value("r * sqrt(abs((n - 2) / nullif(1 - r * r, 0)))", "n - 2")}) AS p_value,
    p_value < 0.05 AS significant
"""

AREA_FITS = f"(SELECT area, {FIT} FROM {POINTS} WHERE {IS_FOCUS} AND year BETWEEN 2010 AND 2024 GROUP BY area)"

SHARE_VS_UNEMPLOYMENT = f"SELECT area, n, slope, intercept, r, {TEST} FROM {AREA_FITS}"

REGRESSION_LINE = f"""
SELECT area, step::INT AS step, least_share + (greatest_share - least_share) * step / 99 AS share,
       intercept + slope * share AS fitted_rate
FROM (SELECT *, unnest(range(100)) AS step FROM {AREA_FITS} WHERE slope IS NOT NULL)
"""

PEARSON_TEST = f"""
SELECT industry, year, n, r, {TEST}
FROM (SELECT industry, year, {FIT} FROM {POINTS} WHERE industry <> 'Total' GROUP BY industry, year)
"""

DETRENDED_CORRELATION = f"""
SELECT area, count(*) AS n, if(min(share) < max(share) AND min(rate) < max(rate), corr(rate, share), NULL) AS raw_r,
       if(least(sum(share_left ** 2), sum(rate_left ** 2)) >= 1e-6, corr(rate_left, share_left), NULL) AS detrended_r
FROM (
    SELECT *,
           share - regr_intercept(share, year) OVER series - year * regr_slope(share, year) OVER series AS share_left,
           rate - regr_intercept(rate, year) OVER series - year * regr_slope(rate, year) OVER series AS rate_left
    FROM {POINTS} WHERE {IS_FOCUS} WINDOW series AS (PARTITION BY area) QUALIFY count(*) OVER series >= 4
) GROUP BY area
"""
