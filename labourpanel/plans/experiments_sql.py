"""DuckDB SQL equivalents of the ``experiments`` queries."""

from labourpanel.plans.common_sql import PAIRS, p_value, rates, wages, yearly_means

# Pooled t-test columns. Expects samples aliased ``t`` and ``c``, each with ``n``, ``mean`` and ``variance``.
POOLED_TEST = """
    t.n AS n_treated, c.n AS n_control, t.n + c.n - 2 AS df, t.mean - c.mean AS difference,
    ((t.n - 1) * t.variance + (c.n - 1) * c.variance) / df AS pooled,
    difference / nullif(sqrt(pooled * (1 / t.n + 1 / c.n)), 0) AS statistic
"""

GAP = """
    c.v - t.v AS gap, (c.v / nullif(t.v, 0) - 1) * 100 AS gap_pct, if(c.units > t.units, 'higher', 'lower') AS direction
"""

DIFF_IN_DIFF = f"""
WITH means AS (
    SELECT area, avg(v) FILTER (year BETWEEN 2015 AND 2019) AS pre, avg(v) FILTER (year BETWEEN 2020 AND 2022) AS post
    FROM {rates()} GROUP BY area
)
SELECT area_id, control_area_id, t.pre AS treated_pre, t.post AS treated_post, c.pre AS control_pre,
       c.post AS control_post, (t.post - t.pre) - (c.post - c.pre) AS did_estimate
FROM {PAIRS} LEFT JOIN means t ON t.area = treated LEFT JOIN means c ON c.area = control
"""

TWO_SAMPLE_TTEST = f"""
WITH samples AS (
    SELECT area, count(*) AS n, avg(v) AS mean, if(min(v) = max(v), 0, var_samp(v)) AS variance
    FROM {rates()} WHERE year BETWEEN 2020 AND 2022 GROUP BY area HAVING n >= 2
)
SELECT area_id, control_area_id, n_treated, n_control, statistic AS t_stat, df,
       {p_value("statistic", "df")} AS p_value, p_value < 0.05 AS significant
FROM (SELECT area_id, control_area_id, {POOLED_TEST}
      FROM {PAIRS} JOIN samples t ON t.area = treated JOIN samples c ON c.area = control)
"""

ENTITY_GAP = f"""
WITH figures AS {wages()}
SELECT area_id, control_area_id, t.industry, t.year, t.v AS treated_wage, c.v AS control_wage, {GAP}
FROM {PAIRS} JOIN figures t ON t.area = treated
JOIN figures c ON c.area = control AND c.industry = t.industry AND c.year = t.year
"""

UNEMPLOYMENT_GAP = f"""
WITH figures AS {rates()}
SELECT area_id, control_area_id, t.year, t.v AS treated_rate, c.v AS control_rate, {GAP}
FROM {PAIRS} JOIN figures t ON t.area = treated JOIN figures c ON c.area = control AND c.year = t.year
"""

INDUSTRY_DID = f"""
WITH changes AS (
    SELECT area, industry, 100 * avg(ln(v)) FILTER (year BETWEEN 2020 AND 2022)
                           - 100 * avg(ln(v)) FILTER (year BETWEEN 2015 AND 2019) AS change
    FROM {yearly_means("employment_panel", "employment_count", "employment_count > 0", "area, industry")} GROUP BY ALL
),
samples AS (
    SELECT industry, control_area_id IS NOT NULL AS is_treated, count(change) AS n, avg(change) AS mean,
           var_samp(change) AS variance
    FROM changes JOIN areas ON area = area_name GROUP BY ALL HAVING n >= 2
)
SELECT industry, n_treated, n_control, difference AS did_estimate, if(pooled >= 1e-12, statistic, NULL) AS t_stat,
       if(pooled >= 1e-12, {p_value("statistic", "df")}, NULL) AS p_value
FROM (SELECT industry, {POOLED_TEST}
      FROM samples t JOIN samples c USING (industry) WHERE t.is_treated AND NOT c.is_treated)
"""

EVENT_STUDY = f"""
WITH figures AS {rates("unemployment_rate BETWEEN 0 AND 100")},
gaps AS (
    SELECT area_id, t.year, t.v - c.v AS gap
    FROM {PAIRS} JOIN figures t ON t.area = treated JOIN figures c ON c.area = control AND c.year = t.year
)
SELECT g.year, count(*) AS pairs, avg(g.gap - base.gap) AS mean_effect,
       stddev_samp(g.gap - base.gap) / sqrt(count(*)) AS std_error
FROM gaps g JOIN gaps base ON base.area_id = g.area_id AND base.year = 2019 GROUP BY g.year
"""
