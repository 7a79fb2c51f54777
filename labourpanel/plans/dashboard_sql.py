"""DuckDB SQL equivalents of the ``dashboard`` queries."""

from labourpanel.plans import charts_sql, correlations_sql, experiments_sql, trends_sql
from labourpanel.plans.common_sql import (
    IS_FOCUS,
    PAIRS,
    rates,
    round_quotient,
    shares,
    wages,
)
from labourpanel.plans.reports_sql import SHOCK_CHANGE

KEY_METRICS = f"""
WITH pay AS (
    SELECT area, max(unit) AS wage_unit, max(units) FILTER (year = 2023) AS wage,
           (last(v ORDER BY year) / nullif(first(v ORDER BY year), 0) - 1) * 100 AS growth
    FROM {wages(IS_FOCUS)} GROUP BY area
),
jobless AS (SELECT area, max(v) FILTER (year = 2020) AS rate, {SHOCK_CHANGE} FROM {rates()} GROUP BY area),
scores AS (
    SELECT * FROM pay FULL JOIN jobless USING (area) FULL JOIN {shares(f"{IS_FOCUS} AND year = 2023")} USING (area)
),
compared AS (
    SELECT area_id, control_area_id, t, c, t.change_top * c.change_bottom - c.change_top * t.change_bottom AS did_top,
           t.change_bottom * c.change_bottom AS did_bottom
    FROM {PAIRS} LEFT JOIN scores t ON t.area = treated LEFT JOIN scores c ON c.area = control
)
SELECT area_id, control_area_id, (c.wage - t.wage)::DOUBLE / t.wage_unit AS wage_gap, c.rate - t.rate AS rate_gap,
       did_top::DOUBLE / nullif(did_bottom, 0) AS did_estimate, t.v AS treated_share, c.v AS control_share,
       t.growth AS treated_growth, c.growth AS control_growth,
       format('${{:,}}', {round_quotient("c.wage - t.wage", "t.wage_unit", 0, ties_to_even=True)}::BIGINT) AS wage_gap_text,
       printf('%+.2f pp', {round_quotient("did_top", "did_bottom", 2, ties_to_even=True)}) AS did_text,
       printf('%.1f%% vs %.1f%%', {round_quotient("t.units", "t.unit", 1, ties_to_even=True)},
              {round_quotient("c.units", "c.unit", 1, ties_to_even=True)}) AS share_text
FROM compared
"""

DASHBOARD_EXTRACTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS extract_name, count(*) AS row_count FROM ({statement})"
    for name, statement in {
        "key_metrics": KEY_METRICS,
        "two_sample_ttest": experiments_sql.TWO_SAMPLE_TTEST,
        "diff_in_diff": experiments_sql.DIFF_IN_DIFF,
        "parallel_trends": charts_sql.PARALLEL_TRENDS,
        "period_means": charts_sql.PERIOD_MEANS,
        "wage_outlook": trends_sql.WAGE_OUTLOOK,
        "projected_gap": trends_sql.PROJECTED_GAP,
        "baseline_change": charts_sql.BASELINE_CHANGE,
        "panel_premium": charts_sql.PANEL_PREMIUM,
        "latest_wages": charts_sql.LATEST_WAGES,
        "wage_trend": trends_sql.WAGE_TREND,
        "wage_growth_series": charts_sql.WAGE_GROWTH_SERIES,
        "employment_view": charts_sql.EMPLOYMENT_VIEW,
        "share_vs_unemployment": correlations_sql.SHARE_VS_UNEMPLOYMENT,
        "regression_line": correlations_sql.REGRESSION_LINE,
    }.items()
)
