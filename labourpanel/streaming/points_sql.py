"""DuckDB SQL equivalents of the final outputs of the ``points`` streaming jobs."""

from labourpanel.plans.common_sql import latest_points
from labourpanel.plans.monthly_sql import CURRENT_MONTHS

STREAM_LATEST_POINTS = f"""
SELECT series_id, year, period, value, fetched_at, deliveries
FROM {latest_points()} JOIN (SELECT series_id, year, period, count(*) AS deliveries FROM series_points GROUP BY ALL)
USING (series_id, year, period)
"""

STREAM_ANNUAL_MEANS = f"""
SELECT series_id, year, area_id, measure, count(value)::INT AS months, avg(value) AS annual_mean,
       months = 12 AS is_complete
FROM {CURRENT_MONTHS} JOIN series_catalog USING (series_id) GROUP BY series_id, year, area_id, measure
"""

STREAM_SHOCK_ALERTS = f"""
WITH months AS {CURRENT_MONTHS}
SELECT series_id, m.year, month, area_id, m.value AS rate, earlier.value AS prior_rate,
       (m.value - earlier.value)::DECIMAL(13,2) AS rise
FROM months m JOIN months earlier USING (series_id, month) JOIN series_catalog USING (series_id)
WHERE earlier.year = m.year - 1 AND measure = 'unemployment' AND rise >= 2
"""
