"""DuckDB SQL equivalents of the ``monthly`` jobs."""

from labourpanel.plans.common_sql import IS_MONTH, MONTH, latest_points

CURRENT_MONTHS = f"(SELECT series_id, year, {MONTH} AS month, value FROM {latest_points()} WHERE {IS_MONTH})"

FLAG_OUTLIERS = f"""
WITH points AS (SELECT *, (value * 100)::HUGEINT AS cents FROM series_points WHERE {IS_MONTH} AND value IS NOT NULL),
moments AS (
    SELECT series_id, count(*)::HUGEINT AS n, sum(cents) AS total, n * sum(cents * cents) - total * total AS spread,
           avg(value) AS series_mean, stddev_samp(value) AS series_stddev
    FROM points GROUP BY series_id
)
SELECT series_id, year, period, fetched_at, value, series_mean, series_stddev,
       if(n * cents > total, 'high outlier', 'low outlier') AS classification
FROM points JOIN moments USING (series_id)
WHERE (n * cents - total) * (n * cents - total) * (n - 1) > 9 * n * spread
"""

ANNUAL_AVERAGE_CHECK = f"""
SELECT series_id, year, annual.value::DOUBLE AS published, count(m.value)::INT AS months, avg(m.value) AS computed,
       CASE WHEN months < 12 THEN 'incomplete'
            WHEN abs(sum(m.value) - 12 * annual.value) * 100 > 12 * abs(annual.value) THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM {latest_points()} annual LEFT JOIN {CURRENT_MONTHS} m USING (series_id, year)
WHERE period = 'M13' AND annual.value IS NOT NULL GROUP BY series_id, year, annual.value
"""

REVISION_SUMMARY = """
WITH versions AS (SELECT series_id, year, period, fetched_at, max(value) AS value FROM series_points GROUP BY ALL),
histories AS (
    SELECT series_id, count(*) AS versions,
           nullif(last(value ORDER BY fetched_at) - first(value ORDER BY fetched_at), 0) AS revision
    FROM versions GROUP BY series_id, year, period
)
SELECT series_id, count(*) AS observations, count(*) FILTER (versions > 1) AS refetched, count(revision) AS revised,
       avg(revision) AS mean_revision, max(abs(revision))::DOUBLE AS max_abs_revision
FROM histories GROUP BY series_id
"""

MONTHLY_PEAK = f"""
SELECT series_id, year, area_id, count(*)::INT AS months, avg(value) AS annual_mean, max(value)::DOUBLE AS peak_rate,
       first(month ORDER BY value DESC, month) AS peak_month, peak_rate - annual_mean AS hidden_excess
FROM {CURRENT_MONTHS} JOIN series_catalog USING (series_id)
WHERE measure = 'unemployment' AND value IS NOT NULL GROUP BY series_id, year, area_id
"""

YOUTH_GAP = f"""
WITH means AS (
    SELECT area_id, measure, year, month, avg(value) AS rate
    FROM {CURRENT_MONTHS} JOIN series_catalog USING (series_id) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT area_id, year, count(*)::INT AS months, avg(y.rate) AS youth_rate, avg(o.rate) AS overall_rate,
       youth_rate - overall_rate AS gap, youth_rate / nullif(overall_rate, 0) AS ratio
FROM means y JOIN means o USING (area_id, year, month)
WHERE y.measure = 'youth_unemployment' AND o.measure = 'unemployment' GROUP BY area_id, year
"""

SEASONAL_ADJUSTMENT = f"""
WITH trends AS (
    SELECT series_id, year, month, value::DOUBLE AS value,
           if(count(*) OVER thirteen = 13, (sum(value) OVER thirteen + sum(value) OVER eleven)::DOUBLE / 24, NULL)
               AS trend
    FROM {CURRENT_MONTHS} WHERE value > 0
    WINDOW thirteen AS (PARTITION BY series_id ORDER BY year * 12 + month RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING),
           eleven AS (PARTITION BY series_id ORDER BY year * 12 + month RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)
),
factors AS (
    SELECT series_id, month, raw / avg(raw) OVER (PARTITION BY series_id) AS seasonal_factor
    FROM (SELECT series_id, month, avg(value / trend) AS raw FROM trends GROUP BY ALL)
    QUALIFY count(raw) OVER (PARTITION BY series_id) = 12
)
SELECT series_id, year, month, value, trend, seasonal_factor, value / seasonal_factor AS adjusted
FROM trends JOIN factors USING (series_id, month)
"""
