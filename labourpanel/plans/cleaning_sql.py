"""DuckDB reference queries for ``cleaning``. Exact values are represented as integers scaled by 1,000,000."""

from labourpanel.plans.common_sql import IS_MONTH, PLAIN_DECIMAL, round_quotient


def _parse_decimal(expr: str) -> str:
    trimmed = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, {PLAIN_DECIMAL}) THEN try_cast({trimmed} AS DECIMAL(18,6)) END"


TYPED_CELLS = f"""(
    SELECT * REPLACE (year::INT AS year) FROM (
        SELECT * REPLACE ({_parse_decimal("year")} AS year, {_parse_decimal("value")} AS value), area_name AS area
        FROM cube_cells JOIN areas USING (area_id)
    ) WHERE year = floor(year) AND year BETWEEN 2010 AND 2024
)"""

MONTHLY_POINTS = f"""(
    SELECT series_id, year, value, area_id, area_name AS area, country, measure, industry_code, industry, unit
    FROM series_points JOIN series_catalog USING (series_id) JOIN areas USING (area_id) WHERE {IS_MONTH}
)"""

SCALED_MEAN_TERMS = "(sum(value) * 1000000)::HUGEINT AS total, nullif(count(value), 0)::HUGEINT * 1000000 AS per"

CLEAN_ANNUAL_RATE = f"""
SELECT area, year, value::DOUBLE AS unemployment_rate FROM {TYPED_CELLS}
WHERE dataset = 'unemployment' AND sex = 'All persons' AND age = '15 to 74' AND contents = 'Jobless rate'
"""

CLEAN_MONTHLY_RATE = f"""
SELECT area, year, total::DOUBLE / per::DOUBLE AS unemployment_rate
FROM (SELECT area, year, {SCALED_MEAN_TERMS} FROM {MONTHLY_POINTS}
      WHERE measure = 'unemployment' AND year BETWEEN 2010 AND 2024 GROUP BY ALL)
"""

WAGES_FROM_WAGE_BILL = f"""
WITH marked AS (
    SELECT *, regexp_matches(lower(contents), 'wages|lonn') AS is_bill FROM {TYPED_CELLS}
    WHERE dataset = 'wages' AND industry IS NOT NULL AND value IS NOT NULL
      AND is_bill <> regexp_matches(lower(contents), 'employed|syssels')
),
fractions AS (
    SELECT area, year, industry AS label, arg_min(country, area_id) AS country, arg_min(currency, area_id) AS currency,
           (sum(value) FILTER (is_bill) * 1000000)::HUGEINT * count(*) FILTER (NOT is_bill) * 1000 AS top,
           (sum(value) FILTER (NOT is_bill) * 1000000)::HUGEINT * count(*) FILTER (is_bill) AS bottom
    FROM marked GROUP BY 1, 2, 3
)
SELECT area, year, label AS industry_code, coalesce(industry, label) AS industry,
       {round_quotient("top", "bottom", 0, ties_to_even=True)} AS wage_local, currency || '_annual' AS wage_local_currency,
       {round_quotient("top * 10000", "bottom * (coalesce(factor, 10.5) * 10000)::HUGEINT", 0, ties_to_even=True)}
           AS wage_annual_usd_ppp
FROM fractions LEFT JOIN industry_labels USING (label) LEFT JOIN ppp_factors USING (country, year)
"""

WAGES_FROM_HOURLY = f"""
SELECT area, year, industry_code, industry, total::DOUBLE / per::DOUBLE AS wage_local,
       'USD_hourly' AS wage_local_currency,
       {round_quotient("total * 2080", "per", 0, ties_to_even=True)} AS wage_annual_usd_ppp
FROM (SELECT area, year, industry_code, industry, {SCALED_MEAN_TERMS} FROM {MONTHLY_POINTS}
      WHERE measure = 'wages' AND unit = 'USD_hourly' AND year BETWEEN 2010 AND 2024 GROUP BY ALL)
"""

EMPLOYMENT_FROM_BREAKDOWN = f"""
WITH means AS (
    SELECT area, year, industry AS label, {SCALED_MEAN_TERMS} FROM {TYPED_CELLS}
    WHERE dataset = 'employment' AND industry IS NOT NULL GROUP BY ALL
)
SELECT m.area, m.year, m.label AS industry_code, coalesce(industry, m.label) AS industry,
       (m.total * 1000 // m.per)::BIGINT AS employment_count,
       {round_quotient("m.total * t.per * 100", "m.per * t.total", 2, ties_to_even=True)} AS employment_pct
FROM means m LEFT JOIN industry_labels USING (label)
LEFT JOIN means t ON t.area = m.area AND t.year = m.year AND t.label = 'Total industry'
"""

EMPLOYMENT_FROM_MONTHLY = f"""
SELECT area, year, industry_code, industry, (total * 1000 // per)::BIGINT AS employment_count,
       {round_quotient("total * 1000", "per * (coalesce(total_thousands, 150000) * 10)::HUGEINT", 2, ties_to_even=True)}
           AS employment_pct
FROM (SELECT area, year, industry_code, industry, min(area_id) AS area_id, {SCALED_MEAN_TERMS} FROM {MONTHLY_POINTS}
      WHERE measure = 'employment' AND year BETWEEN 2010 AND 2024 GROUP BY ALL)
LEFT JOIN workforce_totals USING (area_id, year)
"""

NORMALISE_WAGES = f"""
SELECT series_id, year, area, industry, total::DOUBLE / per::DOUBLE AS wage_local, unit AS wage_local_currency,
       {round_quotient("total * periods * 10000", "per * (factor * 10000)::HUGEINT", 0, ties_to_even=True)}
           AS wage_annual_usd_ppp
FROM (
    SELECT series_id, year, area, country, industry, unit, {SCALED_MEAN_TERMS},
           CASE WHEN suffix(unit, '_hourly') THEN 2080 WHEN suffix(unit, '_monthly') THEN 12
                WHEN suffix(unit, '_annual') THEN 1 END AS periods
    FROM {MONTHLY_POINTS} WHERE measure = 'wages' GROUP BY ALL
) LEFT JOIN ppp_factors USING (country, year)
"""

COMPLETE_EMPLOYMENT = f"""
WITH totals AS (
    SELECT area, year, total_thousands AS total
    FROM workforce_totals JOIN (SELECT area_name AS area, min(area_id) AS area_id FROM areas GROUP BY 1) USING (area_id)
    WHERE total_thousands <> 0
),
filled AS (
    SELECT *, trunc(coalesce(employment_count::DOUBLE, total::DOUBLE * employment_pct::DOUBLE / 100 * 1000)) AS persons,
           coalesce(employment_pct::DOUBLE,
                    {round_quotient("employment_count * 100", "total * 1000", 2, ties_to_even=True)}) AS share
    FROM employment_panel LEFT JOIN totals USING (area, year)
)
SELECT area, year, industry_code, industry, persons::BIGINT AS employment_count, share AS employment_pct,
       if(f.employment_count IS NULL AND persons IS NOT NULL OR f.employment_pct IS NULL AND share IS NOT NULL,
          'derived', 'given') AS origin
FROM filled f
UNION ALL
SELECT area, year, '00', 'Total', (total * 1000)::BIGINT, 100, 'added'
FROM totals SEMI JOIN employment_panel USING (area, year)
ANTI JOIN (SELECT * FROM employment_panel WHERE industry = 'Total') USING (area, year)
"""

# DuckDB measures edit distance in bytes, so each pair's code points are first mapped to single-byte characters.
HARMONISE_LABELS = """
WITH used AS (
    SELECT industry AS label, count(*) AS cells, count(DISTINCT area_id) AS areas
    FROM cube_cells WHERE industry IS NOT NULL GROUP BY 1
),
spelt AS (
    SELECT u.label, k.label AS listed, k.industry, string_split(lower(u.label), '') AS one,
           string_split(lower(k.label), '') AS other, list_distinct(one || other) AS letters
    FROM used u JOIN industry_labels k ON abs(length(lower(u.label)) - length(lower(k.label))) <= 3
    WHERE u.label NOT IN (SELECT label FROM industry_labels)
),
nearest AS (
    SELECT label, industry AS suggested_industry,
           levenshtein(array_to_string([chr(list_position(letters, c)) FOR c IN one IF c <> ''], ''),
                       array_to_string([chr(list_position(letters, c)) FOR c IN other IF c <> ''], '')) AS distance
    FROM spelt WHERE distance <= 3 QUALIFY row_number() OVER (PARTITION BY label ORDER BY distance, listed) = 1
)
SELECT label, k.industry IS NOT NULL AS mapped, coalesce(k.industry, label) AS industry, cells, areas,
       suggested_industry, distance::INT AS distance
FROM used LEFT JOIN industry_labels k USING (label) LEFT JOIN nearest USING (label)
"""

BUILD_PANELS = f"""
SELECT panel, area, year, industry_code, industry, unemployment_rate, wage_local, wage_local_currency,
       wage_annual_usd_ppp, employment_count, employment_pct
FROM (
    SELECT 'unemployment' AS panel, * FROM ({CLEAN_ANNUAL_RATE})
    UNION ALL BY NAME SELECT 'unemployment' AS panel, * FROM ({CLEAN_MONTHLY_RATE})
    UNION ALL BY NAME SELECT 'wages' AS panel, * FROM ({WAGES_FROM_WAGE_BILL})
    UNION ALL BY NAME SELECT 'wages' AS panel, * FROM ({WAGES_FROM_HOURLY})
    UNION ALL BY NAME SELECT 'employment' AS panel, * FROM ({EMPLOYMENT_FROM_BREAKDOWN})
    UNION ALL BY NAME SELECT 'employment' AS panel, * FROM ({EMPLOYMENT_FROM_MONTHLY})
)
"""
