"""Shared SQL fragments for the DuckDB reference queries."""

PLAIN_DECIMAL = r"'-?[0-9]{1,12}(\.[0-9]{1,6})?'"
IS_MONTH = "regexp_full_match(period, 'M(0[1-9]|1[0-2])')"
MONTH = "try_cast(substr(period, 2) AS INT)"
IS_KNOWN_AREA = "area IN (SELECT area_name FROM areas)"
IS_FOCUS = "industry = 'Technology'"

PAIRS = """(
    SELECT t.area_id, t.control_area_id, t.country, t.area_name AS treated, c.area_name AS control
    FROM areas t JOIN areas c ON c.area_id = t.control_area_id
)"""

DOCUMENTS = """(
    SELECT *, CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
                   THEN try_cast(body AS JSON) END AS doc
    FROM responses
)"""

SERIES_ENTRIES = f"""(
    SELECT response_id, fetched_at, generate_subscripts(entries, 1) - 1 AS series_pos, unnest(entries) AS entry
    FROM (SELECT *, json_extract(doc, '$.Results.series[*]') AS entries FROM {DOCUMENTS} WHERE feed = 'series')
)"""

OBSERVATIONS = f"""(
    SELECT response_id, fetched_at, series_pos::INT AS series_pos, obs_pos::INT AS obs_pos, series_id,
           CASE WHEN regexp_full_match(item->>'year', '[0-9]{{4}}') THEN try_cast(item->>'year' AS INT) END AS year,
           item->>'period' AS period, item->>'periodName' AS period_name,
           CASE WHEN regexp_full_match(item->>'value', {PLAIN_DECIMAL})
                THEN try_cast(item->>'value' AS DECIMAL(18,6)) END AS value,
           series_id IS NOT NULL AND period IS NOT NULL AND year IS NOT NULL
               AND (value IS NOT NULL OR (item->>'value') IS NOT DISTINCT FROM '-') AS is_valid
    FROM (
        SELECT response_id, fetched_at, series_pos, series_id,
               generate_subscripts(items, 1) - 1 AS obs_pos, unnest(items) AS item
        FROM (SELECT *, entry->>'seriesID' AS series_id, json_extract(entry, '$.data[*]') AS items
              FROM {SERIES_ENTRIES})
    )
)"""

HAS_POSITION_WITHOUT_INDEX = "cardinality(wordings) <= 1"

# CTEs for valid cubes (``sound``), their ``categories``, their values (``figures``) and the decoded ``cells``.
CUBES = f"""
cubes AS (
    SELECT response_id, area_id, dataset, fetched_at, doc,
           try_cast(doc->'id' AS VARCHAR[]) AS dimensions, try_cast(doc->'size' AS BIGINT[]) AS sizes,
           coalesce(list_product(sizes), 1)::BIGINT AS cell_count, doc->'value' AS content
    FROM {DOCUMENTS} WHERE feed = 'cube' AND doc IS NOT NULL
),
axes AS (
    SELECT response_id, place, dimension, sizes[place] AS size,
           coalesce(list_product(sizes[place + 1:]), 1)::BIGINT AS stride,
           try_cast(doc->'dimension' AS MAP(VARCHAR, JSON))[dimension]->'category' AS category,
           try_cast(category->'label' AS MAP(VARCHAR, VARCHAR)) AS wordings,
           CASE json_type(category->'index')
               WHEN 'ARRAY' THEN try_cast(category->'index' AS VARCHAR[])
               WHEN 'OBJECT' THEN [placed.code FOR placed IN list_sort([{{'at': e.value, 'code': e.key}}
                   FOR e IN map_entries(try_cast(category->'index' AS MAP(VARCHAR, BIGINT)))])]
               ELSE CASE WHEN {HAS_POSITION_WITHOUT_INDEX} THEN map_keys(wordings) END
           END AS codes
    FROM (SELECT *, generate_subscripts(dimensions, 1) AS place, unnest(dimensions) AS dimension FROM cubes)
),
verdicts AS (
    SELECT *, CASE
        WHEN (len(dimensions) = len(sizes)) IS NOT TRUE THEN 'id_and_size_disagree'
        WHEN response_id IN (SELECT response_id FROM axes WHERE (len(codes) = size) IS NOT TRUE)
            THEN 'categories_and_size_disagree'
        WHEN CASE json_type(content)
                 WHEN 'ARRAY' THEN json_array_length(content) = cell_count
                 WHEN 'OBJECT' THEN len([k FOR k IN json_keys(content)
                                         IF (try_cast(k AS BIGINT) BETWEEN 0 AND cell_count - 1) IS NOT TRUE]) = 0
             END IS NOT TRUE THEN 'values_and_size_disagree'
    END AS flaw
    FROM cubes
),
sound AS (SELECT * FROM verdicts WHERE flaw IS NULL),
categories AS (
    SELECT response_id, place, dimension, size, stride, rank, code, coalesce(wordings[code], code) AS label
    FROM (SELECT response_id, place, dimension, size, stride, wordings,
                 generate_subscripts(codes, 1) - 1 AS rank, unnest(codes) AS code
          FROM axes SEMI JOIN sound USING (response_id))
),
figures AS (
    SELECT response_id, figure.key::BIGINT AS cell, figure.value->>'$' AS text
    FROM sound, json_each(content) figure
),
cells AS (
    SELECT response_id, area_id, dataset, fetched_at, cell, dimensions, codes, labels, text
    FROM (
        SELECT response_id, cell, list(code ORDER BY place) AS codes, list(label ORDER BY place) AS labels
        FROM (SELECT response_id, unnest(range(cell_count)) AS cell FROM sound) JOIN categories USING (response_id)
        WHERE cell // stride % size = rank GROUP BY ALL
    ) JOIN sound USING (response_id) LEFT JOIN figures USING (response_id, cell)
)"""


def latest_points(table: str = "series_points") -> str:
    """Build a subquery that deduplicates observations, keeping the latest fetch per series, year and period."""
    return f"""(
        SELECT * FROM {table} QUALIFY row_number() OVER (
            PARTITION BY series_id, year, period ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1
    )"""


def yearly_means(
    panel: str, value_col: str, where: str = "true", keys: str = "area"
) -> str:
    """Build a subquery for the mean per ``keys`` and year, as the double ``v`` and the exact fraction ``units / unit``.

    All rows share one ``unit``, the least common multiple of their denominators.
    """
    return f"""(
        WITH sums AS (
            SELECT {keys}, year, (sum({value_col}) * 100)::HUGEINT AS cents,
                   nullif(count({value_col}), 0)::HUGEINT * 100 AS per
            FROM {panel} WHERE {where} GROUP BY ALL
        )
        SELECT {keys}, year, cents::DOUBLE / per::DOUBLE AS v, unit, cents * (unit // per) AS units
        FROM (SELECT *, (SELECT list_reduce(list(DISTINCT coalesce(per, 1)), lambda a, b: lcm(a, b)) FROM sums) AS unit
              FROM sums)
    )"""


def rates(where: str = "unemployment_rate IS NOT NULL") -> str:
    return yearly_means("unemployment_panel", "unemployment_rate", where)


def wages(where: str = "wage_annual_usd_ppp IS NOT NULL") -> str:
    return yearly_means("wage_panel", "wage_annual_usd_ppp", where, "area, industry")


def shares(where: str = "employment_pct IS NOT NULL") -> str:
    return yearly_means("employment_panel", "employment_pct", where, "area, industry")


def round_quotient(
    numerator: str, denominator: str, places: int, ties_to_even: bool = False
) -> str:
    """Build SQL that rounds a ratio of integers using integer arithmetic. Yields a double, or null on division by zero."""
    dividend = f"abs({numerator})::HUGEINT * {10**places}"
    divisor = f"nullif(abs({denominator}), 0)::HUGEINT"
    quotient = f"({dividend}) // {divisor}"
    twice_remainder = f"2 * (({dividend}) % {divisor})"
    tie_increment = f"({quotient}) % 2" if ties_to_even else "1"
    increment = f"CASE WHEN {twice_remainder} > {divisor} THEN 1 WHEN {twice_remainder} = {divisor} THEN {tie_increment} ELSE 0 END"
    return f"((sign({numerator}) * sign({denominator}) * ({quotient} + {increment}))::DOUBLE / {10**places})"


def p_value(t_stat: str, dof: str) -> str:
    """Build SQL for the two-sided Student's t p-value, using the finite series in Abramowitz and Stegun 26.7.3 and 26.7.4."""
    angle = f"atan(abs({t_stat}) / sqrt(greatest({dof}, 1)))"
    parity = f"(({dof}) % 2)"
    coefficient = f"exp(lgamma(k + (1 + {parity}) / 2) - lgamma(k + 1 + {parity} / 2)) / sqrt(pi())"
    series = f"coalesce(list_sum([{coefficient} * cos({angle}) ** (2 * k + {parity}) FOR k IN range(({dof}) // 2)]), 0)"
    return f"(1 - {parity} * 2 * {angle} / pi() - sin({angle}) * {series})"
