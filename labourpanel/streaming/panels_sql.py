"""DuckDB SQL equivalent of the final output of the ``panels`` streaming job."""

STREAM_ALIGN_PANELS = """
SELECT DISTINCT area, year, employment_pct, unemployment_rate
FROM employment_panel JOIN unemployment_panel USING (area, year)
WHERE industry = 'Technology' AND employment_pct IS NOT NULL AND unemployment_rate IS NOT NULL
"""
