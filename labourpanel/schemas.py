"""Spark DDL schemas for all input and stored tables."""

INPUT_SCHEMAS = {
    "responses": (
        "response_id bigint, feed string, area_id bigint, dataset string, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "series_points": (
        "series_id string, year int, period string, period_name string, value decimal(12,2), fetched_at timestamp"
    ),
    "series_catalog": (
        "series_id string, area_id bigint, measure string, industry_code string, industry string, unit string"
    ),
    "cube_cells": (
        "area_id bigint, dataset string, sex string, age string, industry string, contents string, "
        "year string, value string, fetched_at timestamp"
    ),
    "unemployment_panel": "area string, year int, unemployment_rate decimal(9,2)",
    "wage_panel": (
        "area string, year int, industry_code string, industry string, wage_local decimal(16,4), "
        "wage_local_currency string, wage_annual_usd_ppp decimal(12,2)"
    ),
    "employment_panel": (
        "area string, year int, industry_code string, industry string, employment_count decimal(14,2), "
        "employment_pct decimal(9,2)"
    ),
    "areas": (
        "area_id bigint, area_name string, country string, currency string, agency string, control_area_id bigint"
    ),
    "workforce_totals": "area_id bigint, year int, total_thousands decimal(10,1)",
    "ppp_factors": "country string, year int, factor decimal(6,4)",
    "industries": "industry_id bigint, common_name string, nace_code string, naics_code string, notes string",
    "industry_labels": "label string, industry string",
}

# Decoded feeds. Values stay as strings so that they reach the cleaning step exactly as the agency sent them.
RAW_ANNUAL_SCHEMA = (
    "response_id bigint, area_id bigint, dataset string, sex string, age string, industry string, "
    "contents string, year string, value string"
)
RAW_MONTHLY_SCHEMA = "response_id bigint, series_id string, area_id bigint, measure string, year int, month int, value string"

# Panels produced by the cleaning step.
CLEAN_PANEL_SCHEMAS = {
    "unemployment_panel": "area string, year int, unemployment_rate double",
    "wage_panel": (
        "area string, year int, industry_code string, industry string, wage_local double, "
        "wage_local_currency string, wage_annual_usd_ppp double"
    ),
    "employment_panel": (
        "area string, year int, industry_code string, industry string, employment_count bigint, "
        "employment_pct double"
    ),
}

# Star schema: two dimension tables and three fact tables. A null month indicates an annual value.
WAREHOUSE_SCHEMAS = {
    "areas": INPUT_SCHEMAS["areas"] + ", ppp_factor_2023 decimal(6,4)",
    "industries": INPUT_SCHEMAS["industries"],
    "unemployment": (
        "id bigint, area_id bigint, year int, month int, unemployment_rate decimal(5,2), age_group string, "
        "source string"
    ),
    "wages": (
        "id bigint, area_id bigint, industry_id bigint, year int, wage_local decimal(12,2), "
        "wage_local_currency string, wage_annual_usd_ppp decimal(12,2), source string"
    ),
    "employment": (
        "id bigint, area_id bigint, industry_id bigint, year int, employment_count bigint, "
        "employment_pct decimal(5,2), source string"
    ),
}

UNEMPLOYMENT_DETAIL_SCHEMA = (
    "series_id string, area_id bigint, year int, month int, unemployment_rate decimal(5,2), age_group string, "
    "source string"
)
