"""Default study parameters. Jobs accept these as arguments, so all of them can be overridden."""

YearRange = tuple[int, int]
"""Start and end year, both inclusive."""

FOCUS_INDUSTRY = "Technology"
TOTAL = "Total"

PANEL_YEARS: YearRange = (2010, 2024)
DISPLAY_YEARS: YearRange = (2015, 2023)
PRE_SHOCK: YearRange = (2015, 2019)
POST_SHOCK: YearRange = (2020, 2022)
SHOCK_AND_RECOVERY: YearRange = (2019, 2023)
FORECAST_HORIZON: YearRange = (2025, 2028)

# The primary value column of each panel, plus the employment panel's headcount column.
RATE = "unemployment_rate"
WAGE = "wage_annual_usd_ppp"
SHARE = "employment_pct"
HEADCOUNT = "employment_count"
PANEL_VALUE_COLUMNS = {
    "unemployment_panel": RATE,
    "wage_panel": WAGE,
    "employment_panel": SHARE,
}
PANELS = tuple(PANEL_VALUE_COLUMNS)

# Maps each subject area to its panel. The keys are also the dataset and fact table names.
PANEL_BY_FACT = {
    "unemployment": "unemployment_panel",
    "wages": "wage_panel",
    "employment": "employment_panel",
}


def expand_year_range(years: YearRange) -> range:
    return range(years[0], years[1] + 1)
