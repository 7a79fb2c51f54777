"""Transform raw agency tables into annual panel rows.

Agencies publish either annual cubes, whose cells arrive as strings, or monthly series. Each source type has one
cleaner per panel. Cleaners that aggregate do so before joining, so dimension tables are joined to one row per key
and year rather than to every duplicate cell.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourpanel.functions.exact import (
    ExactFraction,
    round_half_even,
    to_unrounded_double,
)
from labourpanel.functions.parsing import coerce_number, coerce_year
from labourpanel.functions.units import (
    THOUSAND,
    annualise,
    per_capita_amount,
    percent_of,
    thousands_to_count,
    share_to_count,
)
from labourpanel.operators.aggregates import (
    annual_mean,
    annual_totals,
    measure_mean,
    pivot_measures,
)
from labourpanel.operators.harmonise import (
    AMBIGUOUS_SEPARATOR,
    classify_measures,
    harmonise_labels,
    ppp_convert,
    share_of_external_total,
)
from labourpanel.operators.joins import areas_by_name, prefilter_by_keys
from labourpanel.operators.shaping import (
    conform_to_schema,
    filter_period,
    filter_monthly_observations,
    slice_panel,
)
from labourpanel.operators.windows import ratio_to_benchmark
from labourpanel.schemas import CLEAN_PANEL_SCHEMAS
from labourpanel.study import HEADCOUNT, PANEL_YEARS, SHARE, TOTAL, YearRange

# Labels that identify the headline unemployment rate and the all-industry row in annual cubes.
HEADLINE_RATE = {"sex": "All persons", "age": "15 to 74", "contents": "Jobless rate"}
TOTAL_LABEL = "Total industry"

# English and Norwegian keywords that classify a cube's measure as wage bill or headcount.
WAGE_MEASURES = {"bill": ("wages", "lonn"), "heads": ("employed", "syssels")}

# Defaults for years with no purchasing-power parity (PPP) factor or no workforce total (in thousands).
FALLBACK_PPP_FACTOR = Decimal("10.5")
FALLBACK_WORKFORCE = Decimal("150000")

HOURLY_DOLLARS = "USD_hourly"
TOTAL_CODE = "00"


def _select_area_names(areas: DataFrame, *extra_cols: str) -> DataFrame:
    return areas.select("area_id", F.col("area_name").alias("area"), *extra_cols)


def _cast_cells(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {"year": coerce_year(F.col("year")), "value": coerce_number(F.col("value"))}
    )


def aggregate_cell_totals(cells: DataFrame, *datasets: str) -> DataFrame:
    """Aggregate cells to annual totals per dataset, area and industry label, as input to the industry cleaners.

    Wage bill (``bill``) and headcount (``heads``) are pivoted into columns; outside the wage cubes, every value is
    a headcount. A label matching both measures is grouped separately by ``wording``, with its count in ``cells``.
    """
    wage_measure = classify_measures(F.col("contents"), WAGE_MEASURES)
    measure = F.when(F.col("dataset") == "wages", wage_measure).otherwise("heads")
    classified = _cast_cells(cells.filter(F.col("dataset").isin(*datasets))).withColumn(
        "measure", measure
    )
    ambiguous_label = F.when(
        F.col("measure").contains(AMBIGUOUS_SEPARATOR), F.col("contents")
    ).alias("wording")
    grouped = classified.groupBy(
        "dataset",
        ambiguous_label,
        "area_id",
        "year",
        F.col("industry").alias("industry_code"),
    )
    return grouped.agg(
        *pivot_measures(list(WAGE_MEASURES)), F.count("*").alias("cells")
    )


def _industry_totals(totals: DataFrame, dataset: str, years: YearRange) -> DataFrame:
    return filter_period(slice_panel(totals, dataset=dataset), years).filter(
        F.col("industry_code").isNotNull()
    )


def filter_headline_rate_cells(cells: DataFrame) -> DataFrame:
    return slice_panel(cells, dataset="unemployment", **HEADLINE_RATE)


def unreadable_years(cells: DataFrame) -> DataFrame:
    """Return the cells whose year is missing or cannot be parsed."""
    return cells.filter(coerce_year(F.col("year")).isNull())


def ambiguous_measures(totals: DataFrame) -> DataFrame:
    """Count ``cells`` for each label in :func:`aggregate_cell_totals` that matches both wage bill and headcount."""
    ambiguous = totals.filter(F.col("wording").isNotNull())
    return ambiguous.groupBy(F.col("wording").alias("contents")).agg(
        F.sum("cells").alias("cells")
    )


def clean_annual_rate(
    cells: DataFrame, areas: DataFrame, years: YearRange = PANEL_YEARS
) -> DataFrame:
    """Return one unemployment row per headline cell. The values are already annual, so nothing is aggregated."""
    rates = filter_period(_cast_cells(filter_headline_rate_cells(cells)), years).join(
        _select_area_names(areas), "area_id"
    )
    return conform_to_schema(
        rates,
        CLEAN_PANEL_SCHEMAS["unemployment_panel"],
        unemployment_rate=F.col("value"),
    )


def _wage_totals_by_name(totals: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per ``area`` name, year and industry label. Only areas that share a name are re-aggregated."""
    is_shared = F.count("*").over(Window.partitionBy("area")) > 1
    with_areas = totals.join(
        _select_area_names(areas, "country", "currency").withColumn(
            "is_shared", is_shared
        ),
        "area_id",
    )
    by_shared_name = with_areas.filter(F.col("is_shared")).groupBy(
        "area", "year", "industry_code"
    )
    merged = by_shared_name.agg(
        *(F.min_by(name, "area_id").alias(name) for name in ("country", "currency")),
        *(
            F.sum(name).alias(name)
            for name in ("bill_total", "bill_figures", "heads_total", "heads_figures")
        ),
    )
    return with_areas.filter(~F.col("is_shared")).select(merged.columns).union(merged)


def wages_from_wage_bill(
    totals: DataFrame,
    areas: DataFrame,
    crosswalk: DataFrame,
    ppp_factors: DataFrame,
    years: YearRange = PANEL_YEARS,
    fallback_factor: Decimal | None = FALLBACK_PPP_FACTOR,
) -> DataFrame:
    """Compute annual wages per person, in local currency and PPP dollars, from :func:`aggregate_cell_totals`."""
    wage_totals = _industry_totals(totals, "wages", years).filter(
        F.col("bill_figures") + F.col("heads_figures") > 0
    )
    area_totals = _wage_totals_by_name(wage_totals, areas)
    means = area_totals.withColumns(
        {name: measure_mean(area_totals, name).pack() for name in WAGE_MEASURES}
    )
    wages = means.withColumn(
        "wage",
        per_capita_amount(
            ExactFraction.unpack("bill"), ExactFraction.unpack("heads")
        ).pack(),
    )
    converted = ppp_convert(
        wages, ppp_factors, ExactFraction.unpack("wage"), fallback_factor
    )
    return conform_to_schema(
        harmonise_labels(converted, "industry_code", crosswalk),
        CLEAN_PANEL_SCHEMAS["wage_panel"],
        wage_local=round_half_even("wage"),
        wage_local_currency=F.concat("currency", F.lit("_annual")),
        wage_annual_usd_ppp=round_half_even("dollars"),
    )


def employment_from_breakdown(
    totals: DataFrame,
    areas: DataFrame,
    crosswalk: DataFrame,
    years: YearRange = PANEL_YEARS,
) -> DataFrame:
    """Compute headcounts from :func:`aggregate_cell_totals`, and shares of the reported total (not of their sum)."""
    headcounts = totals.withColumnsRenamed(
        {"heads_total": "total", "heads_figures": "figures"}
    )
    # Duplicates are already aggregated, so one shuffle by area and year serves both the mean and the share.
    with_areas = (
        _industry_totals(headcounts, "employment", years)
        .join(_select_area_names(areas), "area_id")
        .repartition("area", "year")
    )
    yearly = with_areas.groupBy("area", "year", "industry_code").agg(
        annual_mean(with_areas).pack().alias("thousands")
    )
    shares = ratio_to_benchmark(
        yearly, ["area"], "thousands", F.col("industry_code") == TOTAL_LABEL
    )
    return conform_to_schema(
        harmonise_labels(shares, "industry_code", crosswalk),
        CLEAN_PANEL_SCHEMAS["employment_panel"],
        employment_count=thousands_to_count(ExactFraction.unpack("thousands")),
        employment_pct=round_half_even(ExactFraction.unpack("ratio") * 100, 2),
    )


def aggregate_series_by_year(
    observations: DataFrame, catalog: DataFrame, areas: DataFrame
) -> DataFrame:
    """Aggregate each series to annual totals and join its catalog row and area, as input to the monthly cleaners.

    All monthly observations are counted, including duplicates. The agency's own annual averages are excluded.
    """
    monthly = prefilter_by_keys(
        filter_monthly_observations(observations), catalog, "series_id"
    )
    return annual_totals(monthly, ["series_id"]).join(
        catalog.join(_select_area_names(areas, "country"), "area_id"), "series_id"
    )


def clean_monthly_rate(totals: DataFrame) -> DataFrame:
    """Compute annual unemployment rates from :func:`aggregate_series_by_year`, including incomplete years."""
    rates = slice_panel(totals, measure="unemployment").groupBy("area", "year")
    return rates.agg(
        to_unrounded_double(annual_mean(totals)).alias("unemployment_rate")
    )


def wages_from_hourly(totals: DataFrame) -> DataFrame:
    """Compute annual wages from the hourly dollar wages in :func:`aggregate_series_by_year`."""
    hourly = slice_panel(totals, measure="wages", unit=HOURLY_DOLLARS)
    yearly = hourly.groupBy("area", "year", "industry_code", "industry").agg(
        annual_mean(totals).pack().alias("wage")
    )
    return conform_to_schema(
        yearly,
        CLEAN_PANEL_SCHEMAS["wage_panel"],
        wage_local=to_unrounded_double("wage"),
        wage_local_currency=F.lit(HOURLY_DOLLARS),
        wage_annual_usd_ppp=round_half_even(
            annualise(ExactFraction.unpack("wage"), F.lit(HOURLY_DOLLARS))
        ),
    )


def employment_from_monthly(
    totals: DataFrame,
    workforce: DataFrame,
    fallback_workforce: Decimal | None = FALLBACK_WORKFORCE,
) -> DataFrame:
    """Compute annual headcounts from :func:`aggregate_series_by_year`, and shares of an external workforce total."""
    yearly = (
        slice_panel(totals, measure="employment")
        .groupBy("area", "year", "industry_code", "industry")
        .agg(
            F.min("area_id").alias("area_id"),
            annual_mean(totals).pack().alias("thousands"),
        )
    )
    headcount_thousands = ExactFraction.unpack("thousands")
    return conform_to_schema(
        share_of_external_total(
            yearly, workforce, headcount_thousands, fallback_workforce
        ),
        CLEAN_PANEL_SCHEMAS["employment_panel"],
        employment_count=thousands_to_count(headcount_thousands),
        employment_pct=round_half_even("share", 2),
    )


def normalise_wages(totals: DataFrame, ppp_factors: DataFrame) -> DataFrame:
    """Convert wages in :func:`aggregate_series_by_year` from any currency and pay period to annual PPP dollars."""
    mean = ExactFraction.of(totals, "total") / ExactFraction.whole(F.col("figures"))
    wages = slice_panel(totals, measure="wages").withColumn("wage", mean.pack())
    return ppp_convert(
        wages, ppp_factors, annualise(ExactFraction.unpack("wage"), F.col("unit"))
    ).select(
        "series_id",
        "year",
        "area",
        "industry",
        to_unrounded_double("wage").alias("wage_local"),
        F.col("unit").alias("wage_local_currency"),
        round_half_even("dollars").alias("wage_annual_usd_ppp"),
    )


def complete_employment(
    panel: DataFrame, areas: DataFrame, workforce: DataFrame
) -> DataFrame:
    """Derive missing shares from counts and missing counts from shares, and add missing total rows.

    ``origin`` marks each row as ``given``, ``derived`` or ``added``.
    """
    total = F.col("total_thousands")
    totals = (
        workforce.filter(total != 0)
        .join(areas_by_name(areas), "area_id")
        .drop("area_id")
    )
    workforce_count = ExactFraction.of(totals, "total_thousands") * THOUSAND
    schema = CLEAN_PANEL_SCHEMAS["employment_panel"] + ", origin string"

    count, share = F.col(HEADCOUNT), F.col(SHARE)
    filled = conform_to_schema(
        panel.join(totals, ["area", "year"], "left"),
        schema,
        employment_count=F.coalesce(count.cast("bigint"), share_to_count(total, share)),
        employment_pct=F.coalesce(
            share,
            round_half_even(
                percent_of(ExactFraction.of(panel, HEADCOUNT), workforce_count), 2
            ),
        ),
        origin=F.when(
            total.isNotNull() & (count.isNull() != share.isNull()), "derived"
        ).otherwise("given"),
    )
    total_flags = panel.groupBy("area", "year").agg(
        F.bool_or(F.col("industry") == TOTAL).alias("has_total")
    )
    added_totals = conform_to_schema(
        total_flags.filter(~F.col("has_total")).join(totals, ["area", "year"]),
        schema,
        industry_code=F.lit(TOTAL_CODE),
        industry=F.lit(TOTAL),
        employment_count=total * THOUSAND,
        employment_pct=F.lit(100),
        origin=F.lit("added"),
    )
    return filled.unionByName(added_totals)
