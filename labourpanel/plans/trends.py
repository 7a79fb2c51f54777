"""Linear wage trends: fitting, forecasting, comparison between areas, and backtesting on held-out years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourpanel.operators import regression
from labourpanel.operators.joins import pair_treated_with_control
from labourpanel.operators.quantiles import with_quantiles
from labourpanel.operators.regression import predict_at_year
from labourpanel.operators.shaping import filter_period, union_with_table_name
from labourpanel.plans import figures
from labourpanel.plans.figures import AREA_KEY, SERIES_KEY
from labourpanel.session import materialise
from labourpanel.sources.inputs import Source, read_input
from labourpanel.study import FOCUS_INDUSTRY, FORECAST_HORIZON, DISPLAY_YEARS, YearRange

BACKTEST_YEARS: YearRange = (2021, 2024)

# Tolerance for the band coverage check, since wages are only precise to the cent.
CENT = 0.01


def _fit_wage_trends(spark: SparkSession, source: Source) -> DataFrame:
    return regression.linear_trend(figures.wages(spark, source), SERIES_KEY, "wage")


def wage_trend(
    spark: SparkSession,
    source: Source,
    years: YearRange = DISPLAY_YEARS,
    focus: str = FOCUS_INDUSTRY,
) -> DataFrame:
    """Fit a linear trend to each area's focus-industry wages in ``years``, and return fitted values and residuals."""
    fitted = regression.with_fitted_values(
        filter_period(figures.read_focus_wages(spark, source, focus), years),
        AREA_KEY,
        "wage",
    )
    return fitted.withColumnRenamed("fitted", "fitted_wage")


def wage_outlook(
    spark: SparkSession,
    source: Source,
    focus: str = FOCUS_INDUSTRY,
    horizon: YearRange = FORECAST_HORIZON,
) -> DataFrame:
    """Return each area's focus-industry wage history and its trend forecast with a constant-width band.

    The band reflects the spread of historical residuals. Use ``widening_forecast`` for a prediction interval.
    """
    history = figures.read_focus_wages(spark, source, focus)
    forecast = regression.trend_forecast(
        regression.linear_trend(history, AREA_KEY, "wage"), horizon
    ).select(
        "area",
        "year",
        F.col("forecast").alias("wage"),
        (F.col("forecast") - F.col("band")).alias("band_low"),
        (F.col("forecast") + F.col("band")).alias("band_high"),
    )
    combined = union_with_table_name({"history": history, "forecast": forecast}, "kind")
    return combined.select("area", "kind", "year", "wage", "band_low", "band_high")


def linear_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear wage trend for each area and industry."""
    return _fit_wage_trends(spark, source).select(
        *SERIES_KEY, "n", "slope", predict_at_year(0).alias("intercept"), "residual_std"
    )


def projected_gap(
    spark: SparkSession, source: Source, year: int = FORECAST_HORIZON[1]
) -> DataFrame:
    """Extrapolate the wage gap (control minus treated) to ``year`` for each area pair and industry."""
    trends = (
        _fit_wage_trends(spark, source)
        .filter(F.col("n") > 1)
        .select(*SERIES_KEY, "slope", predict_at_year(year).alias("wage"))
    )
    return pair_treated_with_control(
        trends, read_input(spark, source, "areas"), ["industry"]
    ).select(
        "area_id",
        "control_area_id",
        "industry",
        F.col("treated.slope").alias("treated_slope"),
        F.col("control.slope").alias("control_slope"),
        (F.col("control.wage") - F.col("treated.wage")).alias("projected_gap"),
    )


def widening_forecast(
    spark: SparkSession,
    source: Source,
    horizon: YearRange = FORECAST_HORIZON,
    level: float = 0.95,
) -> DataFrame:
    """Forecast every wage series of three years or more, with a prediction interval that widens over the horizon."""
    forecasts = regression.trend_forecast(
        _fit_wage_trends(spark, source).filter(F.col("n") >= 3), horizon
    )
    return forecasts.withColumn("margin", regression.prediction_margin(level)).select(
        *SERIES_KEY,
        "year",
        "forecast",
        (F.col("forecast") - F.col("margin")).alias("interval_low"),
        (F.col("forecast") + F.col("margin")).alias("interval_high"),
    )


def forecast_backtest(
    spark: SparkSession, source: Source, held_out: YearRange = BACKTEST_YEARS
) -> DataFrame:
    """Fit trends on the years before ``held_out``, and evaluate errors and band coverage on the held-out years."""
    wages = figures.read_positive_wages(spark, source)
    trends = regression.linear_trend(
        wages.filter(F.col("year") < held_out[0]), SERIES_KEY, "wage"
    ).filter(F.col("n") >= 3)
    error = predict_at_year(F.col("year")) - F.col("wage")
    band = regression.BAND_DEVIATIONS * F.col("residual_std")
    keys = ["industry", "year"]
    forecast_errors = materialise(
        filter_period(wages, held_out)
        .join(trends, list(SERIES_KEY))
        .select(
            *keys,
            error.alias("error"),
            (F.abs(error) / F.col("wage") * 100).alias("pct_error"),
            (F.abs(error) <= band + CENT).alias("is_inside"),
        )
    )
    metrics = forecast_errors.groupBy(keys).agg(
        F.count("*").alias("n"),
        F.min("pct_error").alias("minimum"),
        F.max("pct_error").alias("maximum"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.count_if("is_inside").alias("inside_band"),
    )
    return with_quantiles(
        metrics, forecast_errors, keys, "pct_error", {"median_abs_pct_error": 0.5}
    ).select(
        *keys,
        F.col("n").alias("tests"),
        "mean_error",
        "mean_abs_error",
        "median_abs_pct_error",
        "inside_band",
    )
