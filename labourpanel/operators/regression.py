"""Linear trends and forecasts, computed for all series at once.

Inputs have one row per ``keys`` and year with a non-null double (see ``aggregates.yearly_means``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourpanel.functions.student import critical_t
from labourpanel.study import YearRange

# Half-width of a residual band in standard deviations, covering 95% of a normal distribution.
BAND_DEVIATIONS = 1.96


def _trend_over_window(keys: Sequence[str], value_col: str) -> tuple[Column, Column]:
    """Return window expressions for the series' least-squares slope and each row's fitted value."""
    series_window = Window.partitionBy(*keys)
    slope = F.regr_slope(value_col, "year").over(series_window)
    return slope, F.avg(value_col).over(series_window) + slope * (
        F.col("year") - F.avg("year").over(series_window)
    )


def detrend(keys: Sequence[str], value_col: str) -> Column:
    """Return a window expression for ``value_col`` minus the series' least-squares trend on year."""
    return F.col(value_col) - _trend_over_window(keys, value_col)[1]


def with_fitted_values(
    yearly: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the series' ``slope`` and each row's ``fitted`` value and ``residual``; null for single-year series."""
    slope, fitted = _trend_over_window(keys, value_col)
    fitted_df = yearly.withColumns({"slope": slope, "fitted": fitted})
    return fitted_df.withColumn("residual", F.col(value_col) - F.col("fitted"))


def linear_trend(yearly: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Fit a line per series, returning ``n``, ``slope``, ``mean_year``, ``mean_value`` and dispersion statistics.

    ``residual_std`` is the population standard deviation of the residuals and ``year_spread`` the sum of squared year
    deviations. Residuals are aggregated directly, because deriving them from moments leaves floating-point error in
    a perfect fit.
    """
    return (
        with_fitted_values(yearly, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.max("slope").alias("slope"),
            F.avg("year").alias("mean_year"),
            F.avg(value_col).alias("mean_value"),
            F.regr_sxx(value_col, "year").alias("year_spread"),
            F.stddev_pop("residual").alias("residual_std"),
        )
    )


def predict_at_year(year: Column | int) -> Column:
    """Return the predicted value of a :func:`linear_trend` row for the given year."""
    return F.col("mean_value") + F.col("slope") * (year - F.col("mean_year"))


def trend_forecast(
    trends: DataFrame, horizon: YearRange, deviations: float = BAND_DEVIATIONS
) -> DataFrame:
    """Extrapolate each trend over the horizon, adding ``year``, ``forecast`` and a constant residual ``band`` half-width."""
    years = F.explode(F.sequence(F.lit(horizon[0]), F.lit(horizon[1])))
    horizon_df = trends.filter(F.col("slope").isNotNull()).withColumn("year", years)
    return horizon_df.withColumns(
        {
            "forecast": predict_at_year(F.col("year")),
            "band": deviations * F.col("residual_std"),
        }
    )


def prediction_margin(confidence_level: float) -> Column:
    """Return the prediction interval half-width for a :func:`trend_forecast` row. Requires at least three years."""
    n = F.col("n")
    variance_factor = (
        1
        + 1 / n
        + F.try_divide((F.col("year") - F.col("mean_year")) ** 2, F.col("year_spread"))
    )
    return (
        critical_t(n - 2, confidence_level)
        * F.col("residual_std")
        * F.sqrt(F.try_divide(n, n - 2) * variance_factor)
    )


def fit_line(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Regress y on x per group, returning ``n``, ``slope``, ``intercept``, Pearson's ``r`` and the range of x.

    Runs in one pass for groups of any size. The coefficients are null if x is constant, and ``r`` is null if x or y
    is. The check compares min and max, because merged variances of a constant are not always exactly zero.
    """
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
        F.when(x_varies & y_varies, clamp_correlation(r)).alias("r"),
        F.min(x).alias("least_x"),
        F.max(x).alias("greatest_x"),
    )


def clamp_correlation(r: Column) -> Column:
    """Clamp a correlation to exactly 1 or -1 if it differs only by floating-point error."""
    return F.when(F.abs(r) > 1 - 2e-15, F.signum(r)).otherwise(r)


def regression_line(fits: DataFrame, num_points: int = 100) -> DataFrame:
    """Return evenly spaced ``(step, x, y)`` points on each :func:`fit_line` line, including both ends of x's range."""
    valid_fits = fits.filter(F.col("slope").isNotNull())
    steps = valid_fits.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    x = F.col("least_x") + (F.col("greatest_x") - F.col("least_x")) * F.col("step") / (
        num_points - 1
    )
    return steps.withColumns({"x": x, "y": F.col("intercept") + F.col("slope") * x})


def detrended_correlation(
    yearly: DataFrame, keys: Sequence[str], x: str, y: str, tolerance: float = 1e-6
) -> DataFrame:
    """Correlate two columns before (``raw_r``) and after (``detrended_r``) removing each one's linear time trend.

    ``detrended_r`` is null if either residual sum of squares is below ``tolerance``, as no variation is left.
    """
    residuals = yearly.withColumns(
        {"x_left": detrend(keys, x), "y_left": detrend(keys, y)}
    )

    def correlate(x_col: str, y_col: str) -> Column:
        denominator = F.sqrt(F.regr_sxx(y_col, x_col) * F.regr_syy(y_col, x_col))
        return clamp_correlation(F.try_divide(F.regr_sxy(y_col, x_col), denominator))

    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    both_residuals_vary = (
        F.least(F.sum(F.col("x_left") ** 2), F.sum(F.col("y_left") ** 2)) >= tolerance
    )
    return residuals.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.when(both_vary, correlate(x, y)).alias("raw_r"),
        F.when(both_residuals_vary, correlate("x_left", "y_left")).alias("detrended_r"),
    )
