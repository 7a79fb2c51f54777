"""Significance tests and treated-versus-control comparisons, built from mergeable aggregates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourpanel.functions.student import two_sided_p
from labourpanel.functions.units import percent_change
from labourpanel.functions.verdicts import ALPHA, direction, is_significant
from labourpanel.operators.joins import ARMS, pair_treated_with_control
from labourpanel.operators.regression import fit_line
from labourpanel.operators.shaping import in_years
from labourpanel.study import YearRange


def _with_p_value(tests: DataFrame, alpha: float) -> DataFrame:
    tests = tests.withColumn("p_value", two_sided_p(F.col("t_stat"), F.col("df")))
    return tests.withColumn("significant", is_significant(F.col("p_value"), alpha))


def pearson_test(
    df: DataFrame, keys: Sequence[str], x: str, y: str, alpha: float = ALPHA
) -> DataFrame:
    """Run ``regression.fit_line`` and add the two-sided ``p_value`` of ``r``. Requires at least three points."""
    r, dof = F.col("r"), F.col("n") - 2
    fits = fit_line(df, keys, x, y).withColumn("r", F.when(dof > 0, r))
    t_stat = F.when(F.abs(r) == 1, math.inf).otherwise(
        r * F.sqrt(F.try_divide(dof, (1 - r) * (1 + r)))
    )
    return _with_p_value(fits.withColumns({"t_stat": t_stat, "df": dof}), alpha)


def sample_summary(value: Column) -> list[Column]:
    """Return the aggregate expressions a t-test needs. ``squares`` is exactly zero for a constant sample."""
    n = F.count(value)
    sum_of_squares = F.when(
        F.min(value) < F.max(value), F.var_pop(value) * n
    ).otherwise(0.0)
    return [n.alias("n"), F.avg(value).alias("mean"), sum_of_squares.alias("squares")]


def two_sample_ttest(
    samples: DataFrame, alpha: float = ALPHA, least_variance: float = 0.0
) -> DataFrame:
    """Run Student's pooled-variance t-test on the :func:`sample_summary` structs ``treated`` and ``control``.

    Rows with fewer than two values in either sample are dropped. The test result is null if the pooled variance is
    zero or below ``least_variance``.
    """
    n_treated = F.col("treated.n")
    n_control = F.col("control.n")
    dof = n_treated + n_control - 2
    mean_diff = F.col("treated.mean") - F.col("control.mean")
    pooled_variance = F.try_divide(
        F.col("treated.squares") + F.col("control.squares"), dof
    )
    std_error = F.sqrt(
        F.try_divide(pooled_variance, n_treated)
        + F.try_divide(pooled_variance, n_control)
    )
    tests = samples.filter((n_treated >= 2) & (n_control >= 2)).withColumns(
        {
            "n_treated": n_treated,
            "n_control": n_control,
            "difference": mean_diff,
            "t_stat": F.when(
                pooled_variance >= least_variance, F.try_divide(mean_diff, std_error)
            ),
            "df": dof,
        }
    )
    return _with_p_value(tests, alpha).drop("treated", "control")


def compare_pre_post(
    yearly: DataFrame,
    keys: Sequence[str],
    value: Column,
    pre: YearRange,
    post: YearRange,
) -> DataFrame:
    """Return each series' unweighted mean in the ``pre`` and ``post`` years, and the ``change`` between them."""
    means = (
        yearly.filter(in_years(pre) | in_years(post))
        .groupBy(*keys)
        .agg(
            F.avg(F.when(in_years(pre), value)).alias("pre"),
            F.avg(F.when(in_years(post), value)).alias("post"),
        )
    )
    return means.withColumn("change", F.col("post") - F.col("pre"))


def diff_in_diff(
    yearly: DataFrame, areas: DataFrame, value_col: str, pre: YearRange, post: YearRange
) -> DataFrame:
    """Return each pair's four period means and ``did_estimate``, the treated change minus the control change."""
    changes = compare_pre_post(yearly, ["area"], F.col(value_col), pre, post)
    means = (
        F.col(f"{arm}.{period}").alias(f"{arm}_{period}")
        for arm in ARMS
        for period in ("pre", "post")
    )
    estimate = F.col("treated.change") - F.col("control.change")
    pairs = pair_treated_with_control(changes, areas, keep_empty=True)
    return pairs.select(
        "area_id", "control_area_id", *means, estimate.alias("did_estimate")
    )


def add_control_gap(
    metrics: DataFrame, areas: DataFrame, on: Sequence[str], value_col: str
) -> DataFrame:
    """Pair treated and control areas, adding ``gap`` (control minus treated), ``gap_pct`` and ``direction``."""
    treated = F.col(f"treated.{value_col}")
    control = F.col(f"control.{value_col}")
    gap = control - treated
    return pair_treated_with_control(metrics, areas, on).withColumns(
        {
            "gap": gap,
            "gap_pct": percent_change(control, treated),
            "direction": direction(gap),
        }
    )
