"""Single-pass approximations using mergeable sketches, for when exact aggregation is too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labourpanel.functions.parsing import utc_date
from labourpanel.functions.units import percent_change
from labourpanel.operators.joins import join_summary
from labourpanel.operators.profiling import QUARTILES
from labourpanel.operators.revisions import OBSERVATION_KEY
from labourpanel.operators.windows import year_window
from labourpanel.plans import figures
from labourpanel.plans.figures import SERIES_KEY
from labourpanel.sources.inputs import Source, read_input
from labourpanel.study import TOTAL, WAGE

# The relative rank error of percentile_approx is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

# Distinct counts use 2^14 HyperLogLog registers, for a standard error of 0.8%.
REGISTER_BITS = 14


def _approx_quartiles(value: Column) -> Column:
    return F.percentile_approx(value, list(QUARTILES.values()), RANK_ACCURACY).alias(
        "quartiles"
    )


def approx_wage_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles of wages across areas, for each industry and year."""
    wages = read_input(spark, source, "wage_panel").filter(F.col(WAGE).isNotNull())
    wage_stats = wages.groupBy("industry", "year").agg(
        F.count("*").alias("n"), _approx_quartiles(F.col(WAGE).cast("double"))
    )
    quartiles = (F.col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES))
    return wage_stats.select("industry", "year", "n", *quartiles)


def approx_feed_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct series and observation counts per fetch date, plus cumulative distinct observations."""
    daily_sketches = (
        read_input(spark, source, "series_points")
        .groupBy(utc_date(F.col("fetched_at")).alias("fetch_date"))
        .agg(
            F.count("*").alias("points"),
            F.hll_sketch_agg(F.xxhash64("series_id"), REGISTER_BITS).alias("series"),
            F.hll_sketch_agg(F.xxhash64(*OBSERVATION_KEY), REGISTER_BITS).alias(
                "observations"
            ),
        )
    )
    # An unpartitioned window is safe: its input is one sketch of a few kilobytes per day, regardless of data volume.
    cumulative_window = Window.orderBy("fetch_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "fetch_date",
        "points",
        F.hll_sketch_estimate("series").alias("series"),
        F.hll_sketch_estimate("observations").alias("observations"),
        F.hll_sketch_estimate(
            F.hll_union_agg("observations").over(cumulative_window)
        ).alias("observations_to_date"),
    )


def approx_growth_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each series' year-over-year wage growth an approximate quartile across all areas and industries that year."""
    wages = figures.wages(spark, source).filter(F.col("industry") != TOTAL)
    is_consecutive = F.lag("year").over(year_window(SERIES_KEY)) == F.col("year") - 1
    yoy_change = F.when(
        is_consecutive,
        percent_change(F.col("wage"), F.lag("wage").over(year_window(SERIES_KEY))),
    )
    growth = wages.select(*SERIES_KEY, "year", yoy_change.alias("growth_pct")).filter(
        F.col("growth_pct").isNotNull()
    )
    thresholds = growth.groupBy("year").agg(_approx_quartiles(F.col("growth_pct")))
    thresholds_exceeded = sum(
        (F.col("growth_pct") > F.col("quartiles")[i]).cast("int")
        for i in range(len(QUARTILES))
    )
    return join_summary(growth, thresholds, ["year"]).select(
        *growth.columns, (thresholds_exceeded + 1).alias("quartile")
    )
