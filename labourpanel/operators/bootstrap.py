"""Distributed nonparametric bootstrap of the mean, for groups too large for one task.

Each group is split into blocks. Sampling n values with replacement is equivalent to drawing per-block sample counts
from a multinomial, then sampling that many values within each block. All blocks in a group use the same seed for
the multinomial draw, so they get the same counts without coordination. Each block returns one sum per resample.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourpanel.operators.joins import join_summary

BLOCK_ROWS = 20_000


def bootstrap_means(
    df: DataFrame,
    key_col: str,
    row_id_col: str,
    value_col: str,
    num_resamples: int,
    seed: int,
    confidence_level: float = 0.95,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``n``, the ``mean`` of ``value_col``, its ``std_error`` and a percentile confidence interval per key.

    The result depends on the seed, but not on the order or partitioning of the rows.
    """

    @F.pandas_udf("array<double>")
    def resampled_sums_udf(
        seeds: pd.Series, positions: pd.Series, layouts: pd.Series, blocks: pd.Series
    ) -> pd.Series:
        def resample_block(
            group_seed: int, position: int, sizes: np.ndarray, values: np.ndarray
        ) -> list[float]:
            sample_counts = np.random.default_rng([group_seed, 0]).multinomial(
                sizes.sum(), sizes / sizes.sum(), num_resamples
            )
            block_rng = np.random.default_rng([group_seed, position])
            return [
                values[block_rng.integers(len(values), size=count)].sum()
                for count in sample_counts[:, position - 1]
            ]

        return pd.Series(map(resample_block, seeds, positions, layouts, blocks))

    group_stats = df.groupBy(key_col).agg(
        F.count("*").alias("n"), F.avg(value_col).alias("mean")
    )
    block_id = F.pmod(F.xxhash64(row_id_col), F.ceil(F.col("n") / block_rows))
    by_block = join_summary(df, group_stats, [key_col]).groupBy(
        key_col, "n", "mean", block_id.alias("block")
    )
    blocks = by_block.agg(F.sort_array(F.collect_list(value_col)).alias("values"))
    layout = F.sort_array(
        F.collect_list(
            F.struct("block", F.array_size("values").cast("bigint").alias("size"))
        )
    )

    block_sums = resampled_sums_udf(
        F.shiftrightunsigned(F.xxhash64(key_col, F.lit(seed)), 1),
        F.array_position("layout.block", F.col("block")),
        "layout.size",
        "values",
    )
    resampled_means = (
        join_summary(
            blocks, blocks.groupBy(key_col).agg(layout.alias("layout")), [key_col]
        )
        .select(
            key_col,
            "n",
            "mean",
            F.posexplode_outer(block_sums).alias("resample", "total"),
        )
        .groupBy(key_col, "n", "mean", "resample")
        .agg((F.sum("total") / F.col("n")).alias("resampled"))
    )
    return resampled_means.groupBy(key_col, "n", "mean").agg(
        F.stddev_samp("resampled").alias("std_error"),
        F.percentile("resampled", (1 - confidence_level) / 2).alias("ci_low"),
        F.percentile("resampled", (1 + confidence_level) / 2).alias("ci_high"),
    )
