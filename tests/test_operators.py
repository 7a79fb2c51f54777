"""Validate custom distributed operators against single-machine reference implementations."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from labourpanel.operators.aggregates import group_moments
from labourpanel.operators.harmonise import suggest_labels
from labourpanel.operators.joins import prefilter_by_keys
from labourpanel.operators.nearest import find_approximate_neighbours
from labourpanel.operators.quantiles import with_quantiles
from labourpanel.operators.windows import adjacent_difference
from tests.support import assert_rows_equal, create_dataframe, collect_tuples


@pytest.mark.parametrize("ranges", [1, 5, 200])
def test_adjacent_difference_matches_global_lag(spark, settings, ranges):
    settings({"spark.sql.shuffle.partitions": str(ranges)})
    rng = random.Random(ranges)
    names = sorted(
        {
            "".join(rng.choices("aZéＡ\U0001d400", k=rng.randint(0, 3)))
            for _ in range(150)
        }
    )
    values = [rng.choice([None, *range(9)]) for _ in names]
    differences = [
        None if None in pair else pair[1] - pair[0]
        for pair in zip([None, *values], values)
    ]
    df = create_dataframe(
        spark,
        "name string, value int",
        rng.sample(list(zip(names, values)), len(names)),
    )
    assert_rows_equal(
        adjacent_difference(df, "name", "value"), list(zip(names, values, differences))
    )


def test_quantiles_are_exact_after_multiple_refinement_passes(spark):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.lognormal(0, 8, 1500) * rng.choice([-1, 1], 1500),
        "narrow": np.append(1e9 + rng.random(700) * 1e-3, [0, 1e12]),
        "copies": np.append(np.full(900, 7.0), rng.normal(7, 1, 301)),
        "pair": np.array([1.0, 2.0]),
        "one": np.array([5.0]),
    }
    quantiles = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}
    records = [
        (name, float(value)) for name, values in groups.items() for value in values
    ]
    df = create_dataframe(
        spark, "name string, x double", [*records, ("pair", None), ("none", None)]
    )
    actual = with_quantiles(
        group_moments(df, ["name"], "x"),
        df,
        ["name"],
        "x",
        quantiles,
        sortable_rows=10,
        bins=16,
    )
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_rows_equal(
        actual.select("name", *quantiles), [*expected, ("none", *[None] * 5)]
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def test_label_suggestions_match_brute_force_search(spark):
    rng = random.Random(2)

    def generate_labels(count: int) -> set[str]:
        return {
            "".join(rng.choices("abCø \U0001d400", k=rng.randint(0, 11)))
            for _ in range(count)
        }

    known_labels = generate_labels(60)
    unknown_labels = generate_labels(400)
    nearest = {
        label: min(
            (edit_distance(label.lower(), known.lower()), known)
            for known in known_labels
        )
        for label in unknown_labels
    }
    expected = [
        (label, f"of {known}", distance)
        for label, (distance, known) in nearest.items()
        if distance <= 3
    ]
    assert 0 < len(expected) < len(unknown_labels)
    crosswalk = create_dataframe(
        spark,
        "label string, industry string",
        [(known, f"of {known}") for known in known_labels],
    )
    assert_rows_equal(
        suggest_labels(
            create_dataframe(
                spark, "label string", [(label,) for label in unknown_labels]
            ),
            crosswalk,
        ),
        expected,
    )


@pytest.mark.parametrize(("factor", "fan_out"), [(1.0, 8), (1.1, 128)])
def test_approximate_neighbours_are_within_error_bound(spark, factor, fan_out):
    rng = np.random.default_rng(3)

    def generate_points(count: int) -> np.ndarray:
        clusters = [
            rng.normal(5, 1, (count, 3)),
            rng.normal(50, 0.01, (count, 3)),
            np.full((count, 3), 8.0),
        ]
        return np.clip(
            np.vstack([*clusters, rng.uniform(0, 100, (20, 3)), [[0, 100, 0]]]), 0, 100
        )

    queries = generate_points(60)
    candidates = generate_points(200)
    dfs = (
        create_dataframe(
            spark, "id bigint, path array<double>", list(enumerate(p.tolist()))
        )
        for p in (queries, candidates)
    )
    matches = sorted(
        collect_tuples(
            find_approximate_neighbours(
                *dfs, 3, 100, factor=factor, margin=0.005, fan_out=fan_out
            )
        )
    )
    distances = np.linalg.norm(queries[:, None] - candidates, axis=2)
    assert [query for query, _, _ in matches] == list(range(len(queries)))
    for query, neighbour, distance in matches:
        assert distance == pytest.approx(distances[query, neighbour])
        assert distance <= factor * distances[query].min() + 0.005


def test_neighbour_search_bounds_partition_size_for_many_queries(spark):
    queries = spark.range(30_000).withColumn("path", F.array(F.col("id") % 100 + 0.25))
    candidates = spark.range(10).withColumn("path", F.array(F.col("id") * 10.0 + 5))
    matches = (
        find_approximate_neighbours(queries, candidates, 1, 100)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert np.bincount(matches["task"]).max() < 2500
    assert_rows_equal(
        matches.select(["id", "neighbour"]),
        [(query, query % 100 // 10) for query in range(30_000)],
    )


def test_prefilter_applies_only_within_broadcast_limit(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert prefilter_by_keys(df, keys_df, "id", limit=3).count() == 3
    assert prefilter_by_keys(df, keys_df, "id", limit=2) is df
