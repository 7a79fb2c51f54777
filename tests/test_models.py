"""Validate estimates and models that have no SQL equivalent against NumPy references and documented error bounds."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from labourpanel.operators.bootstrap import bootstrap_means
from labourpanel.operators import synthetic
from labourpanel.operators.clustering import k_means
from labourpanel.plans import estimates, models
from labourpanel.sources.inputs import read_required
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_dataframe,
    create_job_inputs,
    run_in_duckdb,
    collect_tuples,
)

RATES_SQL = """
SELECT area, year, avg(unemployment_rate) AS rate FROM unemployment_panel
WHERE unemployment_rate BETWEEN 0 AND 100 GROUP BY ALL
"""
WAGES_SQL_TEMPLATE = """
SELECT area, industry, year, avg(wage_annual_usd_ppp) AS wage FROM wage_panel WHERE {} GROUP BY ALL ORDER BY ALL
"""


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_data_dir("sf0.01")


def select(query: str, data_dir: str) -> pd.DataFrame:
    return run_in_duckdb(query, data_dir).to_pandas()


def load_area_rates(data_dir: str) -> pd.DataFrame:
    """Return areas indexed by ID, with a ``treated`` flag and one unemployment rate column per year."""
    rates_by_year = select(RATES_SQL, data_dir).pivot(
        index="area", columns="year", values="rate"
    )
    areas = select(
        "SELECT *, control_area_id IS NOT NULL AS treated FROM areas", data_dir
    )
    return areas.join(rates_by_year, on="area_name").set_index("area_id")


def test_wage_quantile_rank_error_is_within_one_percent(spark, folder):
    actual = (
        estimates.approx_wage_quantiles(spark, folder)
        .toPandas()
        .set_index(["industry", "year"])
    )
    wages = select(
        "SELECT industry, year, wage_annual_usd_ppp::DOUBLE AS wage FROM wage_panel",
        folder,
    ).dropna()
    groups = wages.groupby(["industry", "year"]).wage
    assert len(actual) == groups.ngroups
    for key, values in groups:
        sorted_values, n = sorted(values), len(values)
        assert actual.n[key] == n
        for name, q in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items():
            low = max(math.floor((q - 0.01) * n), 1)
            high = min(math.ceil((q + 0.01) * n), n)
            assert (
                sorted_values[low - 1] <= actual[name][key] <= sorted_values[high - 1]
            )


def test_feed_coverage_is_within_five_percent(spark, folder):
    exact_sql = """
        WITH days AS (SELECT *, fetched_at::DATE AS day, (series_id, year, period) AS observation FROM series_points)
        SELECT day, count(*), count(DISTINCT series_id), count(DISTINCT observation),
               (SELECT count(*) FROM (SELECT min(day) AS since FROM days GROUP BY observation) WHERE since <= d.day)
        FROM days d GROUP BY day ORDER BY day
    """
    actual = sorted(collect_tuples(estimates.approx_feed_coverage(spark, folder)))
    for estimate, expected in zip(
        actual, collect_tuples(run_in_duckdb(exact_sql, folder)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_growth_quartiles_are_consistent_with_exact_ranks(spark, folder):
    key_cols = ["area", "industry", "year"]
    wages = select(WAGES_SQL_TEMPLATE.format("industry <> 'Total'"), folder).dropna()
    year_pairs = wages.merge(
        wages.assign(year=wages.year + 1).query("wage != 0"), on=key_cols
    ).sort_values(key_cols)
    actual = (
        estimates.approx_growth_quartiles(spark, folder)
        .toPandas()
        .sort_values(key_cols)
    )
    assert actual[key_cols].values.tolist() == year_pairs[key_cols].values.tolist()
    np.testing.assert_allclose(
        actual.growth_pct, (year_pairs.wage_x / year_pairs.wage_y - 1) * 100, atol=1e-9
    )
    for _, group in actual.groupby("year"):
        count_below = group.growth_pct.rank(method="min") - 1
        count_at_or_below = group.growth_pct.rank(method="max")
        assert (count_at_or_below / len(group) >= (group.quartile - 1) / 4 - 0.01).all()
        assert (count_below / len(group) <= group.quartile / 4 + 0.01).all()
        assert group.sort_values("growth_pct").quartile.is_monotonic_increasing


def assert_valid_bootstrap(
    values: np.ndarray,
    n: int,
    mean: float,
    std_error: float,
    ci_low: float,
    ci_high: float,
) -> None:
    assert (n, mean) == (len(values), pytest.approx(values.mean()))
    assert std_error == pytest.approx(values.std() / math.sqrt(n), rel=0.15, abs=1e-9)
    means = np.random.default_rng(0).choice(values, (40_000, n)).mean(axis=1)
    bounds = np.quantile(means, [0.001, 0.05, 0.95, 0.999])
    assert (
        bounds[0] - 1e-9 <= ci_low <= bounds[1] + 1e-9
        and bounds[2] - 1e-9 <= ci_high <= bounds[3] + 1e-9
    )


def test_bootstrap_did_matches_reference_bootstrap(spark, folder):
    areas = load_area_rates(folder)
    rate_change = areas[[2020, 2021, 2022]].mean(axis=1) - areas[
        list(range(2015, 2020))
    ].mean(axis=1)
    effects = (
        (rate_change - areas.control_area_id.map(rate_change))
        .dropna()
        .groupby(areas.country)
    )
    actual = {
        country: stats
        for country, *stats in collect_tuples(models.bootstrap_did(spark, folder))
    }
    assert actual and set(actual) == {
        country for country, values in effects if len(values) >= 2
    }
    for country, stats in actual.items():
        assert_valid_bootstrap(effects.get_group(country).to_numpy(), *stats)


def test_bootstrap_across_many_blocks_is_valid_and_deterministic(spark):
    values = np.random.default_rng(1).exponential(size=40)
    df = create_dataframe(
        spark,
        "key string, id int, x double",
        [("all", n, x) for n, x in enumerate(values.tolist())],
    )
    actual = collect_tuples(
        bootstrap_means(df, "key", "id", "x", 1000, seed=7, block_rows=2)
    )
    assert_valid_bootstrap(values, *actual[0][1:])
    assert_rows_equal(
        bootstrap_means(
            df.repartition(3), "key", "id", "x", 1000, seed=7, block_rows=2
        ),
        actual,
    )


def test_matched_controls_are_approximate_nearest_neighbours(spark, folder):
    years = list(range(2015, 2020))
    areas = load_area_rates(folder).dropna(subset=years)
    treated = areas[areas.treated][years]
    untreated = areas[~areas.treated][years]
    actual = collect_tuples(models.match_controls(spark, folder))
    assert actual and sorted(area_id for area_id, _, _ in actual) == sorted(
        treated.index
    )
    for area_id, control_id, distance in actual:
        distances = np.sqrt(((untreated - treated.loc[area_id]) ** 2).sum(axis=1))
        assert distance == pytest.approx(distances[control_id])
        assert distance <= 1.05 * distances.min() + 0.005


def test_fixed_effects_match_least_squares_with_dummies(spark, folder):
    actual = (
        models.fixed_effects_did(spark, folder)
        .toPandas()
        .sort_values(["area_id", "year"])
    )
    panel_sql = f"""
        SELECT area_id, year, rate, control_area_id IS NOT NULL AND year >= 2020 AS exposed
        FROM ({RATES_SQL}) JOIN areas ON area = area_name WHERE year BETWEEN 2015 AND 2022 ORDER BY ALL
    """
    panel = select(panel_sql, folder)
    np.testing.assert_allclose(actual[panel.columns].astype(float), panel.astype(float))
    design = np.column_stack(
        [panel.exposed, pd.get_dummies(panel.area_id), pd.get_dummies(panel.year)]
    ).astype(float)
    coefficients = np.linalg.lstsq(design, panel.rate, rcond=None)[0]
    np.testing.assert_allclose(actual.fitted, design @ coefficients, atol=1e-8)
    np.testing.assert_allclose(actual.effect, coefficients[0], atol=1e-8)


def test_effect_is_null_when_all_areas_are_treated(spark):
    rates = [
        ("a", 2018, 1),
        ("a", 2019, 2),
        ("a", 2020, 6),
        ("b", 2019, 4),
        ("b", 2020, 8),
    ]
    areas = [(1, "a", "X", "X", "X", 2), (2, "b", "X", "X", "X", 1)]
    source = create_job_inputs(spark, unemployment_panel=rates, areas=areas)
    actual = models.fixed_effects_did(spark, source).select("fitted", "effect")
    assert_rows_equal(actual, [(float(rate), None) for _, _, rate in rates])


def compute_min_huber_loss(x: np.ndarray, y: np.ndarray, threshold: float) -> float:
    """Return the minimum Huber loss by nested bisection on the slope (outer) and intercept (inner) derivatives."""

    def find_root(derivative, step: float) -> float:
        root = 0.0
        for _ in range(42):
            step /= 2
            root += math.copysign(step, derivative(root))
        return root

    def compute_residuals(slope: float) -> np.ndarray:
        detrended = y - slope * x
        return detrended - find_root(
            lambda intercept: (detrended - intercept).clip(-threshold, threshold).sum(),
            np.abs(detrended).max(),
        )

    return huber_loss(
        compute_residuals(
            find_root(
                lambda s: compute_residuals(s).clip(-threshold, threshold) @ x,
                np.ptp(y) + 1,
            )
        ),
        threshold,
    )


def huber_loss(residuals: np.ndarray, threshold: float) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= threshold,
        abs_residuals**2 / 2,
        threshold * (abs_residuals - threshold / 2),
    ).sum()


def test_robust_trends_minimise_huber_loss(spark, folder):
    wages = (
        select(WAGES_SQL_TEMPLATE.format("true"), folder)
        .dropna()
        .groupby(["area", "industry"])
    )
    actual = (
        models.robust_wage_trend(spark, folder)
        .toPandas()
        .set_index(["area", "industry"])
    )
    assert set(actual.index) == {
        key for key, series in wages if len(series) >= 3 and series.wage.median() > 0
    }
    worst_fit_keys = set((actual.loss / actual.threshold**2).nlargest(40).index)
    for key, fit in actual.iterrows():
        x = wages.get_group(key).year.to_numpy() - 2017
        y = wages.get_group(key).wage.to_numpy()
        assert (fit.n, fit.threshold) == (len(y), pytest.approx(0.02 * np.median(y)))
        assert fit.loss == pytest.approx(
            huber_loss(y - fit.level_2017 - fit.slope * x, fit.threshold), abs=1e-4
        )
        if key in worst_fit_keys:
            assert (
                fit.loss <= compute_min_huber_loss(x, y, fit.threshold) * 1.0001 + 1e-4
            )


def solve_optimal_donor_weights(targets: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Return the optimal weights by solving the equality-constrained problem for every non-empty donor subset."""
    best_weights = np.zeros((len(targets), len(donors)))
    min_cost = np.full(len(targets), np.inf)
    for mask in itertools.islice(
        itertools.product([False, True], repeat=len(donors)), 1, None
    ):
        subset = donors[list(mask)]
        ones = np.ones((1, sum(mask)))
        kkt_matrix = np.block(
            [
                [subset @ subset.T + 0.1 * np.eye(len(subset)), ones.T],
                [ones, np.zeros((1, 1))],
            ]
        )
        weights = np.zeros_like(best_weights)
        weights[:, list(mask)] = np.linalg.solve(
            kkt_matrix, np.vstack([subset @ targets.T, np.ones(len(targets))])
        )[:-1].T
        cost = ((targets - weights @ donors) ** 2).sum(axis=1) + 0.1 * (
            weights**2
        ).sum(axis=1)
        improved = (weights.min(axis=1) >= 0) & (cost < min_cost)
        best_weights[improved], min_cost[improved] = weights[improved], cost[improved]
    return best_weights


def test_synthetic_control_uses_optimal_donor_weights(spark, folder):
    years = list(range(2015, 2023))
    areas = load_area_rates(folder).dropna(subset=years).sort_index()
    paths = areas[years].sub(areas[years[:5]].mean(axis=1), axis=0)
    donors = paths[~areas.treated].groupby(areas.country).mean().to_numpy()
    targets = paths[areas.treated]
    gaps = (
        targets.to_numpy()
        - solve_optimal_donor_weights(targets.to_numpy()[:, :5], donors[:, :5]) @ donors
    )
    actual = models.synthetic_control(spark, folder).toPandas().sort_values("area_id")
    assert len(actual) and actual.area_id.tolist() == targets.index.tolist()
    np.testing.assert_allclose(
        actual.pre_rmse, np.sqrt((gaps[:, :5] ** 2).mean(axis=1)), atol=1e-5
    )
    np.testing.assert_allclose(actual.effect, gaps[:, 5:].mean(axis=1), atol=1e-5)


def test_synthetic_control_supports_large_donor_pool(spark, monkeypatch):
    monkeypatch.setattr(synthetic, "BLOCK_PATHS", 1)
    # All donors have constant pre-shock rates, so they get equal weights. Their mean rate then rises by 5 points.
    areas = [
        (n, str(n), f"country {n}", "X", "X", 0 if n > 1000 else None)
        for n in range(1003)
    ]
    rates = [
        (str(n), year, 4 + (year >= 2020) * n % 11)
        for n in range(1003)
        for year in range(2015, 2023)
    ]
    actual = models.synthetic_control(
        spark, create_job_inputs(spark, areas=areas, unemployment_panel=rates)
    )
    assert_rows_equal(actual, [(1001, 0.0, -5.0), (1002, 0.0, -4.0)])


def test_learned_forecast_beats_baseline_on_held_out_years(spark, caplog):
    data_dir = get_data_dir("sf0.01")
    key_cols = ["area", "industry"]
    wages = select(
        WAGES_SQL_TEMPLATE.format(
            "wage_annual_usd_ppp > 0 AND area IN (SELECT area_name FROM areas)"
        ),
        data_dir,
    )
    training = wages[wages.year <= 2021].groupby(key_cols)
    growth_factor = (training.wage.pct_change() + 1)[training.year.diff() == 1].median()
    with caplog.at_level("INFO", "labourpanel"):
        forecast = models.learned_wage_forecast(spark, data_dir).toPandas()
    assert "error on held-out years" in caplog.text
    assert len(forecast) == 3 * training.ngroups

    forecast = forecast.merge(wages, "left", [*key_cols, "year"]).join(
        training.last(), on=key_cols, rsuffix="_last"
    )
    np.testing.assert_allclose(forecast.actual_wage, forecast.wage)
    baseline = forecast.wage_last * growth_factor ** (
        forecast.year - forecast.year_last
    )
    assert (forecast.predicted_wage / forecast.wage - 1).abs().median() < (
        baseline / forecast.wage - 1
    ).abs().median()


def test_held_out_wages_do_not_leak_into_forecast(spark, odd_folder):
    tables = read_required(spark, odd_folder, "wage_panel", "areas")
    predicted = collect_tuples(
        models.learned_wage_forecast(spark, tables).drop("actual_wage")
    )
    assert predicted and all(0 < row[-1] < math.inf for row in predicted)
    training_tables = tables | {
        "wage_panel": tables["wage_panel"].filter(F.col("year") <= 2021)
    }
    assert_rows_equal(
        models.learned_wage_forecast(spark, training_tables).drop("actual_wage"),
        predicted,
    )


def compute_best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(5), []
    for _ in range(10):
        centroids = [rng.choice(points)]
        for _ in range(300):
            squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(
                axis=2
            )
            assignments, cost = squared_distances.argmin(axis=1), squared_distances.min(
                axis=1
            )
            if len(centroids) < 4 and cost.any():
                centroids.append(rng.choice(points, p=cost / cost.sum()))
            else:
                centroids = [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
        costs.append(cost.sum())
    return min(costs)


def assert_valid_clusters(points: np.ndarray, actual: pd.DataFrame) -> None:
    centroids = (
        pd.DataFrame(points).groupby(actual.cluster.to_numpy()).transform("mean")
    )
    assert set(actual.cluster) <= {0, 1, 2, 3}
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(points - centroids, axis=1), atol=1e-9
    )
    assert (actual.distance**2).sum() <= 1.05 * compute_best_kmeans_cost(points) + 1e-9


def test_shock_path_clustering_cost_is_close_to_k_means_with_restarts(spark, folder):
    rates = (
        select(RATES_SQL, folder)
        .pivot(index="area", columns="year", values="rate")[list(range(2019, 2024))]
        .dropna()
    )
    actual = (
        models.cluster_shock_paths(spark, folder)
        .toPandas()
        .set_index("area")
        .sort_index()
    )
    points = rates.iloc[:, 1:].sub(rates[2019], axis=0).to_numpy()
    assert actual.index.tolist() == rates.index.tolist()
    np.testing.assert_allclose(actual.iloc[:, :4], points, atol=1e-9)
    assert_valid_clusters(points, actual)


def test_k_means_finds_outlier_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(6)
    points = np.vstack(
        [rng.normal(0, 1, (3000, 2)), np.zeros((1500, 2)), [[90, 0], [0, -95]]]
    )
    df = create_dataframe(
        spark, "id int, path array<double>", list(enumerate(points.tolist()))
    )
    actual = k_means(df, "id", 2, 4, seed=1)[0].drop("path")
    assert_valid_clusters(points, actual.toPandas().sort_values("id"))
    assert_rows_equal(
        k_means(df.repartition(7), "id", 2, 4, seed=1)[0].drop("path"), actual
    )


def test_identical_treated_areas_form_one_cluster_and_have_no_controls(spark):
    rates = [
        (area, year, year % 7 + 0.1) for area in "abc" for year in range(2015, 2024)
    ]
    areas = [(n, area, "X", "X", "X", 1) for n, area in enumerate("abc")]
    source = create_job_inputs(spark, unemployment_panel=rates, areas=areas)
    assert_rows_equal(
        models.cluster_shock_paths(spark, source).select("cluster", "distance"),
        [(0, 0.0)] * 3,
    )
    assert not collect_tuples(models.match_controls(spark, source))
    assert not collect_tuples(models.synthetic_control(spark, source))


@pytest.mark.parametrize(
    "job",
    [
        models.bootstrap_did,
        models.fixed_effects_did,
        models.robust_wage_trend,
        models.learned_wage_forecast,
        models.cluster_shock_paths,
        estimates.approx_feed_coverage,
    ],
)
def test_empty_inputs_produce_no_rows(spark, empty_folder, job):
    assert not collect_tuples(job(spark, empty_folder))
