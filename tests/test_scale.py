"""Check the physical plan properties that jobs need to scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from labourpanel.operators.outliers import flag_outliers
from labourpanel.plans import (
    charts,
    cleaning,
    dashboard,
    experiments,
    ingest,
    monthly,
    reports,
    trends,
)
from labourpanel.session import materialise, get_shared_dir
from tests.support import get_data_dir

# These settings make Spark plan megabyte-scale test tables as if they were terabyte-scale.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        reports.wage_index,
        reports.did_table,
        reports.industry_composition,
        charts.employment_view,
        charts.country_comparison,
        cleaning.harmonise_labels,
        cleaning.complete_employment,
        dashboard.key_metrics,
        experiments.event_study,
        experiments.industry_did,
        monthly.flag_outliers,
        trends.widening_forecast,
    ],
)
def test_no_forced_broadcast_cross_join_global_window_or_python_udf(
    spark, settings, written_plans, job
):
    settings(NO_BROADCAST_CONF)
    plan = get_executed_plan(job(spark, get_data_dir("sf0.001"))) + "".join(
        written_plans
    )
    assert not re.search("Broadcast|Cartesian|NestedLoop|Python", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(trends.wage_trend(spark, get_data_dir("sf0.001")))
    assert (
        "EqualTo(industry,Technology)" in plan
        and "GreaterThanOrEqual(year,2015)" in plan
    )
    assert "wage_local" not in plan and plan.count("Exchange") == 2


@pytest.fixture
def written_plans(monkeypatch, settings):
    """Capture the physical plan of every DataFrame written to Parquet."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize("job", [ingest.flatten_series, ingest.decode_jsonstat])
def test_response_bodies_are_parsed_once_and_never_shuffled(spark, written_plans, job):
    plans = get_executed_plan(job(spark, get_data_dir("sf0.001"))) + "".join(
        written_plans
    )
    assert plans.count("from_json") == 1 and "Exchange" not in plans


def test_build_panels_scans_cube_cells_three_times_and_series_points_once(
    spark, written_plans
):
    cleaning.build_panels(spark, get_data_dir("sf0.001"))
    plans = "".join(written_plans)
    assert (
        plans.count("cube_cells.parquet"),
        plans.count("series_points.parquet"),
    ) == (3, 1)


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    path, *_ = materialise(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
