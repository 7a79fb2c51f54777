"""Tests for packed storage of current values and upsert shuffle behaviour. All test data is synthetic."""

from pyspark.sql import functions as F

from labourpanel.functions.parsing import MONTHS
from labourpanel.operators.revisions import pack_latest_values
from labourpanel.plans import merges
from labourpanel.sources import store
from labourpanel.sources.store import Store
from tests.odd_tables import timestamp_at, build_series_body
from tests.support import assert_rows_equal, create_job_inputs
from tests.test_scale import get_executed_plan


def run_merge(spark, output_dir, points, hour, observations):
    responses = [
        (
            hour,
            "series",
            1,
            None,
            timestamp_at(hour),
            200,
            build_series_body({"U": [("2020", *row) for row in observations]}),
        )
    ]
    merged_df = merges.merge_series_revisions(
        spark,
        create_job_inputs(spark, series_points=points, responses=responses),
        output_dir,
    )
    return merged_df.select("period", "value", "action")


def test_packs_series_year_into_one_row_without_sorting(spark):
    points = [
        ("U", 2020, period, None, hour, timestamp_at(hour))
        for period in MONTHS
        for hour in (1, 2)
    ]
    packed_df = pack_latest_values(
        create_job_inputs(spark, series_points=points)["series_points"]
    )
    assert packed_df.count() == 1 and "Sort" not in get_executed_plan(packed_df)


def test_periods_in_same_year_are_merged_independently(spark, tmp_path):
    existing = [
        ("M01", 9, 1),
        ("M01", None, 2),
        ("M02", 1, 2),
        ("M02", 2, 2),
        ("M02", None, 2),
        ("M03", 3, 9),
    ]
    existing += [("M13", 4, 2), ("Q01", 5, 2), ("", 6, 2)]
    points = [
        ("U", 2020, period, None, value, timestamp_at(hour))
        for period, value, hour in existing
    ]
    run_merge(
        spark,
        tmp_path,
        points,
        3,
        [("M01", "-"), ("M03", "8"), ("M04", "0.000001"), ("Q01", "7")],
    )
    merged_df = run_merge(spark, tmp_path, points, 4, [("M13", "-"), ("m01", "1")])
    expected = [
        ("M01", None, "confirmed"),
        ("M02", 2.0, "kept"),
        ("M03", 3.0, "kept"),
        ("M04", 1e-6, "inserted"),
    ]
    expected += [
        ("M13", None, "revised"),
        ("Q01", 7.0, "revised"),
        ("", 6.0, "kept"),
        ("m01", 1.0, "inserted"),
    ]
    assert_rows_equal(merged_df, expected)


def test_merge_preserves_values_stored_in_unpacked_format(spark, tmp_path):
    unpacked_df = create_job_inputs(
        spark, series_points=[("U", 2020, "M01", None, 5, timestamp_at(6))]
    )["series_points"]
    Store(spark, tmp_path).replace("current/series_points", unpacked_df)
    merged_df = run_merge(
        spark,
        tmp_path,
        [("U", 2020, "M01", None, 1, timestamp_at(1))],
        3,
        [("M01", "3")],
    )
    assert_rows_equal(merged_df, [("M01", 5.0, "kept")])


def test_large_table_read_applies_upserts_and_preserves_unmatched_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "LARGE_TABLE_BYTES", 0)
    table = Store(spark, tmp_path).table("numbers", "id bigint, step int", key=["id"])
    table.replace(
        spark.range(6).select(
            F.nullif("id", F.lit(0)).alias("id"), F.lit(0).alias("step")
        )
    )
    for step, id_range in enumerate([(3, 7), (5, 8), (0, 0)], 1):
        table.upsert(spark.range(*id_range).withColumn("step", F.lit(step)))
    assert_rows_equal(
        table.read(),
        [(None, 0), (1, 0), (2, 0), (3, 1), (4, 1), (5, 2), (6, 2), (7, 2)],
    )
