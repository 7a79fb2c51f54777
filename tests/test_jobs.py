"""Tests for the operational behaviour of jobs: reruns, failure recovery, strict modes, quarantines and missing inputs.

All responses and cells are synthetic, including the malformed ones.
"""

import logging
import re

import pytest
from pyspark.sql import functions as F

from labourpanel import cli
from labourpanel.plans import (
    charts,
    cleaning,
    dashboard,
    ingest,
    merges,
    refresh,
    reports,
    sharing,
)
from labourpanel.sources.inputs import MissingInput, read_required
from labourpanel.sources.store import StagedWrite, Store
from labourpanel.study import PANELS
from tests.odd_tables import timestamp_at, build_series_body, cube
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_job_inputs,
    collect_tuples,
)

AREAS = [
    (1, "North", "Norland", "NLK", "NORSTAT", 2),
    (2, "South", "Sudria", "USD", "SUDBUR", None),
]
CATALOG = [
    ("U", 2, "unemployment", "00", "Total", "percent"),
    ("W", 2, "wages", "51", "Technology", "USD_hourly"),
]


def build_rate_cube(rate: float) -> str:
    dimensions = {
        "Sex": {"0": "All persons"},
        "Age": {"15-74": "15 to 74"},
        "Contents": {"Rate": "Jobless rate"},
    }
    return cube(dimensions | {"Tid": {"2020": "2020"}}, [rate])


def build_rate_cell(year: str, value: str, hour: int = 0) -> tuple:
    return (
        1,
        "unemployment",
        "All persons",
        "15 to 74",
        None,
        "Jobless rate",
        year,
        value,
        timestamp_at(hour),
    )


def responses(
    rate: float = 4.125, hourly: str = "30.56", cube_status: int = 200
) -> list[tuple]:
    series = {
        "U": [("2020", "M01", "8.13"), ("2020", "M02", "8.14"), ("2020", "M03", "?")],
        "none": [],
    }
    return [
        (
            1,
            "cube",
            1,
            "unemployment",
            timestamp_at(5),
            cube_status,
            build_rate_cube(rate),
        ),
        (
            2,
            "series",
            2,
            None,
            timestamp_at(5),
            200,
            build_series_body(series | {"W": [("2020", "M01", hourly)]}, "REQUEST_CUT"),
        ),
        (3, "series", 2, None, timestamp_at(5), 200, "{"),
        (
            4,
            "cube",
            1,
            "wages",
            timestamp_at(5),
            200,
            cube({"Contents": {"Bill": "Wages"}}, [1]),
        ),
    ]


def stop(*_arguments, **_options):
    raise RuntimeError("stopped")


def stored(spark, out_dir, table_name: str, *columns: str):
    return Store(spark, out_dir).read(table_name).select(*columns)


@pytest.fixture(autouse=True)
def reports_are_logged(caplog):
    caplog.set_level(logging.INFO, "labourpanel")


@pytest.fixture(scope="module")
def lookups(spark):
    return create_job_inputs(
        spark,
        areas=AREAS,
        series_catalog=CATALOG,
        industries=[(1, "Technology", "J", "51", None)],
        industry_labels=[],
        ppp_factors=[],
        workforce_totals=[],
    )


class TestFullRefresh:
    LOADED = [
        ("unemployment", 1, 4.13),
        ("unemployment", 2, 8.14),
        ("wages", 2, 63565.0),
    ]

    @staticmethod
    def run(spark, source, out_dir, **options):
        return refresh.full_refresh(spark, source, out_dir, **options).select(
            "fact", "area_id", F.col("value") * 1.0
        )

    def test_resumes_after_failure_at_each_stage(
        self, spark, lookups, tmp_path, monkeypatch, caplog
    ):
        source = lookups | create_job_inputs(spark, responses=responses())
        for stage in ("archive_responses", "write_panels", "reload_star_schema"):
            with monkeypatch.context() as patch, pytest.raises(
                RuntimeError, match="stopped"
            ):
                patch.setattr(refresh, stage, stop)
                self.run(spark, source, tmp_path, run_id="june")
        for completed_stage in (
            "archive_responses",
            "load_cube_feed",
            "load_series_feed",
            "write_panels",
        ):
            monkeypatch.setattr(refresh, completed_stage, stop)
        assert_rows_equal(self.run(spark, source, tmp_path, run_id="june"), self.LOADED)

        assert stored(spark, tmp_path, "archive/payloads", "body").count() == 4
        assert_rows_equal(
            stored(spark, tmp_path, "quarantine/cubes", "response_id", "reason"),
            [(4, "no_time_dimension")],
        )
        quarantined_df = stored(
            spark,
            tmp_path,
            "quarantine/series",
            "response_id",
            "observation.value",
            "reason",
        )
        assert_rows_equal(
            quarantined_df, [(2, "?", "malformed_observation"), (3, None, "unreadable")]
        )
        for message in (
            "1 responses have a status",
            "1 series came back empty",
            "2 raw rows for measure unemployment",
        ):
            assert message in caplog.text
        assert "Table unemployment holds 2 of 2 rows" in caplog.text

    def test_failed_feed_preserves_existing_raw_tables(
        self, spark, lookups, tmp_path, caplog
    ):
        first_source = lookups | create_job_inputs(
            spark, responses=responses(hourly="1")
        )
        assert self.run(spark, first_source, tmp_path, load_warehouse=False).isEmpty()
        assert not (tmp_path / "warehouse").exists()
        second_source = lookups | create_job_inputs(
            spark, responses=responses(rate=9, cube_status=503)
        )
        assert_rows_equal(self.run(spark, second_source, tmp_path), self.LOADED)
        assert "The cube feed failed" in caplog.text
        feed_status_df = stored(spark, tmp_path, "feed_status", "feed", "status")
        assert_rows_equal(feed_status_df, [("cube", "failed"), ("series", "loaded")])
        csv_df = spark.read.csv(f"{tmp_path}/panels/wage_panel", header=True)
        assert_rows_equal(csv_df.select("wage_local"), [("30.56",)])


def test_batch_without_valid_responses_returns_empty_and_preserves_existing_rows(
    spark, tmp_path
):
    failed_source = create_job_inputs(spark, responses=responses(cube_status=503))
    assert ingest.ingest_cube_feed(spark, failed_source, tmp_path).isEmpty()
    ingest.ingest_cube_feed(
        spark, create_job_inputs(spark, responses=responses()), tmp_path
    )
    assert ingest.ingest_cube_feed(spark, failed_source, tmp_path).isEmpty()
    assert_rows_equal(stored(spark, tmp_path, "raw/annual", "value"), [("4.125",)])


def test_cube_ingest_accepts_dimension_filters_and_overwrites_raw_tables(
    spark, tmp_path
):
    source = create_job_inputs(spark, responses=responses())
    assert ingest.ingest_cube_feed(spark, source, tmp_path).count() == 1
    (csv_path,) = tmp_path.glob("raw/annual/dataset=unemployment/*.csv")
    assert collect_tuples(
        stored(spark, tmp_path, "raw/annual", "dataset", "value")
    ) == [("unemployment", "4.125")]
    assert (
        csv_path.read_text().splitlines()[0]
        == "response_id,area_id,sex,age,industry,contents,year,value"
    )
    assert ingest.ingest_cube_feed(
        spark, source, tmp_path, {"unemployment": {"Sex": ["1"]}}
    ).isEmpty()


class TestCleaning:
    def test_unparseable_years_are_quarantined_or_raise_in_strict_mode(
        self, spark, lookups, tmp_path, caplog
    ):
        source = lookups | create_job_inputs(
            spark,
            cube_cells=[build_rate_cell("2019*", "1"), build_rate_cell("2020.0", "..")],
        )
        assert_rows_equal(
            cleaning.clean_annual_rate(spark, source, tmp_path), [("North", 2020, None)]
        )
        assert_rows_equal(
            stored(spark, tmp_path, "quarantine/unreadable_years", "year"), [("2019*",)]
        )
        assert "1 annual unemployment rates are missing" in caplog.text
        with pytest.raises(cleaning.UnreadableYears):
            cleaning.clean_annual_rate(spark, source, tmp_path, strict=True)

    def test_missing_series_points_skips_only_unemployment_panel(
        self, spark, lookups, tmp_path, caplog
    ):
        wage_cells = [
            (1, "wages", None, None, "Mining", contents, "2010", value, timestamp_at(0))
            for contents, value in {
                "Wages": "44566",
                "Employed": "85.8",
                "Wages per employed": "1",
            }.items()
        ]
        cells = [build_rate_cell("2020", "4"), *wage_cells]
        source = lookups | create_job_inputs(
            spark, cube_cells=cells, ppp_factors=[("Norland", 2010, 9.73)]
        )
        panels_df = cleaning.build_panels(spark, source, tmp_path)
        assert_rows_equal(
            panels_df.select("panel", "wage_local", "wage_annual_usd_ppp"),
            [("wages", 519417.0, 53383.0)],
        )
        assert_rows_equal(
            stored(spark, tmp_path, "quarantine/ambiguous_measures", "*"),
            [("Wages per employed", 1)],
        )
        assert (
            "series_points is unavailable" in caplog.text
            and "unemployment_panel was not written" in caplog.text
        )
        assert cleaning.build_panels(spark, lookups).isEmpty()


class TestMerges:
    @pytest.mark.parametrize(
        ("job", "figures"),
        [
            (
                merges.merge_series_revisions,
                ["series_id", "year", "period", "value", "fetched_at"],
            ),
            (merges.upsert_unemployment_panel, ["area", "year", "unemployment_rate"]),
        ],
    )
    def test_merges_are_idempotent_after_interruption(
        self, spark, odd_folder, tmp_path, monkeypatch, job, figures
    ):
        expected = collect_tuples(job(spark, odd_folder, tmp_path).select(figures))
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            original_publish = StagedWrite.publish
            patch.setattr(
                StagedWrite,
                "publish",
                lambda staged, *args: stop() if args else original_publish(staged),
            )
            job(spark, odd_folder, tmp_path)
        assert_rows_equal(job(spark, odd_folder, tmp_path).select(figures), expected)

    def test_only_newer_valid_cube_replaces_stored_cells(self, spark, tmp_path):
        def merge_snapshot(hour: int, body: str) -> tuple:
            response_rows = [
                (hour, "cube", 1, "unemployment", timestamp_at(hour), 200, body)
            ]
            cells = [build_rate_cell("2018", "1"), build_rate_cell("2019", "2", hour=2)]
            source = create_job_inputs(spark, responses=response_rows, cube_cells=cells)
            (merge_result,) = collect_tuples(
                merges.replace_cube_snapshots(spark, source, tmp_path).select(
                    "action", "cells"
                )
            )
            return *merge_result, sorted(
                row.value
                for row in merges.current_cube_cells(spark, tmp_path).collect()
            )

        assert merge_snapshot(2, build_rate_cube(7)) == ("kept", 2, ["1", "2"])
        assert merge_snapshot(3, build_rate_cube(7)) == ("replaced", 1, ["7"])
        assert merge_snapshot(9, build_rate_cube(8)[:-1]) == ("kept", 1, ["7"])
        assert merge_snapshot(5, cube({"Tid": {}}, [])) == ("replaced", 0, [])
        assert merge_snapshot(3, build_rate_cube(7)) == ("kept", 0, [])


class TestSharing:
    def test_publish_overwrites_only_tables_for_supplied_panels(
        self, spark, odd_folder, tmp_path
    ):
        sharing.publish_panels(spark, odd_folder, tmp_path)
        wage_row_count = spark.table("wage_panel").count()
        sharing.publish_panels(
            spark,
            create_job_inputs(spark, unemployment_panel=[("North", 2020, 4)]),
            tmp_path,
        )
        assert collect_tuples(spark.sql("SELECT area FROM unemployment_panel")) == [
            ("North",)
        ]
        assert spark.table("wage_panel").count() == wage_row_count > 0

    def test_export_overwrites_previous_export(self, spark, odd_folder, tmp_path):
        sharing.export_range(spark, odd_folder, tmp_path)
        exported_df = sharing.export_range(spark, odd_folder, tmp_path, (2013, 2014))
        assert_rows_equal(exported_df.select("year").distinct(), [(2013,), (2014,)])
        csv_df = spark.read.csv(
            f"{tmp_path}/exports/unemployment_panel",
            header=True,
            multiLine=True,
            escape='"',
        )
        assert csv_df.columns == ["area", "year", "unemployment_rate"]
        assert_rows_equal(csv_df.select("year").distinct(), [("2013",), ("2014",)])

    def test_csv_panels_can_be_used_as_report_inputs(self, spark, tmp_path):
        (tmp_path / "rates.csv").write_text(
            "year,country,unemployment_rate\n2015,North,4.1\n2016,North,4.135\n"
        )
        rates_df = sharing.read_panel_deliveries(
            spark, "unemployment_panel", [str(tmp_path)], area_column="country"
        )
        changes_df = charts.baseline_change(spark, {"unemployment_panel": rates_df})
        assert_rows_equal(
            changes_df, [("North", 2015, 4.1, 0.0), ("North", 2016, 4.135, 0.04)]
        )


class TestReportJobs:
    @pytest.mark.parametrize(
        "job", [reports.report_suite, dashboard.dashboard_extracts]
    )
    def test_missing_panel_raises_without_writing_output(
        self, spark, odd_folder, tmp_path, job
    ):
        source = read_required(spark, odd_folder, *PANELS[:2], "areas", "industries")
        with pytest.raises(MissingInput, match="employment_panel"):
            job(spark, source, tmp_path)
        assert not list(tmp_path.iterdir())

    def test_year_range_filters_only_chart_extracts(self, spark, odd_folder, tmp_path):
        full_counts = dict(
            collect_tuples(
                dashboard.dashboard_extracts(
                    spark, odd_folder, tmp_path, focus="Freight"
                )
            )
        )
        filtered_counts = dict(
            collect_tuples(
                dashboard.dashboard_extracts(
                    spark, odd_folder, tmp_path, (1990, 1991), "Freight"
                )
            )
        )
        assert all(full_counts.values())
        # In the employment view, the rows for the focus industry's latest year do not depend on the year range.
        assert (
            0 < filtered_counts.pop("employment_view") < full_counts["employment_view"]
        )
        assert all(
            row_count in (0, full_counts[name])
            for name, row_count in filtered_counts.items()
        )
        assert {name for name, row_count in filtered_counts.items() if row_count} == {
            "key_metrics",
            "two_sample_ttest",
            "diff_in_diff",
            "parallel_trends",
            "period_means",
            "wage_outlook",
            "projected_gap",
        }

    def test_industry_composition_uses_requested_year(self, spark, lookups):
        shares = [
            ("North", year, "51", "Technology", None, year - 2000)
            for year in (2019, 2020)
        ]
        result_df = reports.industry_composition(
            spark,
            lookups | create_job_inputs(spark, employment_panel=shares),
            year=2019,
        )
        assert collect_tuples(result_df) == [("North", "Technology", 19)]


class TestCommandLine:
    @pytest.fixture(autouse=True)
    def shared_session(self, spark, monkeypatch):
        monkeypatch.setattr(cli, "build_session", lambda: spark)

    def test_options_are_passed_to_job(self, spark, tmp_path):
        options = ["--years", "2019", "2020", "--save", f"{tmp_path}/out"]
        cli.main(["unemployment_series", get_data_dir("sf0.001"), *options])
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/out").select("year").distinct(),
            [(2019,), (2020,)],
        )

    def test_missing_table_exits_with_error_message(self, tmp_path):
        with pytest.raises(
            SystemExit, match="unemployment_panel.parquet is unavailable"
        ):
            cli.main(["preview", str(tmp_path)])
