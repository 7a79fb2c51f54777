"""Tests for deriving wages from wage bill and headcount cube cells. All rows are synthetic."""

from labourpanel.operators import cleaners
from tests.odd_tables import timestamp_at
from tests.support import assert_rows_equal, create_job_inputs


def test_aggregates_wage_bill_with_headcount_and_merges_areas_with_same_name(spark):
    measurements = [
        (1, "Wages", "10"),
        (1, "Wages", "20"),
        (1, "Employed", "3"),
        (2, "Wages", ".."),
    ]
    measurements += [
        (3, "Wages", "8"),
        (4, "Wages", "16"),
        (4, "Employed", "2"),
        (5, "Wages", "1"),
        (6, "Hours", "1"),
    ]
    area_names = ["Alone", "Twin", "Twin", "Twin", "Headless", "Unmeasured"]
    cells_df, *lookups = create_job_inputs(
        spark,
        cube_cells=[
            (
                area_id,
                "wages",
                None,
                None,
                "Mining",
                measure,
                "2020",
                value,
                timestamp_at(1),
            )
            for area_id, measure, value in measurements
        ],
        areas=[
            (area_id, name, "Norland", f"C{area_id}", "NORSTAT", None)
            for area_id, name in enumerate(area_names, 1)
        ],
        industry_labels=[],
        ppp_factors=[],
    ).values()
    totals_df = cleaners.aggregate_cell_totals(cells_df, "wages")
    assert totals_df.count() == len(area_names)
    wages_df = cleaners.wages_from_wage_bill(totals_df, *lookups).select(
        "area", "wage_local_currency", "wage_local"
    )
    assert_rows_equal(
        wages_df,
        [
            ("Alone", "C1_annual", 5000.0),
            ("Twin", "C3_annual", 6000.0),
            ("Headless", "C5_annual", None),
        ],
    )
