"""Check that final streaming output is independent of batch boundaries, arrival order, stops and restarts."""

import random
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from labourpanel.schemas import INPUT_SCHEMAS
from labourpanel.streaming import responses
from tests.odd_tables import timestamp_at, build_series_body
from tests.support import create_arrow_table, assert_rows_equal


def write_landing_file(landing_dir: Path, table_name: str, arrow_table) -> None:
    """Atomically add a Parquet file to a table's directory, so a running stream never reads a partial file."""
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, landing_dir / "incoming")
    (landing_dir / "incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize(
    ("job", "years"),
    [
        (responses.stream_series_ingest, [2019, 2020]),
    ],
)
def test_late_catalogued_series_is_backfilled_without_duplicates(
    spark, tmp_path, job, years
):
    points = [
        (series_id, year, "M04", None, value, timestamp_at(0))
        for series_id in "AB"
        for year, value in [(2019, 3), (2020, 9)]
    ]
    body = build_series_body(
        dict.fromkeys("AB", [("2019", "M04", "3"), ("2020", "M04", "9")])
    )
    write_landing_file(
        tmp_path,
        "series_points",
        create_arrow_table(INPUT_SCHEMAS["series_points"], points),
    )
    write_landing_file(
        tmp_path,
        "responses",
        create_arrow_table(
            INPUT_SCHEMAS["responses"],
            [(1, "series", 1, None, timestamp_at(0), 200, body)],
        ),
    )
    for series_id, expected_series in [("A", "A"), ("B", "AB"), ("C", "AB")]:
        write_landing_file(
            tmp_path,
            "series_catalog",
            create_arrow_table(
                INPUT_SCHEMAS["series_catalog"],
                [(series_id, 7, "unemployment", "", "", "")],
            ),
        )
        actual = job(spark, tmp_path, tmp_path / "out").select(
            "series_id", "year", "area_id"
        )
        assert_rows_equal(
            actual, [(series, year, 7) for series in expected_series for year in years]
        )
