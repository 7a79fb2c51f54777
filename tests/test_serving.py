"""Tests for the star schema in the catalog and database, including incremental loads. All test data is synthetic."""

import pytest
from labourpanel.sources.store import Store
from tests.odd_tables import timestamp_at
from tests.support import create_job_inputs
from tests.test_jobs import stop

AREAS = [
    (1, "North", "Norland", "NLK", "NORSTAT", 2),
    (2, "North ", "Sudria", "USD", "SUDBUR", None),
    (3, "O'Øst; --", "Ostia", "OST", "OST", None),
]


@pytest.fixture(scope="module")
def source(spark):
    return create_job_inputs(
        spark,
        areas=AREAS,
        industries=[
            (1, "Technology", "J", None, None),
            (2, "Technology ", None, None, "spelt with a space"),
        ],
        unemployment_panel=[
            ("North", 2019, 3),
            ("North", 2020, 4),
            ("North", 2020, 5),
            ("O'Øst; --", 2020, None),
        ],
        wage_panel=[
            ("North", 2020, "J", "Technology", 1, "NLK", 70),
            ("North ", 2020, "J", "Technology ", 1, None, 9),
        ],
        employment_panel=[],
    )


def test_read_rejects_unknown_version_kind(spark, tmp_path):
    table = Store(spark, tmp_path).table("numbers")
    table.replace(spark.range(2))
    table.stage(spark.range(1)).publish("swap")
    with pytest.raises(ValueError, match="unknown kind"):
        table.read()
    table.replace(spark.range(3))
    assert table.read().count() == 3
