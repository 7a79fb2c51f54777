import pyarrow.parquet as pq
import pytest

from labourpanel.schemas import INPUT_SCHEMAS
from labourpanel.session import local_session
from tests import odd_tables
from tests.support import create_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        # Use a half-hour UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = local_session(cores=4, overrides=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """Return a directory containing the edge-case tables from ``odd_tables``."""
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.build_edge_case_tables().items():
        pq.write_table(
            create_arrow_table(INPUT_SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    """Return a directory in which every input table exists but is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(create_arrow_table(schema, []), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
