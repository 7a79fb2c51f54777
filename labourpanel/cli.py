"""Run any job from the command line: ``python -m labourpanel JOB SOURCE [options]``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from labourpanel.operators.star import as_panels
from labourpanel.plans import (
    charts,
    cleaning,
    correlations,
    dashboard,
    estimates,
    experiments,
    exploration,
    incremental,
    ingest,
    merges,
    models,
    monthly,
    refresh,
    reports,
    serving,
    sharing,
    trends,
    warehouse,
)
from labourpanel.session import build_session
from labourpanel.sources.database import Database, DatabaseUnavailable
from labourpanel.sources.inputs import MissingInput
from labourpanel.streaming import panels, points, responses

LOADING = (refresh, incremental, ingest, merges, cleaning, warehouse, serving, sharing)
ANALYSIS = (
    reports,
    dashboard,
    charts,
    trends,
    correlations,
    experiments,
    exploration,
    monthly,
    estimates,
    models,
)
STREAMS = (responses, points, panels)

YEAR_RANGE = {"nargs": 2, "type": int, "metavar": ("FIRST", "LAST")}
SWITCH = {"action": argparse.BooleanOptionalAction}

# Read credentials from environment variables to keep them out of process listings.
CREDENTIALS = {"user": "LABOURPANEL_DB_USER", "password": "LABOURPANEL_DB_PASSWORD"}


def _database(url: str) -> Database:
    return Database(
        url,
        {
            key: os.environ[env_var]
            for key, env_var in CREDENTIALS.items()
            if env_var in os.environ
        },
    )


# Job arguments that can be set from the command line. Each job exposes only those in its signature.
OPTIONS = {
    "out_dir": {"help": "folder for the job's tables"},
    "run_id": {"help": "name of this run; repeat it to resume after a stop"},
    "load_warehouse": {**SWITCH, "help": "also reload the star schema"},
    "strict": {**SWITCH, "help": "fail on bad rows instead of only quarantining them"},
    "payload_folder": {"help": "folder of whole payload files to archive as well"},
    "table": {"help": "catalog table to append to"},
    "catalog": {"help": "catalog schema to publish the star schema in"},
    "database": {
        "type": _database,
        "metavar": "URL",
        "help": "JDBC address of an outside database",
    },
    "with_detail": {**SWITCH, "help": "also load monthly and youth unemployment"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "sql": {"help": "SQL text to run in place of the standard request"},
    "focus": {"help": "the industry to report on"},
    "years": {**YEAR_RANGE, "help": "the years to cover"},
    "year": {"type": int, "help": "the year to report on"},
    "pre": {**YEAR_RANGE, "help": "the years before the shock"},
    "post": {**YEAR_RANGE, "help": "the years of the shock"},
    "horizon": {**YEAR_RANGE, "help": "the years to forecast"},
    "held_out": {**YEAR_RANGE, "help": "the years to test on"},
    "deviations": {
        "type": float,
        "help": "how many standard deviations make an outlier",
    },
    "seed": {"type": int, "help": "seed of the random draws"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``(spark, source)``, keyed by name."""
    return {
        name: function
        for module in (*LOADING, *ANALYSIS, *STREAMS)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="labourpanel", description="Labour-market panel analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "source", help="folder holding the input tables as <table>.parquet"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        command.add_argument(
            "--from-warehouse",
            action="store_true",
            help="source is the out-dir of a refresh; read its star schema",
        )
        command.add_argument(
            "--from-database",
            action="store_true",
            help="source is the JDBC address of a star schema",
        )
        for option in filter(OPTIONS.__contains__, inspect.signature(job).parameters):
            command.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, source, output_path = map(options.pop, ("job", "source", "save"))
    from_warehouse = options.pop("from_warehouse")
    from_database = options.pop("from_database")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("labourpanel").setLevel(logging.INFO)
    spark = build_session()
    try:
        if from_database:
            source = as_panels(serving.read_database(spark, _database(source)))
        elif from_warehouse:
            source = as_panels(warehouse.read_warehouse(spark, source))
        result_df = job(spark, source, **options)
    except (
        MissingInput,
        DatabaseUnavailable,
        cleaning.UnreadableYears,
        warehouse.LoadRefused,
    ) as error:
        raise SystemExit(str(error)) from None
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
