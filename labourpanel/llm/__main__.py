"""Run a corpus job from the command line: ``python -m labourpanel.llm JOB SOURCE [--save PATH]``."""

import argparse
import inspect
from collections.abc import Sequence

from labourpanel.llm import queries
from labourpanel.session import build_session

JOBS = (
    queries.page_texts,
    queries.url_verdicts,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.duplicate_classes,
    queries.benchmark_contamination,
    queries.embedding_neighbours,
    queries.source_mixture,
    queries.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="labourpanel.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "source", help="folder holding the input tables as <table>.parquet"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
    options = parser.parse_args(argv)
    result_df = options.job(build_session(), options.source)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
