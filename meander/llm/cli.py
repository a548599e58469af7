"""Run a corpus job on the tables of a data folder, and show or write its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meander.llm import jobs
from meander.session import session_builder

JOBS = (
    jobs.language_model_scores,
    jobs.quality_verdicts,
    jobs.license_report,
    jobs.secret_report,
    jobs.contamination_report,
    jobs.near_duplicate_classes,
    jobs.toxicity_scores,
    jobs.training_chats,
    jobs.mixed_word_counts,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job in the given session, defaulting to one with the recommended settings."""
    parser = argparse.ArgumentParser(prog="python -m meander.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        summary = job.__doc__.partition("\n")[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.add_argument("data", help="folder of Parquet tables")
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        subparser.set_defaults(job=job)

    args = parser.parse_args(argv)
    result = args.job(spark or session_builder().getOrCreate(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
