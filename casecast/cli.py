"""The command line: list the jobs, run one on a folder of tables, or process raw exports."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from casecast.catalog import get_jobs
from casecast.plans.exports import prepare_exports, score_exports
from casecast.session import session_builder

_JOB_OPTIONS = ("output", "seed", "experiment", "store")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command with logging enabled, and show or write its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in get_jobs().items()
        }
        sys.stdout.write(
            "".join(f"{name:36}{summary}\n" for name, summary in summaries.items())
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("casecast").setLevel(logging.INFO)
    result_df = _run_job(parser, args) if args.command == "run" else _run_exports(args)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> DataFrame:
    job = get_jobs()[args.job]
    cli_options = {name: getattr(args, name) for name in _JOB_OPTIONS}
    job_kwargs = {
        name: value for name, value in cli_options.items() if value is not None
    }
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"the job {args.job} takes no --{name}")
    return job(session_builder().getOrCreate(), args.data, **job_kwargs)


def _run_exports(args: argparse.Namespace) -> DataFrame:
    spark = session_builder().getOrCreate()
    paths = (args.reports, args.survey, args.output)
    if args.command == "prepare":
        return prepare_exports(spark, *paths).rows
    return score_exports(spark, *paths, args.seed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument(
        "job", choices=get_jobs(), metavar="JOB", help="a name from the command 'list'"
    )
    run.add_argument("--data", required=True, help="folder or URI of the input tables")
    run.add_argument(
        "--output", help="folder or URI for the tables and models that the job keeps"
    )
    run.add_argument("--seed", type=int, help="seed of splits, samples and training")
    run.add_argument("--experiment", help="experiment whose runs are used")
    run.add_argument(
        "--store", help="run store to take models from, instead of the data folder"
    )

    prepare = subparsers.add_parser(
        "prepare", help="turn raw exports into a training table"
    )
    score = subparsers.add_parser(
        "score", help="prepare raw exports, train and report R2"
    )
    score.add_argument(
        "--seed", type=int, default=0, help="seed of the split and the training"
    )
    for subparser in (prepare, score):
        subparser.add_argument(
            "--reports", required=True, help="folder or URI of report exports"
        )
        subparser.add_argument(
            "--survey", required=True, help="folder or URI of survey exports"
        )
        subparser.add_argument(
            "--output", required=True, help="folder or URI for the stored tables"
        )
    for subparser in (run, prepare, score):
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
    return parser
