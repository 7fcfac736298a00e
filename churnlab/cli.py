"""Command line: ``python -m churnlab JOB INPUT`` runs one of the jobs in :mod:`churnlab.plans`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from churnlab.plans import (
    exploration,
    featurizing,
    labelling,
    modelling,
    past_runs,
    quality,
    subscriptions,
    upkeep,
)

_JOB_MODULES = (
    quality,
    labelling,
    exploration,
    subscriptions,
    featurizing,
    modelling,
    past_runs,
    upkeep,
)

# Job parameter name -> argparse keyword arguments for its command-line option.
_OPTIONS = {
    "out_dir": {"required": True, "help": "where the job stores its output"},
    "number_lines": {
        "action": "store_true",
        "help": "for a log without eventId: identify each event by its place in the files",
    },
}

Jobs = dict[str, Callable[..., DataFrame]]


def jobs(areas: Sequence[ModuleType] = _JOB_MODULES) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in areas
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    available_jobs = jobs(areas)
    args = _build_parser(available_jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("churnlab").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"churnlab {args.job}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    options = {name: getattr(args, name) for name in _OPTIONS if name in args}
    result = available_jobs[args.job](spark, args.input, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(args.rows, truncate=False)


def _build_parser(available_jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="churnlab", description="Run a churn analysis job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in available_jobs.items():
        summary = inspect.getdoc(job).splitlines()[0]
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        input_format = (
            "JSON-lines log files" if "log_path" in parameters else "Parquet tables"
        )
        subparser.add_argument("input", help=f"folder of {input_format}")
        for option, kwargs in _OPTIONS.items():
            if option in parameters:
                subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
        subparser.add_argument(
            "--result", help="new folder for the result, which is otherwise shown"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="rows of the result to show"
        )
    return parser
