"""Command-line interface: each job is a subcommand, with simple-typed parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import (
    arrivals,
    bundles,
    dashboard,
    deliveries,
    enrichment,
    evaluation,
    features,
    modelling,
    preparation,
    profiling,
    relations,
    sampling,
    vectors,
)
from loanloom.session import build_session
from loanloom.storage import scratch_space

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    deliveries,
    profiling,
    relations,
    sampling,
    preparation,
    features,
    modelling,
    evaluation,
    bundles,
    arrivals,
    dashboard,
    enrichment,
    vectors,
)
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"type": str, "nargs": "+"},
    Sequence[float]: {"type": float, "nargs": "+"},
}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser("loanloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="the folder to read")
        subparser.add_argument(
            "--result", help="a new path for the result as Parquet; else it is shown"
        )
        type_hints = get_type_hints(job)
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if argparse_kwargs := _ARGPARSE_KWARGS_BY_TYPE.get(type_hints[param.name]):
                required = param.default is param.empty
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {param.default}",
                    **argparse_kwargs,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = discover_jobs(modules)
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_space(spark):
        result = job(spark, **options)
        if result_path:
            result.write.parquet(result_path)
        else:
            result.show(truncate=40)
