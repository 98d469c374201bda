"""Command-line interface. Each job in :mod:`offerloom.plans` is a subcommand with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from offerloom.plans import (
    catalog,
    freshness,
    models,
    offers,
    scraping,
    services,
    shoppers,
    storage,
    storefront,
    streams,
)
from offerloom.session import build_session

Job = Callable[..., DataFrame | None]

_MODULES = (
    services,
    scraping,
    offers,
    storage,
    storefront,
    catalog,
    shoppers,
    freshness,
    streams,
    models,
)


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by job name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="offerloom", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        option_type = next(
            iter(typing.get_args(hints[parameter.name])), hints[parameter.name]
        )
        if parameter.default is parameter.empty:
            subparser.add_argument(option, type=option_type, required=True)
        elif option_type is bool:
            subparser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            subparser.add_argument(
                option, type=option_type, default=parameter.default, help=help_text
            )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the selected job and show or write its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name, master, output_path = (
        options.pop(name) for name in ("job", "master", "result")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("offerloom").setLevel(logging.INFO)

    result = discover_jobs(modules)[job_name](build_session(master), **options)
    if result is None:
        return
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
