"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from ratingloom import plans
from ratingloom.models.factorization import FactorSettings
from ratingloom.models.gradient import GradientSettings
from ratingloom.models.ranking import RankingSettings
from ratingloom.models.tuning import FactorGrid, tuned_settings
from ratingloom.session import build_session

Job = Callable[..., DataFrame]
# Parameters of these types are expanded into one CLI option per field.
SETTINGS_CLASSES = (FactorSettings, FactorGrid, GradientSettings, RankingSettings)


def find_jobs() -> dict[str, Job]:
    """Find the public functions in `ratingloom.plans` that take `spark` and return a DataFrame."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            annotations = function.__annotations__
            if (
                is_public
                and "spark" in annotations
                and annotations["return"] is DataFrame
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Required job parameters are positional; the rest become options."""
    parser = argparse.ArgumentParser(
        "ratingloom", description="Run a rating analytics job."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf", action="append", metavar="NAME=VALUE", help="a Spark setting"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="the rows to show without --save"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter.name, parameter.default)
    return parser


def _add_argument(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    option = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif default is None:
        parser.add_argument(option)
    elif isinstance(default, SETTINGS_CLASSES):
        for field, value in default._asdict().items():
            _add_argument(parser, field, value)
    elif isinstance(default, tuple):
        parser.add_argument(option, type=type(default[0]), nargs="+", default=default)
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=f"default {default}"
        )
    if isinstance(default, FactorSettings):
        parser.add_argument(
            "--tuned", metavar="PATH", help="the best_settings of a search"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job, master, save, rows = (
        options.pop(name) for name in ("job", "master", "save", "rows")
    )
    spark = build_session(
        master, dict(entry.split("=", 1) for entry in options.pop("conf") or [])
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if isinstance(parameter.default, SETTINGS_CLASSES):
            options[name] = parameter.default._make(
                map(options.pop, parameter.default._fields)
            )
    if tuned_path := options.pop("tuned", None):
        options["settings"] = tuned_settings(spark, tuned_path, options["settings"])
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ratingloom").setLevel(logging.INFO)
    result = job(spark, **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(rows, truncate=60)
