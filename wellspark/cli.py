"""Command-line interface: ``python -m wellspark <job> <source> [options]``.

Each job in ``wellspark.plans`` is exposed as a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import ModuleType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from wellspark import plans
from wellspark.session import build_session

Job = Callable[..., DataFrame]

LEADING_PARAMETERS = ["spark", "source"]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find a module's public functions that take ``(spark, source)`` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        if function.__module__ != module.__name__ or name.startswith("_"):
            continue
        takes_source = (
            list(inspect.signature(function).parameters)[:2] == LEADING_PARAMETERS
        )
        if takes_source and get_type_hints(function)["return"] is DataFrame:
            jobs[name] = function
    return jobs


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from every module in ``wellspark.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs


def _iter_cli_parameters(function: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each parameter that can be exposed as a CLI option."""
    type_hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if (
            name not in LEADING_PARAMETERS
            and get_origin(type_hints[name]) is not Mapping
        ):
            yield name, type_hints[name], parameter.default


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, param_type, default in _iter_cli_parameters(function):
        flag = f"--{name.replace('_', '-')}"
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif default is inspect.Parameter.empty:
            parser.add_argument(flag, type=param_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=(get_args(param_type) or [param_type])[0],
                nargs="+" if get_origin(param_type) is Sequence else None,
                default=default,
                help="default: %(default)s",
            )


def _build_kwargs(function: Callable, args: argparse.Namespace) -> dict[str, Any]:
    def resolve_value(name: str, param_type: Any) -> Any:
        if dataclasses.is_dataclass(param_type):
            return param_type(**_build_kwargs(param_type, args))
        return getattr(args, name)

    return {
        name: resolve_value(name, param_type)
        for name, param_type, _ in _iter_cli_parameters(function)
    }


def build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("wellspark", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="a folder of Parquet data, or a catalog schema"
        )
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="otherwise, the rows to print"
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, then write its result to Parquet or print the first rows."""
    parser = build_parser(offered or get_all_jobs())
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wellspark").setLevel(logging.INFO)
    try:
        result_df = args.job(
            build_session(), args.source, **_build_kwargs(args.job, args)
        )
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(args.rows, truncate=40)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"wellspark: {error}\n")
