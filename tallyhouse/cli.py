"""CLI: ``tallyhouse <action> <source> ...`` runs a pipeline step, and ``tallyhouse query <name> ...`` runs a query."""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from tallyhouse import actions
from tallyhouse.session import build_session

_QUERY_PACKAGES = (
    "sources",
    "plans",
    "audits",
    "analytics",
    "networks",
    "models",
    "streaming",
)


def _get_public_functions(module: ModuleType) -> dict[str, Callable]:
    local_members = {
        name: value
        for name, value in vars(module).items()
        if getattr(value, "__module__", None) == module.__name__
    }
    return {
        name: value
        for name, value in local_members.items()
        if inspect.isfunction(value) and not name.startswith("_")
    }


def discover_queries() -> dict[str, Callable]:
    """Return all queries that run on an archive directory, keyed by name."""
    modules = (
        importlib.import_module(f"tallyhouse.{package}.queries")
        for package in _QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in _get_public_functions(module).items()
    }


def _run_query(spark: SparkSession, name: str, data_dir: str, out_dir: str) -> None:
    discover_queries()[name](spark, data_dir).write.parquet(f"{out_dir}/{name}")


def _add_parameters(parser: argparse.ArgumentParser, step: Callable) -> None:
    for name, parameter in list(inspect.signature(step).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(name)
        elif parameter.default is False:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s"
            )
    parser.set_defaults(step=step)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Process political fundraising disclosures."
    )
    commands = parser.add_subparsers(required=True)
    subparsers_by_action = {}
    for name, step in _get_public_functions(actions).items():
        action, source = name.split("_")
        if action not in subparsers_by_action:
            subparsers_by_action[action] = commands.add_parser(
                action, help=step.__doc__
            ).add_subparsers(required=True)
        _add_parameters(
            subparsers_by_action[action].add_parser(
                source, help=step.__doc__, description=step.__doc__
            ),
            step,
        )

    queries = discover_queries()
    query_parser = commands.add_parser(
        "query",
        help="Run one of the queries on an archive folder.",
        description="Run a query on an archive folder, and write its result as new Parquet in <out_dir>/<name>.",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(function).splitlines()[0]}"
            for name, function in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("out_dir")
    query_parser.set_defaults(step=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    arguments.pop("step")(
        SparkSession.getActiveSession() or build_session(), **arguments
    )
