"""Command-line interface with ``list``, ``import`` and ``run`` subcommands."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from quayside import jobs, models, plans, streaming
from quayside.jobs.intake import import_csv
from quayside.session import build_session
from quayside.sources.tables import RAW_TABLES
from quayside.storage import temporary_stages, write_table
from quayside.streaming.runner import Pace

PACKAGES = (jobs, plans, streaming, models)


def discover_commands(
    packages: Sequence[ModuleType] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find all public jobs and reports whose only required arguments are ``spark, data_dir``."""
    commands = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                required_params = [p.name for p in parameters if p.default is p.empty]
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and required_params == ["spark", "data_dir"]:
                    commands[name] = function
    return commands


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _list(args: argparse.Namespace) -> None:
    for name, function in discover_commands(args.packages).items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def _import(args: argparse.Namespace) -> None:
    table = next(table for table in RAW_TABLES if table.name == args.table)
    imported_df = import_csv(
        build_session(), args.csv, table, args.data_dir, args.keep_extra
    )
    print(f"{table.name}: {imported_df.count()} rows")


def _run(args: argparse.Namespace) -> None:
    function = discover_commands(args.packages).get(args.name)
    if function is None:
        raise SystemExit(
            f"There is no {args.name}; 'quayside list' shows what can be run."
        )
    accepted_params = inspect.signature(function).parameters
    options = dict(args.set)
    if args.files_per_batch or args.interval:
        options["pace"] = Pace(args.files_per_batch, args.interval)
    unknown_options = [name for name in options if name not in accepted_params]
    if unknown_options:
        raise SystemExit(f"{args.name} takes no {', '.join(unknown_options)}.")
    writes_output = "out_dir" in accepted_params
    if writes_output:
        if not args.out:
            raise SystemExit(f"{args.name} stores its results and needs --out.")
        options["out_dir"] = args.out

    spark = build_session()
    with temporary_stages(spark):
        result_df = function(spark, args.data_dir, **options)
        if args.out and not writes_output:
            result_df = write_table(result_df, f"{args.out}/{args.name}")
        result_df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside")
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs and reports").set_defaults(
        command=_list
    )

    import_parser = subparsers.add_parser(
        "import", help="store a CSV file as a raw table"
    )
    import_parser.set_defaults(command=_import)
    import_parser.add_argument("table", choices=[table.name for table in RAW_TABLES])
    import_parser.add_argument("csv", help="a file, or a folder of files")
    import_parser.add_argument("data_dir", help="the folder of raw tables")
    import_parser.add_argument(
        "--keep-extra", action="store_true", help="keep undeclared columns"
    )

    run_parser = subparsers.add_parser("run", help="run a job or report")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("name")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument("--out", help="the folder for stored results")
    run_parser.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    run_parser.add_argument(
        "--show", type=int, default=25, metavar="ROWS", help="rows to print"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="streams: the size of a batch"
    )
    run_parser.add_argument(
        "--interval", help="streams: keep watching, as in '1 minute'"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = PACKAGES
) -> None:
    """Parse the arguments and run the subcommand, using the jobs and reports in ``packages``."""
    args = _build_parser().parse_args(argv, argparse.Namespace(packages=packages))
    args.command(args)
