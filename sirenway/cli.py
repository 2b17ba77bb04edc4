"""Command-line interface. Each public function in `commands` becomes a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from sirenway import catalog
from sirenway.commands import maps, models, reports, tables
from sirenway.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    save_as = options.pop("save_as", None)
    if command is None:
        print(_format_query_list())
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("sirenway").setLevel(logging.INFO)
    try:
        result = command(build_session(), **options)
        if isinstance(result, DataFrame) and save_as:
            result.write.parquet(save_as)
        elif isinstance(result, DataFrame):
            result.show(truncate=40)
        elif result:
            print(result)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"sirenway: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sirenway", description="Emergency-response analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Name the ready-made queries.").set_defaults(
        command=None
    )
    for module in (reports, maps, tables, models):
        for name, command in catalog.get_public_functions(module).items():
            _add_options(
                subparsers.add_parser(name.replace("_", "-"), help=command.__doc__),
                command,
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.description = command.__doc__
    parser.set_defaults(command=command)
    signature = inspect.signature(command)
    for parameter in list(signature.parameters.values())[1:]:
        kwargs = _get_argparse_kwargs(parameter.annotation)
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default is not None:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-as",
            help="new Parquet folder for all rows; without it the first are shown",
        )


def _get_argparse_kwargs(annotation: type) -> dict:
    """Map a type annotation to `add_argument` keyword arguments."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if origin is UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(type_args[0])}
    if origin is Literal:
        return {"choices": type_args}
    return {"type": getattr(annotation, "fromisoformat", annotation)}


def _format_query_list() -> str:
    lines = []
    for package in catalog.QUERY_PACKAGES:
        lines.append(f"{package.rpartition('.')[2]}:")
        lines.extend(
            f"  {name:36}{query.__doc__}"
            for name, query in catalog.load_package_queries(package).items()
        )
    return "\n".join(lines)
