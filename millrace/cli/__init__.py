"""Command-line interface: ``python -m millrace <job> --option value ...``.

Each command in :mod:`millrace.cli.commands` is a job whose keyword-only parameters become its CLI options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from millrace.cli import addresses
from millrace.cli.commands import COMMANDS
from millrace.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the requested job and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    connection_file = options.pop("connection")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    connections = addresses.read_json(connection_file) if connection_file else {}
    return (
        COMMANDS[job](
            addresses.Addresses(spark or build_session(f"millrace {job}"), connections),
            **options,
        )
        or 0
    )


def build_parser() -> argparse.ArgumentParser:
    help_kwargs = {
        "epilog": addresses.__doc__,
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    parser = argparse.ArgumentParser(prog="millrace", **help_kwargs)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            **help_kwargs,
        )
        job_parser.add_argument(
            "--connection",
            metavar="FILE",
            help="JSON file with the connectors' options",
        )
        _add_options(job_parser, command)
    return parser


def _add_options(job_parser: argparse.ArgumentParser, command: Callable) -> None:
    for name, parameter in inspect.signature(command, eval_str=True).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        option_type = parameter.annotation
        if option_type is bool:
            option_kwargs = {"action": "store_true"}
        elif typing.get_origin(option_type) is typing.Literal:
            option_kwargs = {"choices": typing.get_args(option_type)}
        else:
            option_type = next(iter(typing.get_args(option_type)), option_type)
            option_kwargs = {
                "type": (
                    datetime.fromisoformat if option_type is datetime else option_type
                )
            }
        if parameter.default is parameter.empty:
            option_kwargs["required"] = True
        elif parameter.default:
            option_kwargs.update(default=parameter.default, help="default: %(default)s")
        job_parser.add_argument(f"--{name.replace('_', '-')}", **option_kwargs)
