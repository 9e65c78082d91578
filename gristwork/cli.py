"""CLI that exposes each public function in ``gristwork.commands`` as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from gristwork import commands
from gristwork.plans.catalog import named_queries, collect_public_functions
from gristwork.session import build_session

log = logging.getLogger("gristwork")


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        options = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        if parameter.annotation is bool:
            options["action"] = "store_true"
        elif parameter.annotation in (int, float):
            options["type"] = parameter.annotation
        elif parameter.annotation == Sequence[str]:
            options["nargs"] = "+"
        parser.add_argument(f"--{name.replace('_', '-')}", **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gristwork", allow_abbrev=False)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine; leave out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    for name, command in collect_public_functions(commands).items():
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=docstring.split("\n")[0],
            description=docstring,
            allow_abbrev=False,
        )
        subparser.set_defaults(command=command)
        _add_command_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 0 on success, 1 if the job fails and 2 for missing or unknown arguments."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    cores = arguments.pop("local")
    if command is None:
        for name, query in named_queries().items():
            print(f"{name:31} {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        command(build_session(f"gristwork {command.__name__}", cores), **arguments)
    except Exception:
        log.exception("%s failed", command.__name__)
        return 1
    return 0
