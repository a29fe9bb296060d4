"""Fetch, publish, land, serve and analyse market quotes."""

from argparse import ArgumentParser
from collections.abc import Sequence

from quotemill.cli.commands import COMMANDS
from quotemill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Any failure ends the process with a non-zero exit code."""
    parser = ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_options in option_groups:
            add_options(subparser)
        subparser.set_defaults(handler=handler)
    args = parser.parse_args(argv)
    args.handler(build_session(f"quotemill {args.command}"), args)
