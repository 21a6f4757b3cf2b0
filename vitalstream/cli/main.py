"""Score heart-vitals readings and raise alerts, on Spark."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from vitalstream.cli import batches, streams
from vitalstream.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="vitalstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *batches.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(command=command)
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vitalstream").setLevel(logging.INFO)
    args.command.run(build_session(f"vitalstream-{args.command.name}"), args)
