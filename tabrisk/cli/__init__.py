"""Command-line interface with one subcommand per job. All paths are passed as arguments."""

import argparse
import logging
from collections.abc import Sequence

from tabrisk.cli import data_jobs, model_jobs, stream_jobs
from tabrisk.cli.options import Command
from tabrisk.events import log_stage, logger
from tabrisk.session import build_session


def build_parser(program: str, commands: Sequence[Command]) -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command in commands:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for option in command.options:
            subparser.add_argument(option.name, **option.settings)
        subparser.set_defaults(run=command.run)
    return parser


def run_command(
    program: str, commands: Sequence[Command], argv: Sequence[str] | None
) -> None:
    """Parse ``argv`` and run the selected job, logging its events to stderr."""
    args = build_parser(program, commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    with log_stage(args.command):
        args.run(build_session(f"{program} {args.command}"), args)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the loan jobs."""
    run_command(
        "tabrisk",
        [*data_jobs.commands, *model_jobs.commands, *stream_jobs.commands],
        argv,
    )
