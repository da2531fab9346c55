"""The command line: ``python -m tonewire COMMAND``."""

import logging
import os
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from tonewire import commands
from tonewire.deployment import Deployment
from tonewire.plans.registry import discover_queries
from tonewire.session import start_session
from tonewire.settings import SETTINGS_FILE_VARIABLE, load_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv``, by default the process's arguments, names."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    settings_file = arguments.pop("settings")
    if command is list_queries:
        list_queries()
        return
    if settings_file:
        # Named queries take no settings as arguments and find the file this way.
        os.environ[SETTINGS_FILE_VARIABLE] = settings_file
    settings = load_settings()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tonewire").setLevel(logging.INFO)
    spark = start_session(f"tonewire {command.__name__}", settings.spark)
    command(Deployment(spark, settings), **arguments)


def list_queries() -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:34} {_docstring_summary(query)}")


def build_parser() -> ArgumentParser:
    """One subcommand per function of :mod:`tonewire.commands`, described by its docstring."""
    parser = ArgumentParser(
        "tonewire", description="Sentiment analysis of news headlines."
    )
    parser.add_argument("--settings", metavar="FILE", help="a TOML file of settings")
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _docstring_summary(command)
        choice = choices.add_parser(name, help=summary, description=summary)
        choice.set_defaults(command=command)
        return choice

    add(commands.check_csv)
    add(commands.train)
    add(commands.tune)
    add(commands.retrain).add_argument("test_csv", help="labelled CSV files to test on")
    add(commands.train_pipeline).add_argument(
        "output", help="a folder for its versions"
    )

    def add_stream(command: Callable) -> ArgumentParser:
        return _add_flags(add(command), once="catch up, then stop")

    for stream in (commands.poll, commands.ingest, commands.track_articles):
        add_stream(stream)
    _add_flags(
        add_stream(commands.score),
        latest="on the first run, skip what a folder log holds already",
        by_log_time="use the model that served when each message was logged",
    )
    for stream in (commands.drop_resends, commands.close_minutes, commands.panels):
        add_stream(stream)
    add(commands.replay).add_argument(
        "--cycles", type=int, help="stop after so many loops"
    )
    add(commands.load_test)

    add(commands.show_panels)
    dashboard = _add_flags(
        add(commands.dashboard),
        all_time="show the whole history",
        watch="refresh until stopped",
    )
    for ranged in (dashboard, add(commands.republish)):
        ranged.add_argument(
            "--since-ms", type=int, help="the first epoch millisecond to include"
        )
        ranged.add_argument(
            "--until-ms", type=int, help="the first epoch millisecond to leave out"
        )

    for repair in (commands.backfill, commands.rescore, commands.remove_copies):
        add(repair)
    add(commands.compact)
    add(commands.list_replaced)
    add(commands.export_days).add_argument("output", help="a new folder for the days")

    query = add(commands.query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see list-queries"
    )
    query.add_argument("data_dir", help="the folder of the tables")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    add(list_queries)
    return parser


def _add_flags(parser: ArgumentParser, **helps: str) -> ArgumentParser:
    for name, text in helps.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=text
        )
    return parser


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
