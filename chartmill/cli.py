"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException

from chartmill import catalogue, commands
from chartmill.dashboard.filters import ALL
from chartmill.functions.times import utc_now
from chartmill.plans.refresh import STAGES
from chartmill.quality.checks import (
    CHART_CHECKS,
    DECLARED_CHECKS,
    DECLARED_RELATIONSHIPS,
)
from chartmill.session import build_session
from chartmill.sources.scratch import disposable_scratch
from chartmill.sources.warehouse import RelationNotBuiltError
from chartmill.streaming.jobs import JOBS

# Maps each subcommand to its handler and the options that it accepts.
COMMANDS = {
    "fetch": (commands.fetch, "--sources --landing --week --only-failed --archived"),
    "land": (commands.land, "--documents --format --landing"),
    "load": (
        commands.load,
        "--landing --warehouse --prefix --run-time --week --per-market",
    ),
    "models": (commands.models, "--warehouse --prefix"),
    "checks": (commands.checks, "--warehouse --prefix --skip-starters --references"),
    "refresh": (
        commands.weekly_run,
        "--landing --warehouse --prefix --run-time --stop-after --retry-delay --skip-starters "
        "--references --per-market",
    ),
    "export": (commands.export, "--warehouse --prefix --to"),
    "dashboard": (
        commands.dashboard,
        "--files --market --genre --category --search --rows",
    ),
    "history": (commands.history, "--warehouse --prefix --to"),
    "archive": (commands.archive, "--landing --to --week"),
    "backfill": (commands.backfill, "--entries --to --first-week --last-week"),
    "chart-history": (commands.chart_history, "--entries --landing --to"),
    "stream": (commands.stream, "job --source --to --batch-files --save"),
    "query": (commands.query, "name --data --save --rows"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, clean up its scratch tables, and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalogue.discover_queries().items():
            print(f"{name:26} {inspect.getdoc(query)}")
        return commands.EXIT_SUCCESS

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("chartmill").setLevel(logging.INFO)
    handler, _ = COMMANDS[options.command]
    spark = build_session()
    try:
        with disposable_scratch(spark):
            return handler(spark, options) or commands.EXIT_SUCCESS
    except (
        AnalysisException,
        FileNotFoundError,
        RelationNotBuiltError,
        ValueError,
    ) as error:
        print(f"chartmill: {error}", file=sys.stderr)
        return commands.ERROR


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    option_specs = _build_option_specs()
    for name, (handler, flags) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag in flags.split():
            subparser.add_argument(flag, **option_specs[flag])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _build_option_specs() -> dict[str, dict]:
    def path_option(help_text: str) -> dict:
        return {"required": True, "metavar": "PATH", "help": help_text}

    def date_option(help_text: str, default: date | None = None) -> dict:
        return {
            "type": date.fromisoformat,
            "metavar": "DATE",
            "default": default,
            "help": help_text,
        }

    return {
        "name": {
            "choices": list(catalogue.discover_queries()),
            "metavar": "NAME",
            "help": "see `list`",
        },
        "job": {"choices": list(JOBS), "metavar": "JOB", "help": "one of %(choices)s"},
        "--sources": path_option("Parquet table of the charts to fetch"),
        "--documents": path_option("the documents to land"),
        "--entries": path_option(
            "the archive, or a plain Parquet table of chart entries"
        ),
        "--landing": path_option("folder of landed chart documents"),
        "--warehouse": path_option("folder under which the tables are stored"),
        "--data": path_option("folder of input tables"),
        "--source": path_option(
            "landing folder for ingest and feed-health, else folder of input tables"
        ),
        "--files": path_option("folder with tracks.csv and artists.csv"),
        "--to": path_option("folder to write to"),
        "--prefix": {
            "default": "",
            "help": "put before the names of the catalog's namespaces",
        },
        "--save": {"help": "new folder for the whole result as plain Parquet"},
        "--rows": {
            "type": int,
            "default": 50,
            "help": "rows to list (default: %(default)s)",
        },
        "--batch-files": {
            "type": int,
            "help": "most files per batch (default: all that are new)",
        },
        "--week": date_option(
            "snapshot date, a Sunday (default: the newest; for archive, all)"
        ),
        "--first-week": date_option(
            "first snapshot date to rebuild (default: the oldest)", date.min
        ),
        "--last-week": date_option(
            "last snapshot date to rebuild (default: the newest)", date.max
        ),
        "--format": {
            "choices": ("parquet", "json"),
            "default": "parquet",
            "help": "a table like chart_feeds (default), or one JSON file per chart in folders "
            "snapshot_date=DATE/chart_market=MARKET",
        },
        "--only-failed": {
            "action": "store_true",
            "help": "fetch only the charts that still lack a valid document for the week",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": utc_now(),
            "help": "load time in UTC (default: now)",
        },
        "--stop-after": {"choices": STAGES, "help": "last stage to run"},
        "--retry-delay": {
            "type": float,
            "default": 300,
            "help": "seconds before a failed stage is tried again (default: %(default)s)",
        },
        "--skip-starters": {
            "dest": "checks",
            "action": "store_const",
            "const": CHART_CHECKS,
            "default": DECLARED_CHECKS,
            "help": "leave out the checks of the starter models, one of which always fails",
        },
        "--references": {
            "action": "store_const",
            "const": DECLARED_RELATIONSHIPS,
            "default": (),
            "help": "also check that every track's artist and market has a row in the artist model",
        },
        "--per-market": {
            "action": "store_true",
            "help": "keep a track for every market that lists it, not only for the first",
        },
        "--archived": {
            "metavar": "PATH",
            "help": "entries whose chart weeks need no new fetch",
        },
        "--market": {"default": ALL, "help": "keep one market"},
        "--genre": {"default": ALL, "help": "keep one track genre"},
        "--category": {"default": ALL, "help": "keep one release category"},
        "--search": {"help": "regular expression over title, artist and genre"},
    }
