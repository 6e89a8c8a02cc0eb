"""Customer and sales analytics for restaurant orders: jobs and reports from the command line."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillbook import commands
from tillbook.dates import as_date, utc_today
from tillbook.operators.rfm import DAILY_RANK_ERROR
from tillbook.plans.audit import AuditError
from tillbook.plans.marts import MARTS
from tillbook.queries.listing import QUERIES, describe_queries
from tillbook.session import build_session
from tillbook.sources.folder import SOURCE_TABLES

RANK_ERROR_OPTION = {
    "type": float,
    "default": DAILY_RANK_ERROR,
    "help": "of the RFM cut-offs; 0 is exact",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on missing or invalid input or a failed audit."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        result_df = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (AnalysisException, AuditError, FileNotFoundError, ValueError) as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    result_df.show(args.rows, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to show"
    )
    add_command = partial(
        _add_command, parser.add_subparsers(required=True, metavar="COMMAND")
    )
    _add_daily_commands(add_command)
    _add_extra_commands(add_command)
    _add_maintenance_commands(add_command)
    _add_query_commands(add_command)
    return parser


def _add_daily_commands(add_command: Callable) -> None:
    add_extract_arg, add_curate_arg, add_daily_arg = map(
        add_command, (commands.run_extract, commands.run_curate, commands.run_daily)
    )
    add_register_arg = add_command(commands.run_register, dated=False)
    add_verify_arg = add_command(commands.run_verify)
    for add_arg in (add_extract_arg, add_daily_arg, add_verify_arg):
        add_arg("--folder", help="read the source tables from this folder")
        add_arg(
            "--copied-on",
            type=as_date,
            help="date of the folder's full copy; merges in its later changes",
        )
        add_arg("--jdbc-url", help="read the source tables from this database")
        add_arg("--schema", default="dbo", help="database schema of the source tables")
        add_arg("--user", default="", help="database user")
        add_arg(
            "--password-file", type=Path, help="file that holds the database password"
        )
        add_arg(
            "--connections", type=int, default=8, help="parallel connections per table"
        )
        add_arg(
            "--jdbc-property", **_key_value_option("an option of Spark's JDBC reader")
        )
    for add_arg in (add_extract_arg, add_curate_arg, add_daily_arg):
        add_arg(
            "--resume",
            action="store_true",
            help="keep the tables that a stopped run had finished",
        )
    for add_arg in (add_curate_arg, add_daily_arg):
        add_arg("--rank-error", **RANK_ERROR_OPTION)
    for add_arg in (add_daily_arg, add_register_arg):
        add_arg(
            "--namespace",
            help="catalog namespace; by default one derived from the root",
        )
    add_curate_arg(
        "--as-of",
        type=as_date,
        nargs="+",
        help="restate these dates instead of curating --date itself",
    )


def _add_extra_commands(add_command: Callable) -> None:
    add_command(commands.run_audit)
    add_command(commands.run_screen)
    add_command(commands.run_track_segments)
    add_command(commands.run_score)("model", choices=commands.MODELS)

    add_arg = add_command(commands.run_publish, epilog="\n".join(MARTS))
    add_arg(
        "names",
        nargs="*",
        metavar="NAME",
        help="some of the marts below; by default all",
    )
    add_arg(
        "--resume",
        action="store_true",
        help="keep the marts that are newer than the curated tables",
    )

    add_arg = add_command(commands.run_backfill)
    add_arg("table", choices=["snapshots", "rfm", "locations"])
    add_arg("--since", type=as_date, required=True, help="first date to fill in")
    add_arg(
        "--month-ends",
        action="store_true",
        help="fill in only the last day of each month",
    )

    add_arg = add_command(commands.run_catch_up)
    add_arg("--folder", required=True, help="folder with the full copy and its changes")
    add_arg("--copied-on", type=as_date, required=True, help="date of the full copy")
    add_arg(
        "--curate",
        action="store_true",
        help="also write the raw extract and curated tables of the last day",
    )
    add_arg("--rank-error", **RANK_ERROR_OPTION)

    add_arg = add_command(commands.run_stream, dated=False)
    add_arg("name", choices=commands.STREAMING_JOBS)
    add_arg("--inbox", required=True, help="folder with one subfolder per input table")
    add_arg("--every", help='keep running with this interval, such as "1 minute"')
    add_arg(
        "--full-copy",
        help="for the first start of restatements: folder with the full copy",
    )


def _add_maintenance_commands(add_command: Callable) -> None:
    add_arg = add_command(commands.run_advance, epilog="\n".join(MARTS))
    add_arg(
        "names",
        nargs="*",
        metavar="NAME",
        help="some of the marts below; by default all",
    )
    add_arg("--folder", required=True, help="folder with the change tables")
    add_arg("--rank-error", **RANK_ERROR_OPTION)

    add_command(commands.run_archive, dated=False)("table", choices=SOURCE_TABLES)
    add_arg = add_command(commands.run_restore)
    add_arg("table", choices=SOURCE_TABLES)
    add_arg("--output", required=True, help="the new folder")

    add_arg = add_command(commands.run_erase, dated=False)
    add_arg(
        "--retention-days",
        type=int,
        required=True,
        help="erase customers who have been away for longer",
    )
    add_arg("--rank-error", **RANK_ERROR_OPTION)


def _add_query_commands(add_command: Callable) -> None:
    add_command(commands.run_dashboard)
    report_names = [*commands.REPORTS, *MARTS]
    add_arg = add_command(commands.run_report, epilog="\n".join(report_names))
    add_arg(
        "name",
        choices=report_names,
        metavar="NAME",
        help="one of the reports and marts below",
    )

    add_arg = add_command(commands.run_sql, dated=False)
    add_arg("statement")
    add_arg(
        "--namespace", help="catalog namespace; by default one derived from the root"
    )

    add_arg = add_command(
        commands.run_query, dated=False, rooted=False, epilog=describe_queries()
    )
    add_arg("name", choices=QUERIES, metavar="NAME", help="one of the queries below")
    add_arg("--folder", required=True, help="folder of source tables")
    add_arg(
        "--set", **_key_value_option("a setting of the query, such as as_of=2026-02-28")
    )
    add_arg("--output", help="write the result to this new folder, as Parquet")


def _add_command(
    parsers, run: Callable, dated: bool = True, rooted: bool = True, epilog: str = ""
) -> Callable:
    """Register a subcommand with ``run`` as its handler and return the subparser's ``add_argument`` method."""
    parser = parsers.add_parser(
        run.__name__.removeprefix("run_").replace("_", "-"),
        help=run.__doc__,
        description=run.__doc__,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=run)
    if rooted:
        parser.add_argument("--root", required=True, help="root folder of the lake")
    if dated:
        parser.add_argument(
            "--date",
            type=_run_date,
            required=True,
            help="YYYY-MM-DD, or today for the UTC day",
        )
    return parser.add_argument


def _run_date(text: str) -> date:
    return utc_today() if text == "today" else as_date(text)


def _key_value_option(help_text: str) -> dict:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    return {
        "type": parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": f"{help_text}; repeatable",
    }
