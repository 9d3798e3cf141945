"""Command-line interface: ``python -m wattloom <command>``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wattloom.conventions import SPILL_OVER_MONTHS
from wattloom.jobs.project import Project
from wattloom.plans.catalog import QUERIES
from wattloom.session import build_session
from wattloom.sources.specs import DEFAULT_SPECS, specs_from_json
from wattloom.storage.workspace import store_table

_log = logging.getLogger(__name__)

_MAX_HORIZONTAL_COLUMNS = 13


def _clean_meters(project: Project) -> DataFrame:
    """Write the clean meter datasets and report the counts for each cleaning stage."""
    project.clean_meters()
    return project.cleaning_report()


_PROJECT_COMMANDS = {
    "validate": Project.validate,
    "check": Project.check_quality,
    "clean-meters": _clean_meters,
    "clean-prices": Project.clean_prices,
    "refresh": Project.refresh,
    "watch": Project.watch,
    "import": Project.import_tables,
}


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _parse_assignment(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(f"expected NAME=JSON, not {text}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattloom",
        description="Profile, repair and analyse electricity time series.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    for name, job in _PROJECT_COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        subparser.add_argument(
            "raw_dir", help="raw CSV files, or one subfolder of them per area"
        )
        subparser.add_argument("output_dir")
        subparser.add_argument(
            "--specs", metavar="JSON_FILE", help="dataset specs to use instead"
        )
        subparser.add_argument(
            "--exclude-months",
            type=int,
            nargs="*",
            default=SPILL_OVER_MONTHS,
            metavar="YYYYMM",
        )
        subparser.add_argument(
            "--optional",
            nargs="*",
            default=[],
            metavar="SERIES",
            help="series that may lack files",
        )
    subparsers.choices["watch"].add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep watching, and look this often, as in '1 minute'",
    )

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of input tables."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output-dir", help="store the result and the query's other tables here"
    )
    query_parser.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a parameter of the query, such as top=5 or years=[2025,2026]",
    )
    return parser


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(
        args.master, dict(setting.partition("=")[::2] for setting in args.conf)
    )


def _run_project(args: argparse.Namespace) -> list[DataFrame]:
    specs = specs_from_json(args.specs) if args.specs else DEFAULT_SPECS
    project = Project(
        _create_session(args),
        args.raw_dir,
        args.output_dir,
        specs,
        args.exclude_months,
        args.optional,
    )
    if hidden_count := project.hidden_files().count():
        _log.warning(
            "Files skipped because of a hidden name: %d. Validate lists them.",
            hidden_count,
        )
    options = {"every": args.every} if args.command == "watch" else {}
    result_df = _PROJECT_COMMANDS[args.command](project, **options)
    if args.command == "check":
        return [result_df, project.gap_ranking().orderBy("gap_rank")]
    return [result_df]


def _run_query(args: argparse.Namespace) -> DataFrame:
    query = QUERIES[args.name]
    valid_params = list(inspect.signature(query).parameters)[2:]
    options = dict(args.set)
    if unknown_params := [name for name in options if name not in valid_params]:
        raise ValueError(
            f"{args.name} has no parameter {unknown_params[0]}; it takes {valid_params}"
        )
    if "output_dir" in valid_params:
        options.setdefault("output_dir", args.output_dir)
    result_df = query(_create_session(args), args.data_dir, **options)
    if args.output_dir:
        return store_table(result_df, f"{args.output_dir}/results", args.name)
    return result_df


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{_get_doc_summary(query)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    try:
        results = [_run_query(args)] if args.command == "query" else _run_project(args)
    except (FileNotFoundError, ValueError, AnalysisException) as error:
        print(f"wattloom: {error}", file=sys.stderr)
        return 1
    for result_df in results:
        result_df.show(
            args.show,
            truncate=50,
            vertical=len(result_df.columns) > _MAX_HORIZONTAL_COLUMNS,
        )
    return 0
