"""Command-line interface that exposes every job and report as a schedulable command.

Each command wraps a library function. Its docstring provides the help text and its parameter names determine
the options, so a new job only needs an entry in :mod:`trendmart.cli.commands`.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trendmart.cli import inputs
from trendmart.cli.commands import JOBS, REPORTS
from trendmart.plans.extract import BrokenFileError
from trendmart.quality.integrity import IntegrityError
from trendmart.runtime import session_builder
from trendmart.sources.table import Table
from trendmart.sources.writers import WarehouseBusyError

log = logging.getLogger(__name__)

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code.

    Returns 0 on success, or 1 for an invalid path or SQL statement, a malformed file, an integrity violation
    or a busy warehouse.
    """
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trendmart").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"trendmart {args.command}").getOrCreate()
    )
    try:
        _output_result(
            args.function(**inputs.build_kwargs(args.function, spark, args)),
            args.output,
        )
    except (
        AnalysisException,
        BrokenFileError,
        IntegrityError,
        WarehouseBusyError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job and the reports nested under ``report``."""
    parser = argparse.ArgumentParser(
        "trendmart", description="From trending-video lists to a star schema."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in JOBS.items():
        _add_command(
            subparsers.add_parser,
            name,
            job,
            gives_rows=job.__annotations__["return"] == "DataFrame",
        )
    report_parser = subparsers.add_parser(
        "report", help="Checks, analyses and models, which only read their input."
    )
    report_subparsers = report_parser.add_subparsers(metavar="REPORT", required=True)
    for name, function in REPORTS.items():
        _add_command(report_subparsers.add_parser, name, function, gives_rows=True)
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    function: Callable,
    gives_rows: bool,
) -> None:
    help_text = re.sub(r":(?:func|class):|`", "", inspect.getdoc(function))
    parser = add_parser(
        name,
        help=help_text.partition("\n")[0],
        description=help_text,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(function=function, output=None)
    inputs.add_options(parser, function)
    if gives_rows:
        parser.add_argument(
            "--output",
            metavar="URI",
            help="a new folder for the rows as Parquet (default: preview)",
        )


def _output_result(result: object, output_path: str | None) -> None:
    df = result if isinstance(result, DataFrame) else getattr(result, "rows", None)
    if df is not None and output_path:
        df.write.parquet(output_path)
    elif df is not None:
        df.show(PREVIEW_ROWS, truncate=40)
    elif isinstance(result, Table):
        print(result.path)
    elif isinstance(result, tuple):
        for item in result:
            _output_result(item, output_path)
    elif result is not None:
        print(result)
