"""Map CLI options to library function arguments by parameter name."""

from __future__ import annotations

import datetime as dt
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from trendmart.schemas import FACT_KEY_WITH_COUNTRY, FACT_VIEWS, LOAD_JOURNAL_SCHEMA
from trendmart.sources.list_files import DEFAULT_FORMAT, ListFormat
from trendmart.sources.raw import RawArchive, RawFolder, RawSource
from trendmart.sources.staging import StagingArea
from trendmart.sources.warehouse import Warehouse

_DATE = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_SWITCH = {"action": "store_true"}
_FOLDER = {"required": True, "metavar": "URI"}

_OPTIONS: dict[str, dict[str, Any]] = {
    "--raw": {**_FOLDER, "help": "the folder of list files and category documents"},
    "--packed": {
        **_SWITCH,
        "help": "--raw is an archive, as written by the command pack",
    },
    "--run-date": {
        **_DATE,
        "help": "the date of this run (default: today; streamed or packed files have their own)",
    },
    "--encodings": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "what to try after UTF-8 (default: ISO-8859-1)",
    },
    "--detect-encoding": {
        **_SWITCH,
        "help": "recognise Japanese files and slightly damaged UTF-8",
    },
    "--keep-missing-tokens": {
        **_SWITCH,
        "help": "read cells such as NA and None as text; only empty ones are null",
    },
    "--files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "split what has arrived into batches of N files",
    },
    "--staging": {**_FOLDER, "help": "the staging area, or a published copy of it"},
    "--runs": {
        **_DATE,
        "nargs": "+",
        "help": "read only these run dates of the staging area",
    },
    "--published": {**_FOLDER, "help": "the shared prefix that the loads read"},
    "--warehouse": {**_FOLDER, "help": "the folder of the warehouse's tables"},
    "--country-in-key": {
        **_SWITCH,
        "help": "this warehouse keeps one fact per video, day and country",
    },
    "--source": {**_FOLDER, "help": "the warehouse to take rows from"},
    "--loaded-at": {
        "type": dt.datetime.fromisoformat,
        "metavar": "TIME",
        "help": "the stamp for new channels",
    },
    "--quarantine": {**_FOLDER, "help": "where broken files are set aside"},
    "--progress": {
        **_FOLDER,
        "help": "the stream's checkpoint; give the same one at every start",
    },
    "--statement": {
        "required": True,
        "metavar": "SQL",
        "help": "a query in Spark's SQL",
    },
    "--archive": {**_FOLDER, "help": "the folder that gets the old facts"},
    "--cutoff": {**_DATE, "required": True, "help": "the first day whose facts stay"},
    "--journal": {
        **_FOLDER,
        "help": "the Parquet table in which the loads logged their rows",
    },
    "--bad-run": {
        **_DATE,
        "required": True,
        "help": "the date of the run to take back",
    },
    "--target": {**_FOLDER, "help": "the folder that gets the job's tables"},
}


@dataclass(frozen=True)
class _InputSpec:
    options: tuple[str, ...]
    build: Callable[[SparkSession, Namespace], object]


def _build_raw_folder(spark: SparkSession, args: Namespace) -> RawFolder:
    return RawFolder(spark, args.raw, args.run_date)


def _build_raw_source(spark: SparkSession, args: Namespace) -> RawSource:
    return (
        RawArchive.at(spark, args.raw, args.run_date)
        if args.packed
        else _build_raw_folder(spark, args)
    )


def _build_list_format(_: SparkSession, args: Namespace) -> ListFormat:
    return ListFormat(
        fallback_encodings=tuple(args.encodings or DEFAULT_FORMAT.fallback_encodings),
        detect_encoding=args.detect_encoding,
        missing_tokens=(
            ("",) if args.keep_missing_tokens else DEFAULT_FORMAT.missing_tokens
        ),
    )


def _build_staging_area(spark: SparkSession, args: Namespace) -> StagingArea:
    return StagingArea(spark, args.staging, runs=args.runs)


def _build_warehouse(
    spark: SparkSession, args: Namespace, root: str | None = None
) -> Warehouse:
    return Warehouse.at(
        spark,
        root or args.warehouse,
        FACT_KEY_WITH_COUNTRY if args.country_in_key else FACT_VIEWS.key,
    )


def _to_flag(param_name: str) -> str:
    return "--" + param_name.replace("_", "-")


def _make_passthrough_input(param_name: str) -> _InputSpec:
    return _InputSpec(
        (_to_flag(param_name),), lambda _, args: getattr(args, param_name)
    )


_RAW_OPTIONS = ("--raw", "--packed", "--run-date")
_STAGING_OPTIONS = ("--staging", "--runs")
_PASSTHROUGH_PARAMS = (
    "quarantine",
    "progress",
    "target",
    "statement",
    "loaded_at",
    "files_per_batch",
)
_REMOVAL_PARAMS = ("archive", "cutoff", "bad_run")

_INPUTS = {
    "raw": _InputSpec(_RAW_OPTIONS, _build_raw_source),
    "folder": _InputSpec(("--raw", "--run-date"), _build_raw_folder),
    "files": _InputSpec(
        _RAW_OPTIONS, lambda spark, args: _build_raw_source(spark, args).lists()
    ),
    "documents": _InputSpec(
        _RAW_OPTIONS, lambda spark, args: _build_raw_source(spark, args).documents()
    ),
    "list_format": _InputSpec(
        ("--encodings", "--detect-encoding", "--keep-missing-tokens"),
        _build_list_format,
    ),
    "staging": _InputSpec(_STAGING_OPTIONS, _build_staging_area),
    "staged": _InputSpec(
        _STAGING_OPTIONS, lambda spark, args: _build_staging_area(spark, args).read()
    ),
    "published": _InputSpec(
        ("--published",), lambda spark, args: StagingArea(spark, args.published)
    ),
    "run_dates": _InputSpec(
        ("--run-date", "--runs"),
        lambda _, args: args.runs or [args.run_date or dt.date.today()],
    ),
    "warehouse": _InputSpec(("--warehouse", "--country-in-key"), _build_warehouse),
    "source": _InputSpec(
        ("--source", "--country-in-key"),
        lambda spark, args: _build_warehouse(spark, args, args.source),
    ),
    "journal": _InputSpec(
        ("--journal",),
        lambda spark, args: spark.read.schema(LOAD_JOURNAL_SCHEMA).parquet(
            args.journal
        ),
    ),
    **{
        name: _make_passthrough_input(name)
        for name in (*_PASSTHROUGH_PARAMS, *_REMOVAL_PARAMS)
    },
}


def add_options(parser: ArgumentParser, function: Callable) -> None:
    """Add options to ``parser`` for the function's inputs and its numeric or boolean tuning parameters."""
    flags = dict.fromkeys(
        flag for spec in _get_input_specs(function).values() for flag in spec.options
    )
    if "raw" in _get_input_specs(function):
        # Jobs that read raw files populate the staging area, so the --runs filter does not apply.
        del flags["--runs"]
        parser.set_defaults(runs=None)
    for flag in flags:
        parser.add_argument(flag, **_OPTIONS[flag])
    for name, default in _get_tuning_defaults(function).items():
        numeric_option = {
            "type": type(default),
            "default": default,
            "metavar": "N",
            "help": f"default: {default}",
        }
        parser.add_argument(
            _to_flag(name), **(_SWITCH if default is False else numeric_option)
        )


def build_kwargs(
    function: Callable, spark: SparkSession, args: Namespace
) -> dict[str, object]:
    """Build the keyword arguments for ``function`` from the options registered by :func:`add_options`."""
    tuning_kwargs = {
        name: getattr(args, name) for name in _get_tuning_defaults(function)
    }
    return tuning_kwargs | {
        name: spec.build(spark, args)
        for name, spec in _get_input_specs(function).items()
    }


def _get_input_specs(function: Callable) -> dict[str, _InputSpec]:
    return {
        name: _INPUTS[name]
        for name in inspect.signature(function).parameters
        if name in _INPUTS
    }


def _get_tuning_defaults(function: Callable) -> dict[str, float]:
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if isinstance(default, (int, float))
    }
