"""End-to-end CLI tests, from raw files to reports."""

import inspect

import pytest

from tests.builders import (
    RUN_1,
    make_category_json,
    make_list_csv,
    make_row_without_category_name,
)
from tests.compare import collect_sorted_rows
from trendmart.cli import build_parser, inputs, main
from trendmart.cli.commands import JOBS, REPORTS

TOTAL_VIEWS_SQL = "SELECT day_of_week, sum(views) AS views FROM fact_views NATURAL JOIN dim_time GROUP BY 1"
COMMANDS = [[name] for name in JOBS] + [["report", name] for name in REPORTS]


def run_cli(site, *args, **path_options):
    return main(
        [
            *args,
            *(f"--{option}={site.path(name)}" for option, name in path_options.items()),
        ]
    )


def test_scheduled_pipeline_runs_end_to_end(site):
    csv_text = make_list_csv({"views": 5}, {"video_id": "bbbbbbbbbbb", "views": 9})
    site.deliver(
        {
            "SEvideos.csv": csv_text,
            "SE_category_id.json": make_category_json(("10", "Music")),
        }
    )

    exit_codes = [
        run_cli(site, "init", warehouse="warehouse"),
        run_cli(
            site,
            "extract",
            f"--run-date={RUN_1}",
            raw="raw",
            staging="staging",
            quarantine="quarantine",
        ),
        run_cli(
            site,
            "publish",
            f"--run-date={RUN_1}",
            staging="staging",
            published="published",
        ),
        run_cli(site, "load-dimensions", staging="published", warehouse="warehouse"),
        run_cli(
            site,
            "load-facts",
            f"--runs={RUN_1}",
            staging="published",
            warehouse="warehouse",
        ),
        run_cli(site, "validate", warehouse="warehouse"),
        run_cli(
            site,
            "report",
            "daily-top",
            "--places=1",
            warehouse="warehouse",
            output="top",
        ),
        run_cli(
            site,
            "report",
            "sql",
            f"--statement={TOTAL_VIEWS_SQL}",
            warehouse="warehouse",
            output="total",
        ),
    ]

    assert not any(exit_codes)
    top_df = site.spark.read.parquet(site.path("top")).select(
        "video_id", "views", "category_name"
    )
    assert collect_sorted_rows(top_df) == [("bbbbbbbbbbb", 9, "Music")]
    assert collect_sorted_rows(site.spark.read.parquet(site.path("total"))) == [
        ("Tue", 14)
    ]


def test_job_prints_output_table_paths(site, capsys):
    site.stage(make_row_without_category_name())
    site.warehouse()
    assert (
        run_cli(
            site,
            "replay-waiting",
            staging="staging",
            warehouse="warehouse",
            target="out",
        )
        == 0
    )
    assert capsys.readouterr().out.splitlines() == [
        site.path("out/released_rows"),
        site.path("out/waiting_rows"),
    ]


def test_missing_path_returns_nonzero_exit_code(site, caplog):
    assert run_cli(site, "validate", warehouse="nowhere") == 1
    assert "nowhere" in caplog.text


def test_failed_strict_extract_returns_nonzero_exit_code(site, caplog):
    site.deliver({"SE.csv": ""})
    assert run_cli(site, "extract-strictly", raw="raw", staging="staging") == 1
    assert "SE.csv" in caplog.text


@pytest.mark.parametrize("command", COMMANDS, ids=" ".join)
def test_required_options_supply_all_required_arguments(site, capsys, command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command)
    required_flags = (
        capsys.readouterr().err.rpartition("required: ")[2].strip().split(", ")
    )

    date_options = dict.fromkeys(["--cutoff", "--bad-run"], RUN_1)
    args = build_parser().parse_args(
        [
            *command,
            *(f"{flag}={date_options.get(flag, site.root)}" for flag in required_flags),
        ]
    )

    inspect.signature(args.function).bind(
        **inputs.build_kwargs(args.function, site.spark, args)
    )
