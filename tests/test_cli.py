"""Tests for the command-line interface."""

from datetime import datetime, timedelta

import pytest

from opslake import cli
from opslake.clock import AS_OF


def test_options_are_parsed_by_parameter_type():
    arguments = (
        "incidents_opened_since lake --lookback 90 --as-of 2026-06-05T14:00+02:00"
    )
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.lookback, options.as_of) == (
        timedelta(minutes=90),
        datetime(2026, 6, 5, 12),
    )


def test_commands_do_not_default_to_fixed_timestamp():
    assert cli.build_parser().parse_args(["live_kpis", "lake"]).as_of > AS_OF
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["incremental_board_refresh", "lake"])


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.COMMANDS)


def test_prints_report_to_stdout(spark, carrier, capsys):
    cli.main(["triage_queue", carrier, "--statuses", "open", "--limit", "1"], spark)
    stdout = capsys.readouterr().out
    assert "INC-9001" in stdout and "INC-9005" not in stdout


def test_writes_stream_result_to_output_path(spark, carrier, target, tmp_path):
    output = str(tmp_path / "result")
    cli.main(
        ["stream_current_incidents", carrier, "--target", target, "--output", output],
        spark,
    )
    assert spark.read.parquet(output).count() == 5
