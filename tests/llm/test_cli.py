"""Tests for the corpus query CLI."""

import pytest

from opslake.llm.cli import COMMANDS, run_command
from opslake.llm.token_files import read_token_files


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        run_command(COMMANDS, ["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in COMMANDS)


def test_command_writes_all_result_rows(spark, data_dir, target):
    folder = data_dir / "sf0.001"
    run_command(COMMANDS, ["secret_spans", str(folder), "--output", target], spark)
    documents = spark.read.parquet(str(folder / "documents.parquet"))
    assert spark.read.parquet(target).count() == documents.count()


def test_token_files_are_written_to_target(spark, data_dir, target):
    folder = data_dir / "sf0.001"
    run_command(COMMANDS, ["token_files", str(folder), "--target", target], spark)
    documents = spark.read.parquet(str(folder / "documents.parquet"))
    assert read_token_files(spark, target).count() == documents.count()
