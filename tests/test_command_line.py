"""Test the command-line interface."""

import pytest

from dealdesk import __main__ as command_line
from dealdesk.catalog import jobs


def test_cli_options_are_passed_as_job_parameters(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["preview_deals", small_dir, "--rows", "3", "--result", str(tmp_path / "first")]
    )
    assert spark.read.parquet(str(tmp_path / "first")).count() == 3
    command_line.main(["model_input_rejects", small_dir, "--output-dir", str(tmp_path)])
    assert (tmp_path / "rejected_deals").is_dir()


def test_missing_table_exits_with_error_message(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    with pytest.raises(SystemExit, match="has no table deals"):
        command_line.main(["preview_deals", str(tmp_path)])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())
