"""Test the command-line interface."""

from datetime import UTC, date, datetime

import pytest

from tests.building import bars, chart, make_response, write_inputs
from tests.landing import list_data_files
from tidegauge import cli
from tidegauge.defaults import RUN_DATE_VARIABLE
from tidegauge.jobs import get_all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in get_all_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_options_are_typed_and_run_date_defaults_to_today(monkeypatch):
    monkeypatch.delenv(RUN_DATE_VARIABLE)
    before = datetime.now(UTC).date()
    arguments = ["extend_indicators", "--source", "landed", "--since", "2025-01-02"]
    options = cli.build_parser().parse_args(arguments)
    assert options.since == date(2025, 1, 2)
    assert cli.build_parser().parse_args(
        "ema --source x --spans 5 8".split()
    ).spans == [5, 8]
    assert before <= options.as_of <= datetime.now(UTC).date()


def test_reports_are_printed_as_text(tiny_sample, output, capsys):
    path_args = ["--source", tiny_sample, "--output", output]
    assert (
        cli.main(
            ["indicator_report", *path_args, "--as-of", "2025-09-17", "--show", "2"]
        )
        == 0
    )
    assert capsys.readouterr().out.count("Technical Analysis Report\n") == 2


def test_save_to_writes_result_as_parquet(spark, tiny_sample, output):
    assert cli.main(["latest_quote", "--source", tiny_sample, "--save-to", output]) == 0
    assert spark.read.parquet(output).filter("series = 'btc'").count() == 1


def test_refresh_exits_with_error_when_jobs_fail(tmp_path, output):
    assert (
        cli.main(
            ["daily_refresh", "--source", str(tmp_path / "none"), "--output", output]
        )
        == 1
    )


def test_reports_show_price_from_latest_refresh(tmp_path, output, capsys):
    new_responses = [
        make_response(1, chart([("2025-09-16", 7.0), ("2025-09-17", 4321.5)]))
    ]
    source = write_inputs(
        tmp_path / "in", daily_prices=bars("aaa", [1.0]), chart_payloads=new_responses
    )
    assert cli.main(["daily_refresh", "--source", source, "--output", output]) == 0
    files_after_refresh = list_data_files(output)
    for job in ("indicator_report", "indicator_panel", "price_change"):
        output_args = ["--output", output] if job != "price_change" else []
        assert cli.main([job, "--source", output, *output_args]) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("Closing Price: $4,321.50", "|2164.25|", "|4314.5")
    )
    assert all(
        "report_history" in path.parts
        for path in list_data_files(output) ^ files_after_refresh
    )


def test_rejects_database_option_without_persistent_catalog(empty, caplog):
    assert cli.main(["daily_refresh", "--source", empty, "--database", "signals"]) == 2
    assert "needs a catalog that outlives" in caplog.text
