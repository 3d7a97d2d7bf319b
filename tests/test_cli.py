"""Tests for the command-line interface."""

import pytest

from hexmill import cli
from tests.support import StreamInputDirectory, make_log_line


def run(spark, *args):
    return cli.run_job(spark, cli.build_parser().parse_args(args))


@pytest.mark.parametrize("job", cli.JOBS)
def test_help_prints_usage_for_every_job(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"usage: hexmill {job}" in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    command = "book-indicators --topic t --output o --horizons 5 10 --run-seconds inf"
    options = cli.build_parser().parse_args(command.split())
    assert (options.horizons, options.run_seconds) == ([5, 10], float("inf"))
    command = "book-publish --updates u --topic t --state s --keyed --no-encode-twice"
    options = cli.build_parser().parse_args(command.split())
    assert (options.keyed, options.encode_twice, len(options.symbols)) == (
        True,
        False,
        10,
    )


def test_runs_batch_streaming_and_show_commands(spark, tmp_path, capsys):
    input_dir = StreamInputDirectory(tmp_path / "logs")
    batch_output = str(tmp_path / "a")
    stream_output = str(tmp_path / "b")
    input_dir.deliver([make_log_line("first.test"), "junk"])
    input_dir.deliver([make_log_line("second.test")])
    run(spark, "log-load", "--logs", input_dir.path, "--output", batch_output)
    run(spark, "show", "--output", batch_output, "--table", "requests")
    stdout = capsys.readouterr().out
    assert "first.test" in stdout and "second.test" in stdout and "junk" not in stdout

    options = (
        "--logs",
        input_dir.path,
        "--output",
        stream_output,
        "--files-per-batch",
        "1",
    )
    assert run(spark, "log-stream-statuses", *options).batches == 2


def test_runs_standard_query_by_name(spark, data_dir, output):
    options = ("--data-dir", data_dir, "--output", output)
    store = run(spark, "query", "--name", "air.city_peak", *options)
    assert store.read("air.city_peak").count() == 1
    with pytest.raises(
        ValueError, match="(?s)no query 'peak'.*air.city_peak: The highest"
    ):
        run(spark, "query", "--name", "peak", *options)
