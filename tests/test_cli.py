"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from modelyard.cli import discover_commands, main
from modelyard.sources.releases import get_latest_release
from tests.helpers import make_raw_df, to_sorted_rows, write_tables


@pytest.mark.parametrize("name", [None, *discover_commands()])
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"] if name else ["--help"])
    assert "usage: modelyard" in capsys.readouterr().out


def test_query_result_is_saved_as_parquet(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path / "raw", essays=[(1, "Hi, there!", 0)])
    main(["clean-text", "--data-dir", input_dir, "--save", f"{tmp_path}/cleaned"])
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/cleaned")) == [
        (1, "hi there")
    ]


def test_job_resolves_table_paths_and_function_references(spark, tmp_path, capsys):
    # The request is synthetic test data.
    input_dir = write_tables(
        spark,
        tmp_path,
        tool_requests=[(1, "search", None, "tides", None, [("a", "b", "c")])],
    )
    input_args = [
        "--requests",
        f"{input_dir}/tool_requests.parquet",
        "--service",
        "operator:concat",
    ]
    main(["run-research-summary", *input_args, "--output-dir", f"{tmp_path}/out"])
    [row] = get_latest_release(spark, f"{tmp_path}/out").read("answers").collect()
    assert row.answer.endswith(row.prompt) and "a: b (c)" in capsys.readouterr().out


def test_streaming_job_reads_input_directory(spark, tmp_path, capsys):
    # The message is synthetic test data.
    messages = make_raw_df(
        spark,
        "mail_messages",
        [("1", "a@post.example", datetime(2024, 1, 1), ["UNREAD"])],
    )
    messages.write.parquet(f"{tmp_path}/feed")
    main(
        [
            "poll-inbox",
            "--messages",
            f"{tmp_path}/feed",
            "--state-dir",
            f"{tmp_path}/state",
            "--run-no",
            "7",
        ]
    )
    assert "No Subject" in capsys.readouterr().out
