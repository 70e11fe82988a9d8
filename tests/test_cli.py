from datetime import UTC, datetime, timedelta
from importlib import resources

import pytest

from tests.support.compare import collect_values
from tidegauge import cli
from tidegauge.sources.landed import EDGE_REQUESTS, SPANS, TOPIC_RECORDS
from tidegauge.tables import Warehouse


def test_query_accepts_options_and_writes_result(spark, data_dir, tmp_path):
    output = str(tmp_path / "result")
    query_args = [
        "query",
        "flight_hex_cells",
        "--data-dir",
        data_dir,
        "--resolution",
        "2",
    ]
    cli.main(["--output", output, *query_args])
    assert {
        cell >> 56
        for cell in collect_values(spark.read.parquet(output), "cell")
        if cell
    } == {2}


@pytest.mark.parametrize("query", ["span_volume", "flow_operation_throughput"])
def test_query_filters_by_time_range(spark, data_dir, tmp_path, query):
    output = str(tmp_path / "result")
    range_args = ["--since", "2025-03-09", "--until", "2025-03-09 23:59"]
    cli.main(["--output", output, "query", query, "--data-dir", data_dir, *range_args])
    assert {
        window.day
        for window in collect_values(spark.read.parquet(output), "time_window")
    } == {9}


def test_query_now_option_defaults_to_current_time():
    command = ["query", "game_activity", "--data-dir", "anywhere"]
    assert datetime.now(UTC) - cli.build_parser().parse_args(command).now < timedelta(
        minutes=1
    )
    assert (
        cli.build_parser().parse_args([*command, "--now", "2025-03-11"]).now
        == "2025-03-11"
    )


def test_streaming_job_processes_available_data_and_stops(spark, data_dir, tmp_path):
    path_args = [
        "--source",
        SPANS.location(data_dir),
        "--destination",
        str(tmp_path / "tables"),
    ]
    path_args += ["--checkpoint", str(tmp_path / "state")]
    cli.main(["job", "start_span_flow", *path_args, "--rollup", "token_usage"])
    assert Warehouse(spark, tmp_path / "tables").read("token_usage").count() > 0


def test_log_spec_is_read_from_file(spark, data_dir, tmp_path):
    spec_path = str(resources.files("tidegauge.plans") / "access_lines.yaml")
    path_args = [
        "--source",
        TOPIC_RECORDS.location(data_dir),
        "--destination",
        str(tmp_path),
    ]
    cli.main(
        [
            "job",
            "load_parsed_logs",
            *path_args,
            "--spec",
            spec_path,
            "--topic",
            "common_access",
        ]
    )
    stored_count = sum(
        table.read().count() for table in Warehouse(spark, tmp_path).tables()
    )
    assert (
        stored_count
        == TOPIC_RECORDS.load(spark, data_dir, topic="common_access").count()
    )


def test_maintenance_job_accepts_table_path(spark, data_dir, tmp_path, capsys):
    path_args = [
        "--source",
        EDGE_REQUESTS.location(data_dir),
        "--destination",
        str(tmp_path),
    ]
    cli.main(["job", "load_edge_events", *path_args])
    table_path = f"{tmp_path}/edge_events"
    cli.main(["job", "enforce_retention", "--table", table_path, "--now", "2030-01-01"])
    assert "expired_rows" in capsys.readouterr().out
    assert Warehouse(spark, tmp_path).read("edge_events").count() == 0


@pytest.mark.parametrize(
    "command",
    [["job"], ["query"], ["job", "relabel_and_forward"]],
)
def test_help_is_available(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: tidegauge" in capsys.readouterr().out
