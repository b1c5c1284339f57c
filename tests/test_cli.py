"""Tests for the command-line interface."""

import json

import pytest

from chartspark.cli import main
from chartspark.jobs import JOBS
from chartspark.sources.outputs import Output
from chartspark.streaming.live_logs import read_tailed_lines
from tests.support.compare import collect_sorted_column
from tests.support.tables import CANCELLED, visit, write_log


def test_every_job_has_help(capsys):
    for args in (["--help"], *([job.__name__, "--help"] for job in JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            main(args)
        assert exc_info.value.code == 0
    assert "--last-visit-id" in capsys.readouterr().out


def test_json_filter_results_are_printed_or_written(spark, hospital_of, output, capsys):
    source = hospital_of(visits=[visit(1), visit(2)])
    where = '{"field": "visit_id", "operator": ">", "value": 1}'
    args = [
        "filter_table",
        "--source",
        source,
        "--relation",
        "visits",
        "--where",
        where,
    ]
    main(args, spark)
    assert json.loads(capsys.readouterr().out)["visit_id"] == 2

    main([*args, "--output", output], spark)
    assert capsys.readouterr().out == ""
    assert collect_sorted_column(
        Output.under(spark, output, "filter_table").read(), "visit_id"
    ) == [2]


def test_empty_page_prints_next_cursor(spark, hospital_of, capsys):
    source = hospital_of(visits=[visit(5, gc_visit_status=CANCELLED), visit(6)])
    main(["extract_page", "--source", source, "--limit", "1"], spark)
    assert capsys.readouterr().out == "next cursor: 5\n"


def test_streaming_job_processes_available_data_and_stops(spark, tmp_path, output):
    write_log(tmp_path / "logs" / "gw" / "api.out.log", "a made-up line\n")
    options = [f"--folder={tmp_path}/logs", f"--output={output}", "--services=api"]
    main(["follow_logs", *options], spark)
    assert read_tailed_lines(spark, output).count() == 1


def test_invalid_argument_exits_with_usage_error(spark, odd, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["patient_history_v1", "--source", odd, "--mrn", "", "--name", ""], spark)
    assert exc_info.value.code == 2
    assert "give an mrn or a name" in capsys.readouterr().err
