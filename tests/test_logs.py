"""Tests for log file parsing and log report options. All log lines are synthetic."""

from datetime import datetime

import pytest

from chartspark.plans.logs.reports import (
    parse_log_folder,
    search_logs_by_time,
    tail_log_files,
)
from chartspark.plans.logs.runs import service_run_history
from tests.support.compare import collect_sorted_column, collect_records
from tests.support.tables import LARGE_SCALE_CONF, settings, write_log

LOG_TIMESTAMP = "[2026-09-07T09:15:03.123Z]"


def test_line_numbers_are_contiguous_across_input_splits(spark, tmp_path):
    lines = [
        "" if n % 7 == 0 else "é" * (n % 50) + "\r." * (n % 2) for n in range(2_000)
    ]
    lines[900] = "longer than a split " * 1_000
    write_log(tmp_path / "gw 1+%" / "api.out.log", "\n".join(lines))
    write_log(tmp_path / "gw2" / "api.out.log", "\r\n".join(lines) + "\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        records = collect_records(
            parse_log_folder(spark, str(tmp_path)).orderBy("host_name", "line_no")
        )
    assert [
        (row["host_name"], row["line_no"], row["line_text"]) for row in records
    ] == [
        (host, line_no, text)
        for host in ("gw 1+%", "gw2")
        for line_no, text in enumerate(lines, 1)
    ]


def test_log_lines_are_parsed_into_columns(spark, tmp_path):
    text = f"{LOG_TIMESTAMP} [ERROR]  boom \n{LOG_TIMESTAMP} [DEBUG] x\n at y\n"
    write_log(tmp_path / "gw" / "mcp.err-1.log", text)
    parsed_df = parse_log_folder(spark, str(tmp_path)).orderBy("line_no")
    expected_ts = datetime(2026, 9, 7, 9, 15, 3, 123000)
    assert parsed_df[
        "service", "log_stream", "ts_utc", "log_level", "message"
    ].collect() == [
        ("mcp", "stderr", expected_ts, "ERROR", " boom "),
        ("mcp", "stderr", expected_ts, None, f"{LOG_TIMESTAMP} [DEBUG] x"),
        ("mcp", "stderr", None, None, " at y"),
    ]


@pytest.mark.parametrize(
    ("services", "stream", "chosen"),
    [
        (["api"], "both", ["api.err.log", "api.out-1.log", "api.out.log"]),
        (["api", "mcp"], "stdout", ["api.out-1.log", "api.out.log"]),
        (None, "stderr", ["api.err.log", "mcp.err.log"]),
        (["billing", "a*"], "both", []),
    ],
)
def test_filters_match_for_file_and_table_sources(
    spark, tmp_path, hospital_of, services, stream, chosen
):
    file_names = [
        "api.out.log",
        "api.out-1.log",
        "api.err.log",
        "mcp.err.log",
        "apis.v2.err.log",
    ]
    for file_name in file_names:
        write_log(tmp_path / "logs" / "gw" / file_name, "x\n")
    from_files_df = tail_log_files(
        spark, str(tmp_path / "logs"), 5, services, stream, from_files=True
    )
    assert collect_sorted_column(from_files_df, "file_name") == chosen

    lines = [
        {"host_name": "gw", "file_name": n, "line_no": 1, "line_text": "x"}
        for n in file_names
    ]
    from_table_df = tail_log_files(
        spark, hospital_of(service_logs=lines), 5, services, stream
    )
    assert collect_sorted_column(from_table_df, "file_name") == chosen


@pytest.mark.parametrize(
    ("start", "end", "zone", "is_found"),
    [
        ("2026-09-07 09:00", "2026-09-07 10:00", "UTC", True),
        ("2026-09-07 09:00", "2026-09-07 10:00", "Asia/Jakarta", False),
        ("2026-09-07 16:15:03.123", "2026-09-07 16:15:03.123", "Asia/Jakarta", True),
        ("2026-09-07 23:15:03.123", None, "Pacific/Kiritimati", True),
        (None, "2026-09-07 09:15:03.122", "UTC", False),
        (None, None, "UTC", True),
        ("0001-01-01", "9999-12-31", "UTC", True),
    ],
)
def test_time_bounds_are_timezone_aware_inclusive_and_optional(
    spark, hospital_of, start, end, zone, is_found
):
    lines = [
        {
            "host_name": "gw",
            "file_name": "api.out.log",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate([LOG_TIMESTAMP, "no stamp"])
    ]
    result_df = search_logs_by_time(
        spark, hospital_of(service_logs=lines), start, end, zone
    )
    assert collect_sorted_column(result_df, "line_text") == [LOG_TIMESTAMP] * is_found


def test_service_runs_are_split_at_distinct_start_times_across_files(
    spark, hospital_of
):
    events = [
        (1, "ERROR", "early"),
        (2, "ERROR", "at start"),
        *[(2, "INFO", "ready on 80")] * 2,
    ]
    events += [
        (5, "INFO", "ready on 80"),
        (3, "WARN", "ready on 80"),
        (4, "INFO", " ready on 80"),
    ]
    events += [
        (6, "INFO", "ready on 81"),
        (7, "ERROR", "z"),
        (7, "ERROR", "last "),
        (8, "BAD", ""),
    ]
    lines = [
        {
            "host_name": "gw",
            "file_name": "api.err.log" if level == "ERROR" else "api.out.log",
            "line_no": line_no,
            "line_text": f"[2026-09-05T00:00:0{second}.000Z] [{level}] {message}",
        }
        for line_no, (second, level, message) in enumerate(events)
    ]
    source = hospital_of(service_logs=lines)
    with settings(spark, LARGE_SCALE_CONF):
        runs = service_run_history(spark, source).orderBy("run_no").collect()
    seconds = [[ts and ts.second for ts in run[3:6]] for run in runs]
    assert seconds == [[None, 2, 1], [2, 5, 4], [5, 6, 5], [6, None, 7]]
    expected_summaries = [
        (1, 1, "early"),
        (5, 1, "at start"),
        (1, 0, None),
        (3, 2, "last "),
    ]
    assert [run[6:] for run in runs] == expected_summaries
