"""Check that streaming results match batch results across arrival orders, restarts and replays."""

from pathlib import Path

import pytest
from chartspark.streaming import logs
from tests.support.compare import collect_sorted_column
from tests.support.odd_hospital import generate_edge_case_tables
from tests.support.tables import write_log, write_table

EDGE_CASE_TABLES = generate_edge_case_tables(seed=1)


def delete_last_commit(output: str) -> None:
    """Delete the last checkpoint commit to simulate a crash after a batch write, forcing a replay."""
    commits_dir = Path(output, "progress", "commits")
    last_batch_id = max(
        commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
    ).name
    for file in [
        *commits_dir.glob(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        file.unlink()


@pytest.mark.parametrize(("stream", "copies"), [("both", 2), ("stderr", 1)])
def test_shipped_log_lines_are_ingested_exactly_once(
    spark, tmp_path, output, stream, copies
):
    log_dir = tmp_path / "logs"
    for name in ("api.err-1.log", "api.out-1.log"):
        write_log(log_dir / "gw" / name, "same\r\nsame\n\n")
        logs.load_shipped_logs(
            spark, str(log_dir), output, stream=stream
        ).awaitTermination()
        delete_last_commit(output)
    lines_df = logs.read_shipped_lines(spark, output)
    assert collect_sorted_column(lines_df, "line_text") == sorted(
        ["same", "same", ""] * copies
    )
    assert set(collect_sorted_column(lines_df, "host_name")) == {"gw"}
