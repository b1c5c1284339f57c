"""Tests for tailing log files across appends and rotations. All log lines are synthetic."""

from collections.abc import Callable
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartspark.sources import byte_ranges
from chartspark.streaming import live_logs
from chartspark.streaming.live_logs import (
    follow_logs,
    read_tailed_lines,
    read_positions,
)


class LogTailHarness:
    """Writes and rotates a single host's log file, and runs the tailing job against it."""

    def __init__(self, spark, tmp_path: Path):
        self.spark = spark
        self.folder = tmp_path / "logs"
        self.output = str(tmp_path / "output")
        self.current = self.folder / "gw [é]+%" / "api.out.log"
        self.current.parent.mkdir(parents=True)

    def append(self, data: bytes) -> None:
        with self.current.open("ab") as log_file:
            log_file.write(data)

    def rotate(self, day: int) -> Path:
        return self.current.rename(
            self.current.with_name(f"api.out-202609{day}T000000.000.log")
        )

    def follow(self, **options) -> list[str]:
        follow_logs(
            self.spark, str(self.folder), self.output, **options
        ).awaitTermination()
        return self.stored()

    def follow_while(self, modify_files: Callable[[], object]) -> list[str]:
        """Run one poll, calling `modify_files` between listing the files and reading them."""

        def modify_then_read(*args):
            patch.undo()
            modify_files()
            return byte_ranges.read_new_lines(*args)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(live_logs, "read_new_lines", modify_then_read)
            return self.follow()

    def stored(self) -> list[str]:
        rows = read_tailed_lines(self.spark, self.output).orderBy("line_seq").collect()
        assert all(
            row[:3] == ("gw [é]+%", "api.out.log", n) for n, row in enumerate(rows, 1)
        )
        return [row.line_text for row in rows]


def make_heartbeat_lines(*seconds: int) -> bytes:
    """Return equal-length log lines that differ only in their leading timestamp."""
    lines = (
        f"[2026-09-10T00:00:{second:02d}.000Z] [INFO] {'alive ' * 20}\n"
        for second in seconds
    )
    return "".join(lines).encode()


@pytest.fixture
def gateway(spark, tmp_path):
    return LogTailHarness(spark, tmp_path)


def test_lines_are_ingested_exactly_once_across_appends_and_rotations(gateway):
    assert gateway.follow(services=["absent"]) == []
    gateway.append("\ufeffa\r\na\ncaf".encode() + "é".encode()[:1])
    assert gateway.follow(range_bytes=5) == ["a", "a"]

    gateway.append("é".encode()[1:] + b"\n")
    oldest_file = gateway.rotate(10)
    gateway.append(b"a\n\n")
    gateway.rotate(11)
    assert gateway.follow() == ["a", "a", "café", "a", ""]

    oldest_file.unlink()
    gateway.append(b"z\n")
    assert gateway.follow(stream="stdout")[4:] == ["", "z"]
    paths_before = set(Path(gateway.output).rglob("*"))
    gateway.follow()
    assert set(Path(gateway.output).rglob("*")) == paths_before


def test_file_rotated_during_poll_is_deferred_with_or_without_replacement(gateway):
    gateway.append(b"a\n")
    assert gateway.follow_while(lambda: gateway.rotate(10)) == []
    gateway.append(b"b\n")
    assert gateway.follow_while(
        lambda: (gateway.rotate(11), gateway.append(b"c\n"))
    ) == ["a"]
    assert gateway.follow() == ["a", "b", "c"]


def test_append_during_poll_never_emits_partial_line(gateway):
    gateway.append("\ufeffa\nh".encode())
    assert gateway.follow_while(lambda: gateway.append(b"e")) == ["a"]
    assert gateway.follow_while(lambda: gateway.append(b"llo\n")) == ["a"]
    assert gateway.follow() == ["a", "hello"]


def test_poll_reads_only_new_bytes_even_after_rotation(spark, gateway):
    gateway.append(b"an old line\n" * 10_000)
    gateway.follow()
    gateway.append(b"unended")
    gateway.rotate(10)
    gateway.append(b"new\n")
    assert gateway.follow()[9_999:] == ["an old line", "unended", "new"]
    assert read_positions(spark, gateway.output).first().bytes_read == len(
        b"unended" + b"new\n"
    )


def test_tailing_starts_from_last_n_lines_and_detects_overwritten_file(gateway):
    gateway.append(b"rotated\n")
    gateway.rotate(10)
    gateway.append(b"a\n" + b"b" * 70_000 + b"\nc\nd")
    assert gateway.follow(last_lines=2) == ["b" * 70_000, "c"]
    gateway.current.write_bytes(b"x\n" + b"y" * 80_000 + b"\nz\n")
    assert gateway.follow(last_lines=2, range_bytes=9_000)[2:] == [
        "x",
        "y" * 80_000,
        "z",
    ]


def test_concurrent_tailing_jobs_do_not_duplicate_lines(gateway):
    gateway.append(b"a\n")
    assert gateway.follow_while(lambda: (gateway.append(b"b\n"), gateway.follow())) == [
        "a",
        "b",
    ]
    gateway.append(b"c\n")
    assert gateway.follow() == ["a", "b", "c"]


def test_offset_of_deleted_file_is_not_reused_for_similar_new_file(gateway):
    gateway.append(make_heartbeat_lines(1, 2))
    gateway.follow()
    gateway.rotate(10).unlink()
    gateway.append(make_heartbeat_lines(3, 4, 5))
    assert gateway.follow() == make_heartbeat_lines(1, 2, 3, 4, 5).decode().splitlines()


def test_file_overwritten_after_range_planning_yields_no_lines(tmp_path):
    path = tmp_path / "api.out.log"
    file_state = {
        "uri": path.as_uri(),
        "offset": 0,
        "head": b"",
        "tail": b"",
        "is_closed": False,
    }
    file_state["size"] = path.write_bytes(make_heartbeat_lines(1, 2))
    ranges = byte_ranges._split_into_ranges(
        file_state | byte_ranges._get_start_position(file_state, None), 100
    )
    path.write_bytes(make_heartbeat_lines(3, 4, 5))
    batches = [
        batch for byte_range in ranges for batch in byte_ranges._read_range(byte_range)
    ]
    assert [batch["line_count"].to_pylist() for batch in batches] == [[None]] * len(
        ranges
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aé\n\r", max_size=12), max_size=5),
    st.integers(1, 9),
    st.booleans(),
)
def test_incremental_reads_match_full_file_for_any_appends_and_range_size(
    tmp_path_factory, appends, range_bytes, has_bom
):
    path = tmp_path_factory.mktemp("log") / "file"
    text = "".join(appends)
    data = ("\ufeff" * has_bom + text).encode()
    actual_lines = []
    path.write_bytes(data)
    file_state = {"uri": path.as_uri(), "offset": 0, "head": b"", "tail": b""}
    for size in [*accumulate(map(len, appends)), None]:
        file_state |= {
            "size": len(data) if size is None else size,
            "is_closed": size is None,
        }
        for byte_range in byte_ranges._split_into_ranges(
            file_state | byte_ranges._get_start_position(file_state, None), range_bytes
        ):
            (range_summary,), lines = (
                batch.to_pylist() for batch in byte_ranges._read_range(byte_range)
            )
            actual_lines += [line["value"].decode() for line in lines]
            file_state |= {
                field: range_summary[field]
                for field in ("offset", "head", "tail")
                if lines
            }
    assert actual_lines == (text.removesuffix("\n").split("\n") if text else [])
