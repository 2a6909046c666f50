"""Tests for watched directories and tailed logs: late-arriving files, appends, rotation, interruptions and reruns."""

import gzip
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.sources import live_logs
from logloom.sources.live_logs import (
    compute_split_offsets,
    reconcile_segments,
    read_complete_lines,
)
from tests.builders import collect_sorted

# Pairs of (text appended between two incremental reads, whether the log was rotated before the append).
WRITES = st.lists(st.tuples(st.text("a\r\n", max_size=9), st.booleans()), max_size=8)


@pytest.fixture
def logs(tmp_path) -> Path:
    (tmp_path / "logs").mkdir()
    return tmp_path / "logs"


def write(path: Path, text: str) -> None:
    with path.open("ab") as file:
        file.write(text.encode())


def lines_with_offsets(text: str) -> list[tuple[int, str]]:
    lines = text.split("\n")[:-1]
    return list(
        zip(
            accumulate((len(line.encode()) + 1 for line in lines), initial=0),
            lines,
            strict=False,
        )
    )


def listed(*paths: Path) -> list[tuple[str, int]]:
    return [(f"file:{path}", path.stat().st_size) for path in paths]


@settings(deadline=None)
@given(WRITES, st.integers(1, 9), st.integers(1, 5))
def test_reads_complete_lines_exactly_once_across_appends_and_rotations(
    tmp_path_factory, writes, split_bytes, block_bytes
):
    log_dir = tmp_path_factory.mktemp("live")
    generation = 0
    segments = []
    collected = b""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(live_logs, "_BLOCK_BYTES", block_bytes)
        patch.setattr(live_logs, "_FINGERPRINT_BYTES", 2)
        for text, rotated in writes:
            generation += rotated
            write(log_dir / str(generation), text)
            segments = reconcile_segments(segments, listed(*sorted(log_dir.iterdir())))
            for split_index, (start, stop) in enumerate(
                pairwise(compute_split_offsets(segments, len(collected), split_bytes))
            ):
                for offset, lines in read_complete_lines(
                    segments, start, stop, split_index == 0
                ):
                    assert offset == len(collected) and lines.endswith(b"\n")
                    collected += lines
    assert collected.decode() == "".join(
        "".join(text for text, _ in writes).rpartition("\n")[:2]
    )


def test_out_of_order_or_overwritten_file_raises(logs):
    write(logs / "a.log", "first\n")
    segments = reconcile_segments([], listed(logs / "a.log"))
    write(logs / "restored.log", "older\n")
    with pytest.raises(OSError, match="restored.log"):
        reconcile_segments(segments, listed(logs / "restored.log", logs / "a.log"))
    (logs / "a.log").write_text("other\n")
    with pytest.raises(OSError, match="a.log: it was rotated"):
        list(read_complete_lines(segments, 0, 6, True))


def test_incremental_read_scans_only_file_head_and_appended_bytes(logs):
    def get_bytes_read() -> int:
        return int(Path("/proc/self/io").read_text().split()[1])

    if not Path("/proc/self/io").exists():
        pytest.skip("this system does not count what a process reads")
    write(logs / "a.log", "old line\n" * 1_000_000)
    known_segments = reconcile_segments([], listed(logs / "a.log"))
    write(logs / "a.log", "new line\n")
    bytes_before = get_bytes_read()
    segments = reconcile_segments(known_segments, listed(logs / "a.log"))
    assert list(
        read_complete_lines(
            segments, *compute_split_offsets(segments, 9_000_000, 1 << 27), True
        )
    ) == [(9_000_000, b"new line\n")]
    assert get_bytes_read() - bytes_before < 20_000
