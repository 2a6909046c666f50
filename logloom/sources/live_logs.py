"""Task-side reading of a live log as a single byte stream across its rotated files.

Rotation renames files, so they are identified by order, size and a fingerprint of their first bytes,
never by name. Offsets are relative to the first byte ever seen, so they remain stable when old files are
compressed or deleted.
"""

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from typing import NamedTuple

from logloom.sources.arrow_files import ArrowPath

_FINGERPRINT_BYTES = 4096
_BLOCK_BYTES = 4 << 20


class LogSegment(NamedTuple):
    """One file of a log, with its start offset in the stream and its uncompressed size when it was listed."""

    path: str
    start: int
    size: int
    fingerprint: bytes

    @property
    def stop(self) -> int:
        return self.start + self.size


def reconcile_segments(
    known_segments: Sequence[LogSegment], files: Sequence[tuple[str, int]]
) -> list[LogSegment]:
    """Assign stream offsets to a log's current ``(path, stored size)`` pairs, given oldest first.

    Files are matched against ``known_segments``, of which only the newest may have grown. New files are appended
    to the stream. An unknown file that precedes a known one is an error, since its offsets are already assigned.
    """
    segments = []
    remaining = list(known_segments)
    first_unknown_path = None
    end_offset = known_segments[-1].stop if known_segments else 0
    for path, stored_size in files:
        file = ArrowPath(path)
        with file.content() as stream:
            head = stream.read(_FINGERPRINT_BYTES)
            candidates = [
                segment
                for segment in remaining
                if segment.fingerprint == _fingerprint(head, segment.size)
            ]
            if not file.is_compressed:
                size = stored_size
            elif len(candidates) == 1 and (
                candidates[0] is not known_segments[-1]
                or ArrowPath(candidates[0].path).is_compressed
            ):
                size = candidates[0].size
            else:
                size = len(head) + sum(
                    map(len, iter(lambda: stream.read(_BLOCK_BYTES), b""))
                )
        matched = next(
            (
                segment
                for segment in candidates
                if size == segment.size
                or (segment is known_segments[-1] and size > segment.size)
            ),
            None,
        )
        if not size:
            continue
        if matched and first_unknown_path:
            raise OSError(
                f"{first_unknown_path} has appeared or changed, but later lines of its log are already collected"
            )
        if matched:
            del remaining[: remaining.index(matched) + 1]
        else:
            first_unknown_path = first_unknown_path or path
        segments.append(
            LogSegment(
                path,
                matched.start if matched else end_offset,
                size,
                _fingerprint(head, size),
            )
        )
        end_offset = max(end_offset, segments[-1].stop)
    return segments


def compute_split_offsets(
    segments: Sequence[LogSegment], start_offset: int, step: int
) -> list[int]:
    """Return the boundaries of splits of about ``step`` bytes that cover the stream from ``start_offset``.

    Compressed files are not split. If the start of a partial line was deleted, the remainder is a separate line.
    """
    offsets, end_offset = [], start_offset
    for segment in (segment for segment in segments if segment.stop > start_offset):
        if segment.start > end_offset:
            offsets = []
        first_offset = max(segment.start, start_offset)
        end_offset = segment.stop
        offsets += (
            [first_offset]
            if ArrowPath(segment.path).is_compressed
            else range(first_offset, segment.stop, step)
        )
    return [*offsets, end_offset]


def read_complete_lines(
    segments: Sequence[LogSegment], start: int, stop: int, at_line_start: bool
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, block)`` for the complete lines that begin in ``[start, stop)``, including line feeds."""
    # The line containing the byte before ``start`` belongs to the previous split.
    position = start if at_line_start else start - 1
    buffer, skip_first_line = b"", not at_line_start
    for block in _read_blocks(segments, position):
        final_newline = block.find(b"\n", max(stop - 1 - position, 0))
        block = block if final_newline < 0 else block[: final_newline + 1]
        position = position + len(block)
        buffer = buffer + block
        if skip_first_line:
            _, newline, buffer = buffer.partition(b"\n")
            skip_first_line = not newline
        offset = position - len(buffer)
        complete_lines, newline, buffer = buffer.rpartition(b"\n")
        if newline:
            yield offset, complete_lines + newline
        if final_newline >= 0:
            return


def _read_blocks(segments: Sequence[LogSegment], position: int) -> Iterator[bytes]:
    """Yield blocks from ``position`` to the end offset recorded at listing, so task retries read the same bytes."""
    for segment in (segment for segment in segments if segment.stop > position):
        with ArrowPath(segment.path).content() as stream:
            block, offset = (
                stream.read(min(segment.size, _FINGERPRINT_BYTES)),
                segment.start,
            )
            if _fingerprint(block, segment.size) != segment.fingerprint:
                raise OSError("it was rotated during this catch-up")
            while block:
                yield block[max(position - offset, 0) :]
                offset += len(block)
                if offset < position and stream.seekable():
                    offset = segment.start + stream.seek(position - segment.start)
                block = stream.read(min(_BLOCK_BYTES, segment.stop - offset))
            if offset < segment.stop:
                raise OSError("it was cut short during this catch-up")


def _fingerprint(head: bytes, size: int) -> bytes:
    return blake2b(head[:size], digest_size=16).digest()
