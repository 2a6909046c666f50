"""Exact substring deduplication using a sparse suffix array.

A byte is a duplicate if it lies in a window of ``min_length`` bytes that also occurs elsewhere. All such
bytes lie in left-maximal matches, so only the suffixes that start those matches need to be sorted.
The matches are found in three steps:

1. Select a content-defined anchor for every window, so that equal windows select the same one. An anchor
   whose leading bytes occur only once in the corpus cannot be part of a match.
2. Read the texts backward from the remaining anchors and sort them. Each position where two of them
   diverge is a candidate match start.
3. Sort the suffixes at those positions. Each is a duplicate for the length of its longest common prefix.

Hashes are only used to select the suffixes to sort. Removal is decided by comparing the actual bytes.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from logloom.functions.sql import extend, literals, named_columns
from logloom.llm.batches import slice_bounds, split_batches, spread
from logloom.llm.columns import restored, with_working_columns
from logloom.llm.suffix_sort import find_shared_prefixes
from logloom.operators.joins import null_safe_join
from logloom.sources.scratch import Workspace, materialize
from logloom.tasks import Batches, Columns, map_partitions

_WINDOWS_PER_BLOCK = 1 << 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = np.uint64(0xFFFFFFFF)
_DIGEST = "unhex(sha2(coalesce(text, ''), 256))"
_SPANS = "collect_list(struct(start, stop))"


def find_duplicate_spans(
    docs: DataFrame, lengths: Mapping[str, int], task_suffixes: int = 50_000
) -> DataFrame:
    """Return ``digest`` (SHA-256) and one span column per entry of ``lengths`` for each text with duplicate bytes.

    Each column lists, in order, the maximal byte ranges covered by duplicate windows of its length. A span
    ``(start, stop)`` is a half-open range of zero-based UTF-8 byte offsets. All lengths share one suffix array.
    """
    min_length = min(lengths.values())
    max_length = max(lengths.values())
    if min_length < 1:
        raise ValueError(f"a passage must be at least one byte long, not {min_length}")
    anchor_length = max(1, min_length // 4)
    texts = spread(docs).filter(f"octet_length(text) >= {min_length}")
    texts = texts.select(
        *named_columns(doc_id="bigint(doc_id)", digest=_DIGEST, data="binary(text)")
    )
    with Workspace() as workspace:
        with Workspace() as search_workspace:
            anchors = _find_duplicate_anchors(
                texts, min_length, max_length, anchor_length, search_workspace
            )
            # Exact duplicates match in full. Sort only one copy, and only to find matches with other texts.
            exact_duplicates = workspace.table(
                anchors.filter("copies > 1").select("digest", "size")
            )
            shared_anchors = anchors.select("doc_id", "digest", "spans").filter(
                "spans IS NOT NULL"
            )
            anchored_texts = null_safe_join(
                texts, shared_anchors.hint("merge"), ["doc_id", "digest"]
            ).select("digest", "data", "spans")
            candidates = search_workspace.table(
                anchored_texts.withColumn("row", F.monotonically_increasing_id())
            )
            backward_matches = find_shared_prefixes(
                candidates, anchor_length, backward=True, task_suffixes=task_suffixes
            )
            # Extend each suffix to the end of the last window that could have selected its anchor.
            suffix_spans = search_workspace.table(
                backward_matches.repartition("row")
                .selectExpr("row", "stop", "explode(lengths) AS shared")
                .groupBy("row", *named_columns(start="stop - shared"))
                .agg(*named_columns(stop=f"max(stop) + {max_length - anchor_length}"))
                .groupBy("row")
                .agg(*named_columns(spans=_SPANS))
            )
            suffixes = workspace.table(
                candidates.drop("spans").join(suffix_spans, "row")
            )
        matches = find_shared_prefixes(
            suffixes, min_length, task_suffixes=task_suffixes
        )
        merged_spans = _merge_overlapping_matches(
            matches.selectExpr("row", "start", "start + array_max(lengths) AS stop"),
            lengths,
        )
        first_rows = suffixes.groupBy("digest").agg(*named_columns(row="min(row)"))
        duplicates = first_rows.join(merged_spans, "row").join(
            exact_duplicates, "digest", "full"
        )
        full_span = "array(struct(0 AS start, size AS stop))"
        span_exprs = {
            name: f"IF(size >= {length}, {full_span}, coalesce({name}, array()))"
            for name, length in lengths.items()
        }
        return materialize(duplicates.select("digest", *named_columns(**span_exprs)))


def with_duplicate_spans(
    docs: DataFrame, lengths: Mapping[str, int], task_suffixes: int = 50_000
) -> DataFrame:
    """Add the span columns of :func:`find_duplicate_spans` to every row. Rows without duplicates get empty arrays."""
    return restored(_with_spans(docs, lengths, task_suffixes), *lengths)


def remove_duplicate_spans(
    docs: DataFrame, min_length: int = 400, task_suffixes: int = 50_000
) -> DataFrame:
    """Add ``spans``, the removed byte ranges, and ``kept``, the remaining bytes concatenated.

    Every occurrence of a duplicate passage is removed, including overlapping ones and those within a single
    document, so identical texts of at least ``min_length`` bytes are emptied. Matches never cross document
    boundaries and are computed on the original input. A null, empty or shorter text has no spans and keeps
    its bytes, if any. A span may start or end inside a multibyte character. Very long texts are not
    truncated: a single task holds the text, while its suffixes are sorted with all the others.
    """
    docs_with_spans = _with_spans(docs, {"spans": min_length}, task_suffixes)
    return restored(
        docs_with_spans.withColumn(
            "kept", strip_spans("spans", whole_characters=False)
        ),
        "spans",
        "kept",
    )


def deduplicate_passages(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove duplicate passages from ``text`` as in :func:`remove_duplicate_spans`, dropping emptied documents.

    A character is removed if any of its bytes is. Texts without duplicates are unchanged, including null
    and empty ones.
    """
    is_fully_duplicated = (
        "array_contains(spans, struct(0 AS start, octet_length(text) AS stop))"
    )
    retained_docs = _with_spans(docs, {"spans": min_length}).filter(
        f"NOT {is_fully_duplicated}"
    )
    retained_docs = retained_docs.withColumn(
        "kept", strip_spans("spans", whole_characters=True)
    )
    deduplicated = retained_docs.withColumn(
        "text", F.expr("IF(size(spans) = 0, text, string(kept))")
    )
    return restored(deduplicated, "text")


def strip_spans(spans: str, whole_characters: bool) -> F.Column:
    """Return the bytes of ``text`` outside the ranges in column ``spans``. Only texts with spans are sent to Python."""

    def strip_text(data: bytes | None, text_spans: list[dict]) -> bytes | None:
        if data is None:
            return None
        offsets = [
            0,
            *(span[field] for span in text_spans for field in ("start", "stop")),
            len(data),
        ]
        parts = (
            data[start:stop]
            for start, stop in zip(offsets[::2], offsets[1::2], strict=True)
        )
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        chunks = (
            map(strip_text, texts[rows].to_pylist(), span_lists[rows].to_pylist())
            for rows in slice_bounds(texts)
        )
        return pa.concat_arrays([pa.array(chunk, pa.binary()) for chunk in chunks])

    stripped = strip_spans_udf(
        F.expr(f"IF(size({spans}) > 0, binary(text), NULL)"), spans
    )
    return F.coalesce(stripped, F.expr("binary(coalesce(text, ''))"))


def select_anchors(
    data: bytes, min_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor positions of a text and, for each, the start of the first window that selects it.

    Each window selects its minimizer: among the positions where a whole anchor fits, the leftmost one with
    the smallest hash of the next few bytes.
    """
    positions_per_window = min_length - anchor_length + 1
    unused_bits = np.uint64(8 * max(0, 8 - anchor_length))
    anchors, window_starts = [], []
    for offset in range(0, len(data) - min_length + 1, _WINDOWS_PER_BLOCK):
        block = data[offset : offset + _WINDOWS_PER_BLOCK + min_length - 1]
        count = len(block) - anchor_length + 1
        prefixes = np.ndarray(count, "<u8", block + bytes(8), strides=1) << unused_bits
        minimizers = (prefixes * _ODD_MULTIPLIER) & ~_POSITION_BITS | np.arange(
            count, dtype=np.uint64
        )
        width = 1
        while width < positions_per_window:
            step = min(width, positions_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        run_starts = np.concatenate(
            [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1]
        )
        anchors.append(
            (minimizers[run_starts] & _POSITION_BITS).astype(np.int64) + offset
        )
        window_starts.append(run_starts + offset)
    return np.concatenate(anchors), np.concatenate(window_starts)


def _find_duplicate_anchors(
    texts: DataFrame,
    min_length: int,
    max_length: int,
    anchor_length: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``(doc_id, digest, size, copies, spans)`` once per distinct text with exact copies or duplicate anchors.

    An anchor's span runs from the start of the first window that selects it to the end of the anchor.
    Exact copies of a text count only once when looking for duplicate anchors.
    """
    fingerprinted = map_partitions(
        texts,
        partial(
            _fingerprint_anchors,
            min_length=min_length,
            max_length=max_length,
            anchor_length=anchor_length,
        ),
        "doc_id BIGINT, digest BINARY, size INT, start ARRAY<INT>, stop ARRAY<INT>, fingerprint ARRAY<BIGINT>",
    )
    with Workspace() as anchor_workspace:
        fingerprinted = anchor_workspace.table(
            fingerprinted.withColumn("number", F.monotonically_increasing_id())
        )
        array_aggs = {
            name: f"first({name})" for name in ("start", "stop", "fingerprint")
        }
        anchors = (
            fingerprinted.groupBy("digest")
            .agg(*named_columns(number="min(number)", **array_aggs))
            .selectExpr("number", "inline(arrays_zip(start, stop, fingerprint))")
        )
        duplicate_fingerprints = (
            anchors.groupBy("fingerprint")
            .agg(*named_columns(uses="count(*)"))
            .filter("uses > 1")
        )
        spans = (
            null_safe_join(anchors, duplicate_fingerprints, ["fingerprint"])
            .groupBy("number")
            .agg(*named_columns(spans=_SPANS))
        )
        distinct_texts = fingerprinted.groupBy("digest", "size").agg(
            *named_columns(
                number="min(number)", doc_id="min(doc_id)", copies="count(*)"
            )
        )
        return workspace.table(
            distinct_texts.join(spans, "number", "left").filter(
                "copies > 1 OR spans IS NOT NULL"
            )
        )


def _fingerprint_anchors(
    batches: Batches, min_length: int, max_length: int, anchor_length: int
) -> Iterator[Columns]:
    for batch in split_batches(batches, "data"):
        records = []
        for data in batch["data"].to_pylist():
            anchors, window_starts = _prune_periodic_anchors(
                data,
                *select_anchors(data, min_length, anchor_length),
                min_length,
                max_length,
            )
            hashes = [
                xxh3_64_intdigest(data[pos : pos + anchor_length]) >> 1
                for pos in anchors.tolist()
            ]
            records.append(
                (
                    len(data),
                    window_starts.tolist(),
                    (anchors + anchor_length).tolist(),
                    hashes,
                )
            )
        yield batch["doc_id"], batch["digest"], *zip(*records, strict=True)


def _prune_periodic_anchors(
    data: bytes,
    anchors: np.ndarray,
    window_starts: np.ndarray,
    min_length: int,
    max_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop redundant anchors in periodic text, where every period has an anchor with identical windows.

    The first and last anchors of each run are kept, plus one per half window in between. These match each
    other in full, so they cover the run, and they match everything the dropped anchors would.
    """
    steps = np.diff(window_starts)
    half_window = max(1, min_length // 2)
    is_evenly_spaced = (steps[:-2] == steps[1:-1]) & (steps[1:-1] == steps[2:])
    candidates = np.flatnonzero(
        is_evenly_spaced
        & (window_starts[:-3] // half_window == window_starts[1:-2] // half_window)
    )
    drop_indices = [
        index + 1
        for index, start, period in zip(
            candidates, window_starts[candidates].tolist(), steps[candidates].tolist()
        )
        if data.startswith(
            data[start : start + 2 * period + max_length - 1], start + period
        )
    ]
    return (
        (np.delete(anchors, drop_indices), np.delete(window_starts, drop_indices))
        if drop_indices
        else (anchors, window_starts)
    )


def _merge_overlapping_matches(
    matches: DataFrame, lengths: Mapping[str, int]
) -> DataFrame:
    """Return ``row`` and, per length, the matches at least that long, with overlapping or adjacent ones merged."""
    window_prefix = (
        "PARTITION BY row, length ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    exploded = extend(
        matches.repartition("row"),
        length=f"explode(array({literals(set(lengths.values()))}))",
    )
    flagged = extend(
        exploded.filter("stop - start >= length"),
        opens=f"start > max(stop) OVER ({window_prefix} 1 PRECEDING)",
    )
    span_aggs = {
        name: f"sort_array({_SPANS} FILTER (WHERE length = {length}))"
        for name, length in lengths.items()
    }
    return (
        extend(flagged, run=f"count_if(opens) OVER ({window_prefix} CURRENT ROW)")
        .groupBy("row", "length", "run")
        .agg(*named_columns(start="min(start)", stop="max(stop)"))
        .groupBy("row")
        .agg(*named_columns(**span_aggs))
    )


def _with_spans(
    docs: DataFrame, lengths: Mapping[str, int], task_suffixes: int = 50_000
) -> DataFrame:
    spans = find_duplicate_spans(docs, lengths, task_suffixes)
    joined = with_working_columns(docs, text="text", digest=_DIGEST).join(
        spans, "digest", "left"
    )
    return joined.withColumns(
        {name: F.expr(f"coalesce({name}, array())") for name in lengths}
    )
