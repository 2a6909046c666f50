"""Detect and collapse consecutively repeated word sequences, such as those in looping model output.

A *run* (maximal repetition) is a span of words with smallest period ``q`` and length at least ``2 * q``
that cannot be extended in either direction. If ``q >= 2 * b - 1``, the run contains an aligned block of
``b`` words and a copy of that block ``q`` words later. For ``b = 1, 2, 4, ...``, each aligned block is
therefore searched for in the windows that follow it (see ``pattern_matching``). The results are arithmetic
progressions of candidate periods, and a candidate is a run if the match around it is long enough. No
hashing is involved.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.batches import ranges, slice_bounds, spread
from logloom.llm.columns import restored, with_working_columns
from logloom.llm.pattern_matching import PatternIndex
from logloom.tasks import ship_package

_RUN_RESULT_SCHEMA = "n_words BIGINT, runs ARRAY<STRUCT<start BIGINT, length BIGINT, period BIGINT>>, collapsed STRING"


def find_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add ``n_words``, all ``runs`` of at least ``min_length`` words, and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` lists
    ``(start, length, period)`` sorted by start and then period; runs may overlap and nest. ``collapsed``
    drops every word that falls after the first period of any run and joins the rest with single spaces.

    A null, empty or blank text has no words, no runs and an empty ``collapsed``. Each row is processed
    independently and in full, with no shuffle. A text of ``n`` words needs about ``100 * n`` bytes of task
    memory, and up to twice that if it is highly repetitive.
    """
    if min_length < 2:
        raise ValueError(f"a run has at least two words, not {min_length}")
    ship_package(docs.sparkSession)

    @F.arrow_udf(_RUN_RESULT_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                find_runs_in_texts(texts[row_slice], min_length)
                for row_slice in slice_bounds(texts)
            ]
        )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a downstream filter.
    runs_df = with_working_columns(spread(docs), text="text").withColumn(
        "found", find_runs_udf.asNondeterministic()("text")
    )
    return restored(runs_df.select("*", "found.*"), "n_words", "runs", "collapsed")


def find_runs_in_texts(texts: pa.Array, min_length: int) -> pa.StructArray:
    """Compute the :func:`find_periodic_runs` columns for in-memory texts, using one index with disjoint symbols per text."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_counts = np.bincount(text_indices, minlength=len(texts))

    # Terminate each text with a unique negative sentinel.
    symbols = -1 - np.arange(len(words) + len(texts))
    word_positions = np.arange(len(words)) + text_indices
    symbols[word_positions] = (
        text_indices * len(words) + words.dictionary_encode().indices.to_numpy()
    )
    starts, lengths, periods = find_runs_in_sequence(symbols, min_length).T

    text_starts = _counts_to_offsets(word_counts + 1)
    run_offsets = np.searchsorted(starts, text_starts)
    relative_starts = starts - np.repeat(text_starts[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )

    repeat_starts, repeat_ends = (
        np.bincount(boundary, minlength=len(symbols))
        for boundary in (starts + periods, starts + lengths)
    )
    keep_mask = np.cumsum(repeat_starts - repeat_ends)[word_positions] == 0
    collapsed_words = pa.ListArray.from_arrays(
        _counts_to_offsets(np.bincount(text_indices[keep_mask], minlength=len(texts))),
        words.filter(keep_mask),
    )
    return pa.StructArray.from_arrays(
        [
            word_counts,
            pa.ListArray.from_arrays(run_offsets, runs),
            pc.binary_join(collapsed_words, " "),
        ],
        ["n_words", "runs", "collapsed"],
    )


def find_runs_in_sequence(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return ``(start, length, period)`` rows sorted by start and period. The last symbol must be unique."""
    index = PatternIndex(symbols)
    runs_by_level = [np.empty((0, 3), np.int64)]
    for block, period in _candidates(index, min_length):
        left_extension = index.match_backward(block, block + period)
        length = left_extension + period + index.match_forward(block, block + period)
        runs_by_level.append(
            np.column_stack([block - left_extension, length, period])[
                length >= np.maximum(2 * period, min_length)
            ]
        )
    runs = np.concatenate(runs_by_level)
    runs = runs[np.lexsort(runs.T[::-1])]
    # Deduplicate: the same run can be found from several blocks and at multiples of its period.
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]


def _candidates(
    index: PatternIndex, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each level, block positions and the candidate periods at which those blocks recur.

    At least half of a run repeats one period later. Blocks that are guaranteed to fit in half of
    ``min_length`` therefore cover all shorter periods too, so smaller blocks can be skipped.
    """
    min_level = ((min_length + 3) // 4).bit_length() - 1
    for level in range(min_level, index.levels):
        width = 1 << level
        block, first, step, count = index.occurrences(
            level, 1 if level == min_level else 2 * width - 1, 4 * width - 2
        )
        # If the block's own period extends all the way to the window, later candidates are multiples of it; skip them.
        periodic_indices = np.flatnonzero(count > 2)
        periodic_end = (
            block[periodic_indices]
            + step[periodic_indices]
            + index.match_forward(
                block[periodic_indices],
                block[periodic_indices] + step[periodic_indices],
            )
        )
        count[periodic_indices[periodic_end >= first[periodic_indices] + width]] = 1
        term_indices = ranges(np.zeros_like(count), count)
        yield np.repeat(block, count), np.repeat(
            first - block, count
        ) + term_indices * np.repeat(step, count)


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])
