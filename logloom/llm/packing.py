"""Pack tokenized documents into fixed-length sequences using minimum bin slack (Gupta and Ho, 1999).

A document is split into chunks only if it is longer than a sequence. Chunks of equal length are
interchangeable, so the packing is planned on a histogram of lengths, whose size is bounded by the sequence
length regardless of corpus size. Spark then assigns the chunks of each length to their planned slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.draws import random_bits
from logloom.functions.sql import extend, named_columns
from logloom.llm.batches import split_batches, spread
from logloom.llm.columns import with_group_index, restored, with_working_columns
from logloom.llm.vocabulary import Vocabulary
from logloom.llm.word_encoder import ID_BYTES, encoder_for
from logloom.sources.filesystem import Location
from logloom.sources.scratch import materialize
from logloom.tasks import Batches, Columns, map_partitions

# Larger batches have a smaller fraction of distinct words to encode.
_TOKENIZE_BATCH_BYTES = 4 << 20
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "uses",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: Location, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, ids)``. ``ids`` holds little-endian uint32 token ids from
    a ``tokenizers`` file. A null or empty text produces one chunk containing only ``end_id``. Duplicate
    rows each produce their own chunks; other input columns are ignored.
    """
    _validate_capacity(capacity)
    vocabulary = Vocabulary.read(docs.sparkSession, tokenizer_path)
    if vocabulary.is_sentencepiece:
        raise ValueError(f"packing needs a .json tokenizer file: {tokenizer_path}")
    return map_partitions(
        spread(docs).select(*named_columns(doc_id="bigint(doc_id)"), "text"),
        partial(_tokenize, vocabulary=vocabulary, end_id=end_id, capacity=capacity),
        "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY",
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048, seed: int = 0) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence; both start at 0 and have no gaps.

    Chunks must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other length raises
    an error. Chunks of the same length are ordered by hash and assigned to sequences round-robin, so that
    duplicates of a chunk go to different sequences where the plan allows it.
    """
    _validate_capacity(capacity)
    order_hash = random_bits("doc_id, start", "packing", seed)
    materialized_df = materialize(
        with_working_columns(
            chunks,
            doc_id="doc_id",
            start="start",
            length="length",
            order_hash=order_hash,
        )
    )
    length_counts_df = materialized_df.groupBy(
        F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, NULL)")
    ).count()
    histogram = dict(length_counts_df.collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long"
        )

    plan = list(_plan_placements(histogram, capacity))
    columns = {
        name: pa.array([placement[i] for placement in plan], pa.int64())
        for i, name in enumerate(_PLACEMENT_COLUMNS)
    }
    # Safe to broadcast: the plan's size depends on the capacity, not on the number of chunks.
    placements_df = F.broadcast(chunks.sparkSession.createDataFrame(pa.table(columns)))
    ranked_df = with_group_index(
        materialized_df, "rank", ["length"], ["order_hash", "doc_id", "start"]
    )
    packed_df = extend(
        ranked_df.join(placements_df, "length").filter(
            "rank >= first_rank AND rank < stop_rank"
        ),
        sequences="(stop_rank - first_rank) DIV uses",
        sequence_id="first_sequence + (rank - first_rank) % sequences",
        offset="first_offset + (rank - first_rank) DIV sequences * length",
    )
    return restored(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate chunks, in offset order, into ``(sequence_id, n_tokens, doc_ids, starts, lengths, ids)`` rows.

    ``ids`` holds the concatenated tokens, without padding.
    """
    sorted_chunks_expr = (
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids)))"
    )
    return (
        packed_chunks.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(*named_columns(n_tokens="sum(length)", pieces=sorted_chunks_expr))
        .select(
            "sequence_id",
            "n_tokens",
            *named_columns(
                doc_ids="pieces.doc_id",
                starts="pieces.start",
                lengths="pieces.length",
                ids="aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))",
            ),
        )
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, num_sequences)``: a multiset of chunk lengths and the number of sequences that use it.

    Each pattern combines the longest remaining chunk with the chunks that minimize the slack, and is
    repeated until too few chunks of one of its lengths remain.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        longest = Counter([next(iter(remaining))])
        remaining.subtract(longest)
        pattern = longest + solve_subset_sum(remaining, capacity - next(iter(longest)))
        remaining.update(longest)
        num_sequences = min(
            remaining[length] // multiplicity
            for length, multiplicity in pattern.items()
        )
        yield pattern, num_sequences
        for length, multiplicity in pattern.items():
            remaining[length] -= multiplicity * num_sequences
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(counts: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset of lengths with the largest sum up to ``max_sum``, preferring earlier lengths.

    Uses bitset dynamic programming, where bit ``s`` is set if the sum ``s`` is reachable. Copies of each
    length are added in groups of 1, 2, 4, ... (binary splitting), and the intermediate bitsets are saved
    so that backtracking can recover the groups that make up the best sum.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in counts.items():
        if reachable >> max_sum:
            break
        usable = min(count, max_sum // length)
        group_size = 1
        while usable:
            group_size = min(group_size, usable)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            usable = usable - group_size
            group_size = 2 * group_size
    chosen = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            chosen[length] += group_size
            total -= length * group_size
    return chosen


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk ranks assigned to each length in each pattern; see ``_PLACEMENT_COLUMNS``."""
    assigned, first_sequence = Counter(), 0
    for pattern, num_sequences in plan_packing_patterns(histogram, capacity):
        offset = 0
        for length, multiplicity in pattern.items():
            yield length, assigned[length], assigned[
                length
            ] + multiplicity * num_sequences, multiplicity, first_sequence, offset
            assigned[length] += multiplicity * num_sequences
            offset += multiplicity * length
        first_sequence += num_sequences


def _tokenize(
    batches: Batches, vocabulary: Vocabulary, end_id: int, capacity: int
) -> Iterator[Columns]:
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in split_batches(batches, limit=_TOKENIZE_BATCH_BYTES):
        encoded = encoder_for(vocabulary.load()).encode(batch["text"])
        chunks = []
        for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            ids = text_ids + end_bytes
            num_tokens = len(text_ids) // ID_BYTES + 1
            for start in range(0, num_tokens, capacity):
                chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                chunks.append(
                    (doc_id, start, len(chunk) // ID_BYTES, num_tokens, chunk)
                )
        yield list(zip(*chunks, strict=True))


def _validate_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
