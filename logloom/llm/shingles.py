"""Convert texts to sets of word n-grams (*shingles*) sorted in a single global order.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle
size yields one shingle of all its words, and a text with no words yields none. A shingle's *key* is a 63-bit
integer: a four-bit length rank, which sorts the rarer long shingles first, followed by a hash of its words.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from logloom.llm.batches import ranges, utf8_bytes

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LEADING_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hashed_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the distinct shingle keys of each text in ascending order."""
    keys, _, offsets = _extract_shingles(texts, words)
    return _deduplicate_per_text(keys, offsets)


def exact_shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted, collision-free ids that preserve key order."""
    keys, word_indices, offsets = _extract_shingles(
        pa.array(texts, pa.large_binary()), words
    )
    word_ids = (
        pa.array([*b" ".join(texts).lower().split(), b""])
        .dictionary_encode()
        .indices.to_numpy()
    )
    sort_keys = np.column_stack([keys >> 32, keys, word_ids[word_indices].T]).astype(
        ">u4", order="C"
    )
    return _deduplicate_per_text(
        np.unique(sort_keys.view(f"V{4 * words + 8}")[:, 0], return_inverse=True)[1],
        offsets,
    )


def _deduplicate_per_text(
    shingles: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        ordered = np.sort(shingles[start:stop])
        shingle_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return shingle_sets


def _extract_shingles(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key and word indices of every shingle in text order, plus each text's shingle offsets.

    Index -1 refers to the empty word that pads the shingle of a text with too few words.
    """
    word_hashes, word_sizes, word_offsets = _hash_words(texts)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - words + 1, 1), 0
    )
    word_indices = ranges(word_offsets[:-1], shingle_counts) + np.arange(words)[:, None]
    word_indices[word_indices >= np.repeat(word_offsets[1:], shingle_counts)] = -1
    hashes = np.zeros(word_indices.shape[1], np.uint64)
    for next_word_hashes in np.append(word_hashes, np.uint64(0))[word_indices]:
        hashes = hashes * _ODD_MULTIPLIER + next_word_hashes
    length_rank = 15 - np.minimum(
        np.append(word_sizes, 0)[word_indices].sum(axis=0) * 3 // (2 * words), 15
    )
    keys = length_rank << 59 | (_mixed(hashes) >> np.uint64(5)).astype(np.int64)
    return keys, word_indices, np.concatenate([[0], np.cumsum(shingle_counts)])


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and byte length of every word, plus each text's word offsets."""
    content, byte_offsets = utf8_bytes(texts)
    padded = np.insert(content, byte_offsets, ord(" ")).tobytes().lower() + b" " * 8
    in_word = _IN_WORD[np.frombuffer(padded, np.uint8)]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    # Hash each word in 8-byte lanes, mixing the number of remaining bytes into each lane.
    lane_counts = (sizes + 7) >> 3
    lane_offsets = np.cumsum(lane_counts) - lane_counts
    positions = np.repeat(starts - 8 * lane_offsets, lane_counts) + 8 * np.arange(
        lane_counts.sum()
    )
    remaining = np.repeat(starts + sizes, lane_counts) - positions
    values = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[positions]
    values = _mixed(
        values & _LEADING_BYTES[np.minimum(remaining, 8)]
    ) + remaining.astype(np.uint64)
    hashes = np.add.reduceat(_mixed(values), lane_offsets)
    return (
        hashes,
        sizes,
        np.searchsorted(starts, byte_offsets + np.arange(len(byte_offsets))),
    )


def _mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
