"""Initial estimate of which sentences make a document toxic, based on how word prefixes correlate with labels."""

from typing import NamedTuple

import numpy as np

from logloom.llm.spellings import SPACE, NormalizedTexts
from logloom.llm.string_kernel import extract_spans

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Number of passes used to count stems, partitioned by first letter to limit memory usage.
_TURNS = 16
# Share of clean documents among those containing a toxic stem, relative to their overall share.
_RARITIES = {"certain": 0.05, "likely": 0.3}


class ToxicityEvidence(NamedTuple):
    """Per-sentence document group, highest evidence score and the span (witness) that produced it.

    Evidence is positive only for a stem whose association with the toxic label is statistically significant.
    """

    groups: np.ndarray
    evidence: np.ndarray
    witnesses: np.ndarray


def find_evidence(
    parts: list[NormalizedTexts], doc_indices: np.ndarray, is_toxic: np.ndarray
) -> ToxicityEvidence:
    """Compute toxicity evidence for each sentence, given the index and label of its document.

    Documents with the same label and the same MinHash over word bigrams form one *group*. Otherwise every
    rare word in a heavily duplicated toxic document would appear toxic.
    """
    space_offsets, prefixes, space_counts, sentence_minhashes = map(
        np.concatenate, zip(*map(_extract_word_prefixes, parts), strict=True)
    )
    doc_minhashes = np.full(doc_indices.max() + 1, 2**64 - 1, np.uint64)
    np.minimum.at(doc_minhashes, doc_indices, sentence_minhashes)
    groups = np.unique(doc_minhashes[doc_indices] << 1 | is_toxic, return_inverse=True)[
        1
    ]

    word_groups = np.repeat(groups.astype(np.int32), space_counts)
    group_labels = np.bincount(groups, is_toxic) > 0
    evidence = np.full(len(prefixes), -np.inf, np.float32)
    for stem_length in _STEM_LENGTHS:
        np.maximum(
            evidence,
            _score_stems(prefixes, stem_length, word_groups, group_labels),
            out=evidence,
        )
    top_indices = segment_argmax(evidence, np.cumsum(space_counts) - space_counts)
    offsets_per_part = np.split(
        space_offsets[top_indices], np.cumsum([len(part.starts) for part in parts])[:-1]
    )
    witnesses = [
        extract_spans(part.letters, offsets)
        for part, offsets in zip(parts, offsets_per_part, strict=True)
    ]
    return ToxicityEvidence(groups, evidence[top_indices], np.concatenate(witnesses))


def segment_argmax(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of the first maximum of each consecutive segment."""
    segment_maxima = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    max_indices = np.flatnonzero(values == segment_maxima)
    return max_indices[np.searchsorted(max_indices, starts)]


def _extract_word_prefixes(
    part: NormalizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return space offsets, the eight bytes starting at each, and each sentence's space count and bigram MinHash."""
    space_offsets = np.flatnonzero(part.letters == SPACE).astype(np.int32)
    prefixes = np.ndarray(len(part.letters) - 7, "<u8", part.letters, strides=1)[
        space_offsets
    ]
    bigram_hashes = (
        prefixes * 0x9E3779B97F4A7C15 ^ np.roll(prefixes, 1) >> 7
    ) * 0xBF58476D1CE4E5B9
    first_indices = np.searchsorted(space_offsets, part.starts)
    return (
        space_offsets,
        prefixes,
        np.diff(first_indices, append=len(space_offsets)),
        np.minimum.reduceat(bigram_hashes, first_indices),
    )


def _score_stems(
    prefixes: np.ndarray,
    stem_length: int,
    word_groups: np.ndarray,
    group_labels: np.ndarray,
) -> np.ndarray:
    """Score each word's stem by the log-likelihood ratio of being toxic versus independent of the label.

    Scores are corrected for multiple comparisons. Stems that are not significant are ranked at or below zero.
    """
    stem_ids, toxic_counts, total_counts = (
        np.empty(len(prefixes), np.int32),
        np.empty(0),
        np.empty(0),
    )
    partition_ids = prefixes.view(np.uint8)[1::8] % _TURNS
    for rows in (
        np.flatnonzero(partition_ids == partition_id) for partition_id in range(_TURNS)
    ):
        local_stem_ids = np.unique(
            prefixes[rows] << 56 - 8 * stem_length, return_inverse=True
        )[1]
        pair_keys = np.sort(local_stem_ids * len(group_labels) + word_groups[rows])
        stem, group = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(group_labels)
        )
        stem_ids[rows] = len(total_counts) + local_stem_ids
        toxic_counts, total_counts = np.append(
            toxic_counts, np.bincount(stem, group_labels[group])
        ), np.append(total_counts, np.bincount(stem))
    prior = toxic_counts.sum() / total_counts.sum()
    certain_llr, likely_llr = (
        toxic_counts * np.log((1 - clean_ratio * (1 - prior)) / prior)
        + (total_counts - toxic_counts) * np.log(clean_ratio)
        - np.log(len(total_counts))
        for clean_ratio in _RARITIES.values()
    )
    return np.where(certain_llr > 0, certain_llr, likely_llr - likely_llr.max()).astype(
        np.float32
    )[stem_ids]
