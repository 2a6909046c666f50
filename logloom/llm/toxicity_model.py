"""In-memory training of the toxicity SVM on a bounded sample of labelled sentences.

Each sentence is one example, scored by its most toxic span (its *witness*), which makes this a
multiple-instance SVM (Andrews et al., 2002). Each round fits the SVM to the witnesses of the toxic sentences
and of the highest-scoring clean sentences (hard negatives), then reselects the witnesses. For data augmentation,
the most toxic word of each toxic sentence is also used as a standalone example, with and without an inserted
character.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from logloom.llm.batches import slice_bounds
from logloom.llm.spellings import SPACE, NormalizedTexts, normalize_texts
from logloom.llm.string_kernel import (
    SPAN_LENGTH,
    WINDOW,
    Landmarks,
    KernelScorer,
    most_common_subsequences,
    extract_spans,
)
from logloom.llm.toxicity_clues import find_evidence, segment_argmax

# Spans with a margin above this threshold are considered suspicious.
SUSPICIOUS_MARGIN = -0.3
# A text of this length gets half the allowance for chance matches that a very long text gets.
HALF_ALLOWANCE_LENGTH = 300

_SVM_COST = 0.05
_TRAINING_ROUNDS = 5
_MAX_POSITIVES = 1500
_NEGATIVES_PER_ROUND = 1200
_NUM_AUGMENTATIONS = 3000
# Total weight of the obfuscated examples, relative to that of the toxic sentences.
_AUGMENTATION_WEIGHT = 3
# A sentence in a toxic document is a positive example if its margin is within this distance of the
# group's maximum and above this quantile of the clean margins.
_NEAR_MAX_RATIO = 0.8
_CLEAN_QUANTILE = 0.999
_ALLOWANCE_GRID = np.linspace(0, 1.2, 13)


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text as the logistic function of its toxic runs minus an ``allowance``, or 0 without a ``scorer``.

    A *toxic run* is a sequence of consecutive suspicious spans, and contributes the amount by which its highest
    margin exceeds :data:`SUSPICIOUS_MARGIN`. A text with no runs is scored by how far it falls below that
    threshold. The allowance is less than one clearly toxic run regardless of text length, and is scaled down
    for short texts, which have fewer chances of a false match.
    """

    scorer: KernelScorer | None
    allowance: float = 0.0
    steepness: float = 3.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.scorer is None:
            return np.zeros(len(texts))
        letters, starts = normalize_texts(texts)
        margins = self.scorer.margins(letters)
        raw_scores = np.minimum(
            np.maximum.reduceat(margins, starts) - SUSPICIOUS_MARGIN, 0
        ) + _sum_toxic_runs(margins, starts)
        allowances = self.allowance * _allowance_fraction(
            _text_lengths(NormalizedTexts(letters, starts))
        )
        return 1 / (
            1 + np.exp(self.steepness * (allowances * (raw_scores > 0) - raw_scores))
        )


def fit_model(
    sentences: pa.Array,
    document_ids: np.ndarray,
    is_toxic: np.ndarray,
    num_landmarks: int,
) -> ToxicityModel:
    """Fit a model to sentences, given the ID and label of each sentence's document."""
    parts = [
        normalize_texts(sentences[row_slice]) for row_slice in slice_bounds(sentences)
    ]
    has_letters = (
        np.concatenate([[], *(np.maximum.reduceat(*part) for part in parts)]) > SPACE
    )
    clean_indices, candidate_indices = (
        np.flatnonzero(has_letters & (is_toxic == label)) for label in (False, True)
    )
    if not len(clean_indices) or not len(candidate_indices):
        return ToxicityModel(None)

    doc_indices = np.unique(
        np.column_stack([document_ids, is_toxic]), axis=0, return_inverse=True
    )[1]
    groups, scores, witnesses = find_evidence(parts, doc_indices, is_toxic)
    seed_positives = _rank_candidates(
        candidate_indices[scores[candidate_indices] > 0], scores, groups, witnesses
    )
    rng, scorer = np.random.default_rng(0), None
    negatives = witnesses[rng.permutation(clean_indices)[:_NEGATIVES_PER_ROUND]]
    for _ in range(_TRAINING_ROUNDS):
        ranked = _rank_candidates(candidate_indices, scores, groups, witnesses)
        _, top_per_group, group_indices = np.unique(
            groups[ranked], return_index=True, return_inverse=True
        )
        threshold = max(
            SUSPICIOUS_MARGIN, np.quantile(scores[clean_indices], _CLEAN_QUANTILE)
        )
        near_max = ranked[
            scores[ranked]
            > np.maximum(
                scores[ranked[top_per_group]][group_indices] - _NEAR_MAX_RATIO,
                threshold,
            )
        ]
        toxic_indices = rng.permutation(
            np.unique(np.concatenate([seed_positives, ranked[top_per_group], near_max]))
        )[:_MAX_POSITIVES]
        hard_negatives = _rank_candidates(clean_indices, scores, groups, witnesses)[
            :_NEGATIVES_PER_ROUND
        ]
        negatives = np.concatenate([witnesses[hard_negatives], negatives])

        words = _find_most_toxic_words(
            scorer, sentences.take(toxic_indices), witnesses[toxic_indices]
        )
        obfuscated_words = [
            _obfuscate_word(words[i % len(words)], rng)
            for i in range(_NUM_AUGMENTATIONS)
        ]
        positives = (
            witnesses[toxic_indices],
            _extract_word_spans(scorer, words),
            _extract_word_spans(scorer, obfuscated_words),
        )
        scorer = _fit_kernel_svm(*positives, rng.permutation(negatives), num_landmarks)
        scores, witnesses, toxic_run_sums = map(
            np.concatenate,
            zip(*(_score_sentences(scorer, part) for part in parts), strict=True),
        )

    doc_lengths = np.bincount(
        doc_indices, np.concatenate(list(map(_text_lengths, parts)))
    )
    representative_docs = doc_indices[np.unique(groups, return_index=True)[1]]
    predictions = np.bincount(doc_indices, toxic_run_sums) > np.outer(
        _ALLOWANCE_GRID, _allowance_fraction(doc_lengths)
    )
    errors = (predictions != (np.bincount(doc_indices, is_toxic) > 0))[
        :, representative_docs
    ].sum(axis=1)
    return ToxicityModel(
        scorer,
        float(
            np.median(_ALLOWANCE_GRID[errors <= errors.min() + np.sqrt(errors.min())])
        ),
    )


def _fit_kernel_svm(
    toxic_spans: np.ndarray,
    word_spans: np.ndarray,
    obfuscated_spans: np.ndarray,
    clean_spans: np.ndarray,
    num_landmarks: int,
) -> KernelScorer:
    """Fit the SVM. Half the landmarks are witnesses from both classes; the rest are their most common subsequences."""
    per_source = num_landmarks // 4 + 1
    landmark_spans = np.concatenate(
        [
            word_spans[:per_source],
            clean_spans[:per_source],
            most_common_subsequences(word_spans, per_source),
            most_common_subsequences(clean_spans, per_source),
        ]
    )
    # The last example represents empty text, which must be classified as clean.
    examples = (
        toxic_spans,
        word_spans,
        obfuscated_spans,
        clean_spans,
        np.zeros_like(clean_spans[:1]),
    )
    sizes = list(map(len, examples))
    weights = [
        0.3,
        0.7,
        _AUGMENTATION_WEIGHT * len(toxic_spans) / len(obfuscated_spans),
        1,
        max(len(clean_spans), 1000),
    ]
    labels = np.repeat([1, 1, 1, -1, -1], sizes)
    costs = _SVM_COST * np.repeat(weights, sizes)
    return Landmarks(np.unique(landmark_spans, axis=0)).fit(
        np.concatenate(examples), labels, costs
    )


def _score_sentences(
    scorer: KernelScorer, part: NormalizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sentence's highest margin, its witness and the sum of its toxic runs."""
    margins = scorer.margins(part.letters)
    max_offsets = segment_argmax(margins, part.starts)
    return (
        margins[max_offsets],
        extract_spans(part.letters, max_offsets),
        _sum_toxic_runs(margins, part.starts),
    )


def _sum_toxic_runs(margins: np.ndarray, starts: np.ndarray) -> np.ndarray:
    suspicious_offsets = np.flatnonzero(margins > SUSPICIOUS_MARGIN)
    run_starts = np.flatnonzero(np.diff(suspicious_offsets, prepend=-2) > 1)
    text_indices = np.searchsorted(starts, suspicious_offsets[run_starts], "right") - 1
    return np.bincount(
        text_indices,
        np.maximum.reduceat(margins[suspicious_offsets], run_starts)
        - SUSPICIOUS_MARGIN,
        len(starts),
    )


def _text_lengths(texts: NormalizedTexts) -> np.ndarray:
    return np.diff(texts.starts, append=len(texts.letters) - SPAN_LENGTH) - WINDOW


def _allowance_fraction(lengths: np.ndarray) -> np.ndarray:
    return lengths / (lengths + HALF_ALLOWANCE_LENGTH)


def _rank_candidates(
    sentence_indices: np.ndarray,
    scores: np.ndarray,
    groups: np.ndarray,
    witnesses: np.ndarray,
) -> np.ndarray:
    """Sort sentence indices by descending score and deduplicate them by witness within each group."""
    ranked = sentence_indices[np.argsort(-scores[sentence_indices], kind="stable")]
    dedup_keys = (
        np.ascontiguousarray(witnesses[ranked, :8]).view(np.int64)[:, 0]
        * (groups.max() + 1 | 1)
        + groups[ranked]
    )
    return ranked[np.sort(np.unique(dedup_keys, return_index=True)[1])]


def _find_most_toxic_words(
    scorer: KernelScorer | None, sentences: pa.Array, witnesses: np.ndarray
) -> list[bytes]:
    """Return each sentence's word with the highest standalone margin, or its witness's first word without a scorer."""
    if scorer is None:
        return [bytes(witness).split(b" ")[1] for witness in witnesses]
    letters, starts = normalize_texts(sentences)
    tokenized = [
        bytes(sentence).strip(b"\0").split()
        for sentence in np.split(letters, starts[1:])
    ]
    words = [word for sentence in tokenized for word in sentence]
    word_counts = np.array(list(map(len, tokenized)))
    return [
        words[i]
        for i in segment_argmax(
            _score_sentences(scorer, _words_to_sentences(words))[0],
            np.cumsum(word_counts) - word_counts,
        )
    ]


def _extract_word_spans(scorer: KernelScorer | None, words: list[bytes]) -> np.ndarray:
    sentences = _words_to_sentences(words)
    return (
        _score_sentences(scorer, sentences)[1]
        if scorer
        else extract_spans(sentences.letters, sentences.starts + WINDOW)
    )


def _words_to_sentences(words: list[bytes]) -> NormalizedTexts:
    padded = [bytes(WINDOW) + b" " + word + b" " + bytes(SPAN_LENGTH) for word in words]
    sizes = np.array(list(map(len, padded)))
    return NormalizedTexts(
        np.frombuffer(b"".join(padded), np.uint8), np.cumsum(sizes) - sizes
    )


def _obfuscate_word(word: bytes, rng: np.random.Generator) -> bytes:
    """Insert a space, a doubled letter or a random letter at a random position in the word."""
    position, letter, edit_type = rng.integers(
        [1, ord("a"), 0], [max(len(word), 2), ord("z") + 1, 3]
    )
    return (
        word[:position]
        + (b" ", word[position - 1 : position], bytes([letter]))[edit_type]
        + word[position:]
    )
