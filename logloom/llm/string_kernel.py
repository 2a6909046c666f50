"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and a support vector machine (SVM) built on it.

Two spans of text are similar if they contain the same characters in the same order, adjacent or not.
Spaces are treated as ordinary characters. A subsequence has :data:`ORDER` characters and may skip one character
between any two of them; each gap multiplies its weight by :data:`DECAY`. A *span* contains the
subsequences that start at :data:`WINDOW` consecutive positions. The SVM is linear in the Nystroem features
derived from a set of landmark spans (Williams and Seeger, 2001).
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

from logloom.llm.batches import ranges

ORDER = 4
DECAY = 0.8
WINDOW = 8
# Number of characters covered by the subsequences of one span.
SPAN_LENGTH = WINDOW + 2 * (ORDER - 1)
# Separates texts and is never part of a subsequence.
PADDING = 0

_STEPS = np.array(list(product((1, 2), repeat=ORDER - 1)))
_SUBSEQUENCE_INDICES = np.concatenate(
    [np.insert(_STEPS, 0, start, axis=1).cumsum(axis=1) for start in range(WINDOW)]
)
_SUBSEQUENCE_WEIGHTS = DECAY ** (
    _SUBSEQUENCE_INDICES[:, -1] - _SUBSEQUENCE_INDICES[:, 0] - ORDER + 1
)
_CHARS_PER_BLOCK = 1 << 15
_SPANS_PER_BLOCK = 1 << 10


@dataclass(frozen=True)
class KernelScorer:
    """Weighted sum of kernels against the ``landmarks``, also precomputed as one weight per subsequence.

    This makes scoring cost independent of the number of landmarks. ``symbols`` maps the landmarks' characters
    to ids, and ``beginnings`` maps each three-character prefix to the offset of its subsequences in ``weights``.
    """

    landmarks: np.ndarray
    coefficients: np.ndarray
    bias: float
    symbols: np.ndarray
    beginnings: np.ndarray
    weights: np.ndarray

    def margins(self, letters: np.ndarray) -> np.ndarray:
        """Return the decision value of the span at each position. ``letters`` must end in :data:`SPAN_LENGTH` padding bytes."""
        margins = np.full(len(letters), self.bias, np.float32)
        base = self.symbols.max() + 1
        for start in range(0, len(letters) - SPAN_LENGTH, _CHARS_PER_BLOCK):
            symbol_ids = self.symbols.take(
                letters[start : start + _CHARS_PER_BLOCK + SPAN_LENGTH - 1]
            )
            count = len(symbol_ids) - SPAN_LENGTH + WINDOW
            scores_by_gaps = np.zeros((ORDER, count), np.float32)
            for second in (1, 2):
                pair_codes = (
                    symbol_ids[:count] * base + symbol_ids[second:][:count]
                ) * base
                for third in (second + 1, second + 2):
                    offsets = self.beginnings.take(
                        pair_codes + symbol_ids[third:][:count]
                    )
                    for fourth in (third + 1, third + 2):
                        scores_by_gaps[fourth - ORDER + 1] += self.weights.take(
                            offsets + symbol_ids[fourth:][:count]
                        )
            scores = (
                np.float32(DECAY) ** np.arange(ORDER, dtype=np.float32) @ scores_by_gaps
            )
            for shift in range(WINDOW):
                margins[start:][: count - WINDOW + 1] += scores[shift:][
                    : count - WINDOW + 1
                ]
        return margins


def extract_spans(letters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return one row of :data:`SPAN_LENGTH` characters for each start position."""
    return letters.take(positions[:, None] + np.arange(SPAN_LENGTH), mode="clip")


def most_common_subsequences(spans: np.ndarray, count: int) -> np.ndarray:
    """Return the top ``count`` subsequences by gap-weighted frequency, each padded to a full span."""
    span_idx, subseq_idx = np.nonzero(
        (spans[:, _SUBSEQUENCE_INDICES] != PADDING).all(axis=2)
    )
    codes, code_ids = np.unique(
        _encode_subsequences(spans)[span_idx, subseq_idx], return_inverse=True
    )
    top_codes = codes[
        np.argsort(
            -np.bincount(code_ids, _SUBSEQUENCE_WEIGHTS[subseq_idx] ** ORDER),
            kind="stable",
        )[:count]
    ]
    return np.pad(
        top_codes.view(np.uint8).reshape(-1, ORDER), ((0, 0), (0, SPAN_LENGTH - ORDER))
    )


class Landmarks:
    """Landmark spans that define the feature space, stored as a sorted inverted index of their subsequences."""

    def __init__(self, spans: np.ndarray) -> None:
        self._stretches = spans
        span_idx, subseq_idx = np.nonzero(
            (spans[:, _SUBSEQUENCE_INDICES] != PADDING).all(axis=2)
        )
        codes = _encode_subsequences(spans)[span_idx, subseq_idx]
        order = np.argsort(codes)
        self._known, self._firsts, self._uses = np.unique(
            codes[order], return_index=True, return_counts=True
        )
        self._owners = span_idx[order]
        self._weights = _SUBSEQUENCE_WEIGHTS[subseq_idx[order]]

    def kernel(self, spans: np.ndarray) -> np.ndarray:
        """Return the span-by-landmark kernel matrix, summing the weights of each pair's common subsequences."""
        matrix = np.empty((len(spans), len(self._stretches)), np.float32)
        for start in range(0, len(spans), _SPANS_PER_BLOCK):
            codes = _encode_subsequences(spans[start:][:_SPANS_PER_BLOCK])
            block = matrix[start:][:_SPANS_PER_BLOCK]
            code_ids = np.searchsorted(self._known, codes).clip(
                max=len(self._known) - 1
            )
            span_idx, subseq_idx = np.nonzero(self._known[code_ids] == codes)
            counts = self._uses[code_ids[span_idx, subseq_idx]]
            postings = ranges(self._firsts[code_ids[span_idx, subseq_idx]], counts)
            flat_idx = (
                np.repeat(span_idx * block.shape[1], counts) + self._owners[postings]
            )
            block.flat = np.bincount(
                flat_idx,
                np.repeat(_SUBSEQUENCE_WEIGHTS[subseq_idx], counts)
                * self._weights[postings],
                block.size,
            )
        return matrix

    def fit(
        self, spans: np.ndarray, labels: np.ndarray, costs: np.ndarray
    ) -> KernelScorer:
        """Fit an SVM to spans labeled +1 or -1, with per-sample misclassification ``costs``."""
        gram_matrix = self.kernel(self._stretches) + 1e-2 * np.eye(len(self._stretches))
        whitening = np.linalg.inv(np.linalg.cholesky(gram_matrix)).T.astype(np.float32)
        solution = _solve_svm(self.kernel(spans) @ whitening, labels, costs)
        coefficients = whitening @ solution[:-1]

        subseq_chars = self._known.view(np.uint8).reshape(-1, ORDER)
        symbols = np.zeros(256, np.intp)
        symbols[np.unique(subseq_chars)] = 1 + np.arange(len(np.unique(subseq_chars)))
        base = symbols.max() + 1
        prefixes, prefix_ids = np.unique(
            symbols[subseq_chars[:, :-1]] @ [base * base, base, 1], return_inverse=True
        )
        prefix_offsets = np.zeros(base**3, np.int32)
        weights = np.zeros((len(prefixes) + 1) * base, np.float32)
        prefix_offsets[prefixes] = base * (1 + np.arange(len(prefixes)))
        subseq_weights = np.add.reduceat(
            self._weights * coefficients[self._owners], self._firsts
        )
        weights[base * (1 + prefix_ids) + symbols[subseq_chars[:, -1]]] = subseq_weights
        return KernelScorer(
            self._stretches,
            coefficients,
            float(solution[-1]),
            symbols,
            prefix_offsets,
            weights,
        )


def _encode_subsequences(spans: np.ndarray) -> np.ndarray:
    """Pack the characters of each subsequence of each span into a single uint32."""
    return np.ascontiguousarray(spans[:, _SUBSEQUENCE_INDICES]).view(np.uint32)[:, :, 0]


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the weights and bias that minimize the squared hinge loss, using Newton steps on the support vectors."""
    signed_features = np.column_stack([features, np.ones(len(features), np.float32)])
    signed_features *= labels[:, None]
    costs = costs.astype(np.float32)
    penalties = np.append(np.ones(features.shape[1]), 1e-2)
    solution = np.zeros(signed_features.shape[1], np.float32)
    margins = np.zeros(len(signed_features))
    for _ in range(50):
        sqrt_costs = np.sqrt(costs[margins < 1])
        scaled = signed_features[margins < 1] * sqrt_costs[:, None]
        step = (
            np.linalg.solve(scaled.T @ scaled + np.diag(penalties), sqrt_costs @ scaled)
            - solution
        ).astype(np.float32)
        margin_delta = signed_features @ step
        step_sizes = np.append(0, 0.8 ** np.arange(24, dtype=np.float32))[:, None]
        hinge_losses = np.maximum(1 - margins - step_sizes * margin_delta, 0)
        losses = (
            solution + step_sizes * step
        ) ** 2 @ penalties + hinge_losses**2 @ costs
        step_size = step_sizes[losses.argmin()].astype(np.float32)
        solution = solution + step_size * step
        margins = margins + step_size * margin_delta
        if losses.min() > 0.995 * losses[0]:
            break
    return solution
