"""Brute-force reference implementations of the LLM data operators."""

import re
from collections import Counter
from collections.abc import Callable
from functools import cache
from hashlib import sha256
from itertools import batched, groupby

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.llm.vocabulary import get_tokenizer_path

BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"


@cache
def tokenizer(name: str = BYTE_BPE_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name).removeprefix("file:"))


def encode_text(text: str | None, name: str = BYTE_BPE_TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def make_token_counter(name: str) -> Callable[[str], int]:
    path = get_tokenizer_path(name).removeprefix("file:")
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return (
        len(words),
        len(b"".join(words).decode()),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        num_repeated,
        len(words) < 50 or 2 * num_repeated > len(words),
    )


def brute_force_substring_dedup(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), duplicate_mask.__getitem__)
            if removed
        ]
        remaining = bytes(
            byte
            for byte, removed in zip(data, duplicate_mask, strict=True)
            if not removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def brute_force_periodic_runs(
    words: list, min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, smallest period)`` for each periodic run by trying every period at every position."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:], strict=False)
        ):
            count = len(list(group))
            if is_match and count + period >= max(min_length, 2 * period):
                periods.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    ).decode()


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = (row[field] for field in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(
    leaves: list[str], fan_out: int
) -> tuple[str, list[list[dict]]]:
    """Build a Merkle tree in memory and return its root and the inclusion proof for each leaf."""
    level = leaves
    leaves_per_node = 1
    proofs = [[] for _ in leaves]
    while len(level) > 1:
        groups = list(batched(level, fan_out))
        for leaf_index, proof in enumerate(proofs):
            parent, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                {
                    "before": "".join(groups[parent][:offset]),
                    "after": "".join(groups[parent][offset + 1 :]),
                }
            )
        level = [digest(*group) for group in groups]
        leaves_per_node = leaves_per_node * fan_out
    return level[0], proofs


def reference_manifest(rows: list[dict], fan_out: int = 16) -> tuple[str, list[dict]]:
    """Return the Merkle root and each row's ``doc_id``, ``leaf``, ``subroot`` and ``proof``, in leaf order."""

    def sort_key(row: dict) -> tuple:
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    trees = [
        reference_merkle_tree(list(map(leaf_of, group)), fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return root, [
        {
            "doc_id": row["doc_id"],
            "leaf": leaf_of(row),
            "subroot": subroot,
            "proof": proof + subroot_proof,
        }
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]


def brute_force_top_k(
    vectors: dict[int, list[float]], queries: list[int], k: int
) -> list[tuple[int, int, int, float]]:
    """Return the top-k ``(query, rank, id, inner product)`` rows per query by scoring every other vector."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query in queries:
        scores = np.cumsum(matrix * np.array(vectors[query], float), axis=1)[:, -1]
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query
        ][:k]
        rows += [
            (query, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        ]
    return rows


def recall(retrieved: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of expected ``(query, rank, id, ...)`` rows whose id was retrieved for their query."""
    return len(
        {(row[0], row[2]) for row in retrieved} & {(row[0], row[2]) for row in expected}
    ) / len(expected)
