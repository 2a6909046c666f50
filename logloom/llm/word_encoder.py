"""Encode texts to token IDs, using a cache so each distinct word is tokenized only once."""

import json
import re
import struct
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from logloom.llm.batches import utf8_bytes

ID_BYTES = 4

_CACHE_BYTES = 96 << 20
_ENTRY_OVERHEAD = 110
_ASCII_LETTERS = np.array([bytes([byte]).isalpha() for byte in range(256)])
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map printable bytes to themselves and all others to code points starting at U+0100.
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


@lru_cache(maxsize=1)
def encoder_for(tokenizer: Tokenizer) -> "WordEncoder":
    """Return the worker's shared encoder, so the word cache is reused across tasks."""
    return WordEncoder(tokenizer)


class WordEncoder:
    """Produces the same IDs as ``tokenizer.encode(text, add_special_tokens=False)``.

    The byte-level pre-tokenizer never merges a visible character with a following space or newline,
    or a letter with a following comma or period. Texts are split at those boundaries and the resulting
    words are looked up in a cache. Other tokenizer types fall back to encoding the full text.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._known = (
            _WordTokenCache(tokenizer)
            if _supports_per_word_encoding(json.loads(tokenizer.to_str()))
            else None
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs packed as little-endian uint32. Nulls are treated as empty."""
        if self._known is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            return [_pack_ids(encoding.ids) for encoding in encodings]
        content, text_offsets = utf8_bytes(texts)
        word_offsets = _find_word_boundaries(content, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        encoded_words = [
            self._known[word]
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, id_offsets = utf8_bytes(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        return [
            ids[start:stop].tobytes()
            for start, stop in pairwise(
                id_offsets[np.searchsorted(word_offsets, text_offsets)]
            )
        ]


class _WordTokenCache(dict[bytes, bytes]):
    """Lazily populated cache of token IDs by word, cleared when it exceeds a fixed size."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._size = 0

    def __missing__(self, word: bytes) -> bytes:
        if self._size > _CACHE_BYTES:
            self.clear()
            self._size = 0
        if _LATIN_WORD.fullmatch(text := word.decode()):
            # Fast path for a single pre-token: calling the model directly is 3x faster than the full tokenizer.
            ids = [
                token.id
                for token in self._model.tokenize(
                    word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = packed = _pack_ids(ids)
        self._size += len(word) + len(packed) + _ENTRY_OVERHEAD
        return packed


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _supports_per_word_encoding(config: dict) -> bool:
    def may_cross_word_boundary(added_token: dict) -> bool:
        depends_on_context = (
            added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
        )
        return (
            depends_on_context
            or added_token["content"].isalpha()
            or bool(set(added_token["content"]) & set(" \n,."))
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(may_cross_word_boundary, config["added_tokens"]))
    )


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets in the concatenated texts that are guaranteed to be pre-token boundaries."""
    # Outside ASCII, two-byte characters from U+00C0 upward are known not to be whitespace.
    is_visible = (content > 0x20) & (content < 0x7F)
    is_visible[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    next_bytes = content[1:]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_line_end = is_visible[:-1] & (next_bytes == ord("\n"))
    is_boundary[1:-1] = is_line_end | is_visible[:-1] & (next_bytes == ord(" "))
    is_boundary[2:-1] |= is_line_end[:-1] & is_visible[2:]
    before_punctuation = np.flatnonzero(
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary[before_punctuation + 1] |= _ASCII_LETTERS[content[before_punctuation]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
