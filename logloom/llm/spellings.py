"""Normalize texts to one byte per letter, undoing obfuscations of abusive words such as leetspeak.

Arbitrary characters inserted into a word are not handled here.
"""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from logloom.llm.string_kernel import PADDING, SPAN_LENGTH, WINDOW

SPACE = ord(" ")

# Digits and symbols used in place of similar-looking letters. Symbols are only replaced before a letter.
_LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi", strict=True))
_LEETSPEAK_SYMBOLS = "@$!"
_MIN_SPELLED_OUT_LETTERS = 4


class NormalizedTexts(NamedTuple):
    """Concatenated texts and their start offsets. Each starts with a window of padding so no span covers two texts."""

    letters: np.ndarray
    starts: np.ndarray


def normalize_texts(texts: pa.Array) -> NormalizedTexts:
    """Lowercase the texts, decode leetspeak and replace each run of non-letters with a single space.

    Runs of the same letter are truncated to two, and four or more consecutive single letters are joined into one word.
    """
    decoded = (
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    joined = (
        "".join(f"{'\0' * WINDOW} {text.replace('\0', ' ')} " for text in decoded)
        + "\0" * SPAN_LENGTH
    )
    letters = _build_char_table()[np.frombuffer(joined.encode("utf-16-le"), "<u2")]
    for symbol in _LEETSPEAK_SYMBOLS:
        positions = np.flatnonzero(letters == ord(symbol))
        letters[positions] = np.where(
            letters[positions + 1] > ord("@"), ord(_LEETSPEAK_MAP[symbol]), SPACE
        )

    is_repeat = letters == np.roll(letters, 1)
    letters = letters[
        ~(
            is_repeat
            & (letters != PADDING)
            & ((letters == SPACE) | np.roll(is_repeat, 1))
        )
    ]
    is_space = letters == SPACE
    single_positions = np.flatnonzero(is_space[:-2] & is_space[2:]) + 1
    num_gaps = _MIN_SPELLED_OUT_LETTERS - 1
    run_starts = single_positions[:-num_gaps][
        single_positions[num_gaps:] - single_positions[:-num_gaps] == 2 * num_gaps
    ]
    letters = np.delete(
        letters, np.add.outer(run_starts, np.arange(1, 2 * num_gaps, 2)).ravel()
    )
    return NormalizedTexts(
        letters,
        np.flatnonzero((letters != PADDING) & (np.roll(letters, 1) == PADDING))
        - WINDOW,
    )


@cache
def _build_char_table() -> np.ndarray:
    """Build the lookup table from UTF-16 code unit to normalized byte.

    Non-ASCII letters are mapped by the low seven bits of their code point. This keeps the letters of an
    alphabet distinct and bounds the model size regardless of script.
    """

    def encode_char(char: str) -> int:
        if char in _LEETSPEAK_SYMBOLS or ord(char) == PADDING:
            return ord(char)
        letter = _LEETSPEAK_MAP.get(char, char).lower()[0]
        if unicodedata.category(letter)[0] not in "LM":
            return SPACE
        return ord(letter) if letter.isascii() else ord(letter) & 0x7F | 0x80

    return np.array(
        [encode_char(chr(code_unit)) for code_unit in range(1 << 16)], np.uint8
    )
