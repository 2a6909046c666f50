"""Tokenization and string helpers. The only delimiter is U+0020; tabs and quotes are ordinary characters."""

from string import ascii_lowercase, ascii_uppercase

from logloom.functions.sql import literal


def tokens(line: str) -> str:
    """Split a line on spaces into an array of non-empty tokens. A null line yields an empty array."""
    return f"array_remove(split(coalesce({line}, ''), ' '), '')"


def leading_tokens(line: str, count: int) -> str:
    """Return the first ``count`` tokens, followed by the unsplit remainder of the line."""
    # Splitting on a single character bypasses the regular expression engine.
    return f"""IF(contains({line}, '  ') OR startswith({line}, ' '),
                  split(ltrim({line}), ' +', {count + 1}),
                  split({line}, ' ', {count + 1}))"""


def token_at(token_array: str, position: int) -> str:
    """Return the token at a zero-based position, or an empty string if out of range."""
    return f"coalesce(get({token_array}, {position}), '')"


def first_token(line: str) -> str:
    """Return the first token without splitting the rest of the line."""
    return f"substring_index(ltrim({line}), ' ', 1)"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return f"regexp_like({text}, " + literal(rf"\A(?:{pattern})\z") + ")"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def strip_leading(text: str, character: str) -> str:
    """Remove one leading ``character``, if present."""
    return f"substr({text}, IF(startswith({text}, {literal(character)}), 2, 1))"


def strip_trailing(text: str, character: str) -> str:
    """Remove one trailing ``character``, if present."""
    return f"IF(endswith({text}, {literal(character)}), left({text}, length({text}) - 1), {text})"


def line_size_bytes(line: str) -> str:
    """Return a line's UTF-8 size in bytes, including the line feed. A null line counts as empty."""
    return f"(coalesce(octet_length({line}), 0) + 1)"
