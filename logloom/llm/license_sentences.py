"""Classify the license-related sentences in a text.

The text is normalized, and a single Aho-Corasick automaton finds all known phrases. A fixed sentence pattern
maps to its own identifier. A license name maps to ``Under:<license>`` if it follows a grant that is not negated
earlier in the clause, ``Or:<license>`` if a less restrictive alternative may be chosen, and ``Title:<license>``
if it stands alone. A name that is only mentioned produces no license identifier.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import ahocorasick

from logloom.llm.license_expressions import resolve_least_restrictive
from logloom.llm.license_rules import (
    FAMILIES,
    FAMILY_BY_LICENSE,
    LICENSE_NAMES,
    SENTENCE_PATTERNS,
    LicenseName,
)

# Identifier for a sentence that mentions licensing but matches no known pattern, or that negates a license.
UNKNOWN = "Unknown"

# A sentence ends at . ! ? followed by whitespace (except in "v. 2.0"), or at a line without words.
# A line starting with "License:" begins a new sentence, and an SPDX tag with its expression is its own sentence.
_SENTENCE_END = re.compile(
    r"[.!?\n](?:(?<!\n)(?<!\bv\.)\s|(?<=\n)[^\w\n]*+(?:\n|(?=licen[cs]e:)))"
)
_SPDX_TAG = re.compile(r"spdx-licen[cs]e-identifier:([^\n]*)")
_SPDX_TOKENS = re.compile(r"[()]|\w[\w.+:-]*")
_OPERATORS = ("(", ")", "and", "or", "with")
_NORMALIZATION_TABLE = bytes(
    byte if chr(byte) in "abcdefghijklmnopqrstuvwxyz0123456789+\0" else 32
    for byte in range(256)
)

# The patterns below match normalized text, where every word is preceded by a space.
_VERSION_NUMBER = r" (?:version |v ?)?(\d)(?: (\d))?\b"
_OR_LATER = r"(?: of the license)?(?: only)?( \+| or(?: at your option)?(?: any)? (?:later|newer|higher)(?: version)?)?"
_FILLER = r"(?: (?:the|an?|terms|and conditions|of|either|both|following|licenses|at your option)\b)*+"
_VERSION_FIRST = re.compile(rf"{_VERSION_NUMBER}{_OR_LATER} of the$")
_GRANT = re.compile(
    r"(?: (?:licensed|licenses|released|distributed|available|provided|published|offered|shared|used|falls?|is|are)"
    rf"(?: \w+){{0,5}}? under| (?:it|document|file|software|code|work|except) under| subject to"
    rf"| (?:governed|covered) by|^ license(?: is)?| (?:the|its) license is"
    rf"| https?(?: www)?(?: (?:opensource|gnu|spdx) org licenses?)?){_FILLER}$"
)
_CONJUNCTION = re.compile(
    rf"{_FILLER}(?: (?:and|n?or|but|not|as well as|rather than|instead of|under)\b{_FILLER})*+"
)
_EXCLUSION = re.compile(r" (?:not|nor|rather|instead)\b")
_NEGATION = re.compile(
    r" (?:not(?! only| just)|(?<=n )t|cannot|never|no(?! charge| cost)|none|nothing|neither|nor)\b"
)
_CLAUSE_BOUNDARY = re.compile(
    r" (?:and|but|except|unless|although|though|while|which|so|because|instead)\b"
)
_NAME_SUFFIX = (
    r"(?: (?:style|international|unported|generic|universal|public|licenses?|{stem}"
    r"|as published by the free software foundation|either)\b)*+"
)
# A title may be followed by a date and a URL.
_TITLE_SUFFIX = re.compile(r"(?:(?: \d+)? [a-z]+ \d{4})?(?: https? .*)? ")
_COPYRIGHT_NOTICE = re.compile(r" (?:c|\d{4})\b")


def normalized(lowered: str) -> str:
    """Normalize lowercase text to ASCII alphanumeric words, each preceded by a single space."""
    encoded = (
        lowered.replace("©", " copyright c ")
        .encode("ascii", "replace")
        .translate(_NORMALIZATION_TABLE)
    )
    for old, new in (
        (b"licenc", b"licens"),
        (b"gpl", b"gpl "),
        (b"+", b" + "),
        (b"\0", b" \0 "),
    ):
        encoded = encoded.replace(old, new)
    return b" ".join([b"", *encoded.split()]).decode()


def expand_alternatives(phrase: str) -> list[str]:
    """Expand the ``(a|b)`` alternatives in a phrase into all of its variants."""
    if not (group := re.search(r"\(([^()]*)\)", phrase)):
        return [" ".join(phrase.split())]
    prefix = phrase[: group.start()]
    suffix = phrase[group.end() :]
    return sorted(
        {
            variant
            for option in group[1].split("|")
            for variant in expand_alternatives(prefix + option + suffix)
        }
    )


def classify_sentences(text: str) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(index, identifiers)`` for each sentence that has at least one identifier."""
    sentences = split_sentences(text)
    normalized_text = normalized("\0".join(sentences)) + " "
    index = 0
    cursor = 0
    previous_index = None
    for end, _ in _build_automaton().iter(normalized_text):
        index = index + normalized_text.count("\0", cursor, end)
        cursor = end
        if index != previous_index and (
            identifiers := classify_sentence(sentences[index])
        ):
            yield index, identifiers
        previous_index = index


def split_sentences(text: str) -> list[str]:
    """Split a text into lowercase sentences."""
    return _SENTENCE_END.split(
        _SPDX_TAG.sub(r"\n\n\g<0>\n\n", text.lower().replace("\0", " "))
    )


def classify_sentence(sentence: str) -> list[str]:
    """Return the identifiers of a lowercase sentence: fixed patterns in order, then license names."""
    if tag := _SPDX_TAG.search(sentence):
        return _resolve_expression(
            [_normalize_spdx_token(token) for token in _SPDX_TOKENS.findall(tag[1])]
        ) or [UNKNOWN]
    clauses = [normalized(clause) for clause in re.split("[,;:]", sentence)]
    text = "".join(clauses) + " "
    clause_starts = list(accumulate(map(len, clauses), initial=0))

    def is_negated(verb_start: int, name_start: int) -> bool:
        clause_prefix = text[
            max(
                clause_starts[bisect_right(clause_starts, verb_start) - 1], cursor
            ) : verb_start
        ]
        return bool(
            _NEGATION.search(
                _CLAUSE_BOUNDARY.split(clause_prefix)[-1] + text[verb_start:name_start]
            )
        )

    identifiers, expression, cursor, granted, previous_label = [], [], 0, None, None
    for start, stop, label in _find_phrases(text):
        if start < cursor or label == UNKNOWN:
            continue
        if not isinstance(label, LicenseName):
            if (
                label != "Copyright"
                or start == 0
                or _COPYRIGHT_NOTICE.match(text, stop)
            ):
                identifiers.append(
                    UNKNOWN
                    if label == "PublicDomain" and is_negated(start, start)
                    else label
                )
                cursor = stop
            continue
        license_id, start, end = _resolve_version(label, text, cursor, start, stop)
        prefix = text[cursor:start]
        is_explicit = end > stop or license_id.startswith("CC")
        if granted is not None and _CONJUNCTION.fullmatch(prefix):
            granted = not _EXCLUSION.search(prefix) and (granted or " but" in prefix)
        elif (grant := _GRANT.search(prefix)) and (
            is_explicit or _is_complete_name(text, end, clause_starts)
        ):
            granted = not is_negated(cursor + grant.start(), start)
        else:
            is_field = (
                prefix.endswith(" license")
                and _is_clause_start(start, clause_starts)
                and _is_clause_start(end, clause_starts)
            )
            granted = (
                not is_negated(start, start)
                if is_field or text.startswith(" licensed ", end)
                else None
            )
            if (
                is_explicit
                and text[: min(start, 5)] in ("", " the")
                and _TITLE_SUFFIX.fullmatch(text, end)
            ):
                return [UNKNOWN if license_id == UNKNOWN else f"Title:{license_id}"]
        if granted and not (label == previous_label and license_id == label.stem):
            expression += ["or" if " or" in prefix else "and", license_id]
        cursor, previous_label = end, label
    return identifiers + _resolve_expression(expression) or [UNKNOWN] * bool(
        re.search(r" licens(?:e[ds]?|ing)\b", text)
    )


def _find_phrases(text: str) -> list[tuple[int, int, str | LicenseName]]:
    """Return ``(start, stop, label)`` for every known phrase, in leftmost-longest order."""
    matches = (
        (stop - length, stop, label)
        for stop, (length, label) in _build_automaton().iter(text)
    )
    return sorted(matches, key=lambda match: (match[0], -match[1]))


def _resolve_version(
    name: LicenseName, text: str, min_start: int, start: int, stop: int
) -> tuple[str, int, int]:
    """Resolve a license name and its adjacent version to ``(license_id, start, end)``, spanning both."""
    suffix = _NAME_SUFFIX.format(stem=normalized(name.stem.lower()).strip())
    suffix_match = re.compile(
        f"{suffix}(?:{_VERSION_NUMBER}{_OR_LATER}{suffix})?"
        if name.versions
        else suffix
    ).match(text, stop)
    prefix_match = _VERSION_FIRST.search(text, min_start, start)
    version_match = suffix_match if suffix_match.lastindex else prefix_match
    if not version_match or not name.versions:
        return name.stem, start, suffix_match.end()
    version = f"{version_match[1]}.{version_match[2] or 0}"
    license_id = (
        name.identifier(version, bool(version_match[3]))
        if version in name.versions.split()
        else UNKNOWN
    )
    return license_id, min(start, version_match.start()), suffix_match.end()


def _is_complete_name(text: str, offset: int, clause_starts: list[int]) -> bool:
    """Check that a bare name ending at ``offset`` is not part of a longer phrase like "under MIT supervision"."""
    return _is_clause_start(offset, clause_starts) or text.startswith(
        (" and ", " or ", " but ", " see "), offset
    )


def _is_clause_start(offset: int, clause_starts: list[int]) -> bool:
    return clause_starts[bisect_right(clause_starts, offset) - 1] == offset


def _normalize_spdx_token(token: str) -> str:
    """Map an SPDX token to its license identifier or ``UNKNOWN``, leaving operators unchanged."""
    text = normalized(token) + " "
    for start, stop, label in _find_phrases(text)[:1]:
        if isinstance(label, LicenseName) and start == 0:
            license_id, _, end = _resolve_version(label, text, 0, 0, stop)
            return license_id if end == len(text) - 1 else UNKNOWN
    return token if token in _OPERATORS else UNKNOWN


def _resolve_expression(expression: list[str]) -> list[str]:
    """Return the sentence identifiers for a license expression. Unknown licenses rank as most restrictive."""
    selected = set(
        resolve_least_restrictive(
            expression,
            lambda name: FAMILIES.index(FAMILY_BY_LICENSE.get(name, FAMILIES[-1])),
        )
    )
    names = dict.fromkeys(
        name for name in expression if name in FAMILY_BY_LICENSE or name in selected
    )
    return [
        name if name == UNKNOWN else f"{'Under' if name in selected else 'Or'}:{name}"
        for name in names
    ]


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    phrase_by_label = {
        UNKNOWN: "licens(e|ed|es|ing)",
        **SENTENCE_PATTERNS,
        **{name: name.phrase for name in LICENSE_NAMES},
    }
    for label, phrase in phrase_by_label.items():
        for variant in expand_alternatives(phrase):
            automaton.add_word(f" {variant} ", (len(variant) + 1, label))
    automaton.make_automaton()
    return automaton
