"""Rule-based license detection.

A text is split into sentences, each normalized sentence is mapped to the identifiers of the known
license sentences in it (see ``license_sentences``), and the sequence of identifiers is matched against
ordered rules. Matching ignores line wrapping, comment markers, case and punctuation, but is sensitive to
the order of a license's clauses.
"""

import re
from collections.abc import Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from logloom.llm.batches import spread
from logloom.llm.columns import restored, with_working_columns
from logloom.llm.license_rules import FAMILIES, RULES, LicenseRule
from logloom.llm.license_sentences import classify_sentences
from logloom.tasks import ship_package

# Maximum number of unrelated sentences between two known ones. Only full-text rules match across a larger gap.
_MAX_NOTICE_GAP = 5
# A standard copyright line next to a license does not override its grant, so it is consumed with the match.
_COPYRIGHT_SENTENCES = "(?:<Copyright>|<AllRightsReserved>|<Unknown>)*+"


class LicenseScanResult(NamedTuple):
    """The columns that :func:`scan_licenses` adds to each row."""

    sentence_ids: list[str]
    licenses: list[str]
    license_family: str


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add ``sentence_ids`` in text order, the distinct sorted ``licenses``, and ``license_family``.

    The family is the most restrictive among the detected licenses; for alternatives ("MIT or GPL"), only the
    least restrictive counts. If no license is detected, it is ``unknown`` when a sentence mentions copyright or
    licensing, and ``none`` otherwise, including for null or empty text. Texts are scanned in full regardless of
    length, and rows are processed independently, with no shuffle.
    """
    ship_package(docs.sparkSession)
    schema = StructType.fromDDL(
        "sentence_ids ARRAY<STRING>, licenses ARRAY<STRING>, license_family STRING"
    )

    @F.arrow_udf(schema)
    def scan(texts: pa.Array) -> pa.Array:
        decoded = ((text.as_py() or b"").decode(errors="replace") for text in texts)
        return pa.array(
            [scan_text(text, rules) for text in decoded], to_arrow_type(schema)
        )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a downstream filter.
    scanned = with_working_columns(spread(docs), text="binary(text)").withColumn(
        "found", scan.asNondeterministic()("text")
    )
    return restored(scanned.select("*", "found.*"), *LicenseScanResult._fields)


def scan_text(text: str, rules: Sequence[LicenseRule] = RULES) -> LicenseScanResult:
    """Detect the licenses in a single text. See :func:`scan_licenses`."""
    sentence_ids = []
    sequence = []
    previous_index = None
    for index, identifiers in classify_sentences(text):
        sequence += ["<Gap>"] * (
            previous_index is not None and index - previous_index > _MAX_NOTICE_GAP + 1
        )
        sequence += map("<{}>".format, identifiers)
        sentence_ids += identifiers
        previous_index = index
    if not sentence_ids:
        return LicenseScanResult([], [], "none")
    return LicenseScanResult(
        sentence_ids, *_apply_rules("".join(sequence), tuple(rules))
    )


@lru_cache(maxsize=1024)
def _apply_rules(
    sequence: str, rules: tuple[LicenseRule, ...]
) -> tuple[list[str], str]:
    """Return the licenses and their family. Each match is replaced by a sentinel that later rules cannot span."""
    matched_rules = []
    for rule in rules:
        sequence, num_matches = _compile_rule(rule).subn("-", sequence)
        if num_matches:
            matched_rules.append(rule)
            sequence = re.sub(
                f"{_COPYRIGHT_SENTENCES}(-{_COPYRIGHT_SENTENCES})?",
                lambda match: "-" if match[1] else match[0],
                sequence,
            )
    licenses = sorted(
        {
            *(rule.license for rule in matched_rules),
            *re.findall("<Or:([^>]+)>", sequence),
        }
    )
    return licenses, max(
        (rule.family for rule in matched_rules), key=FAMILIES.index, default="unknown"
    )


@cache
def _compile_rule(rule: LicenseRule) -> re.Pattern:
    def token_to_regex(token: str) -> str:
        if token == "...":
            return (
                f"(?:<(?!Title:(?!{re.escape(rule.license.partition('-')[0])}))[^>]+>)*"
            )
        return f"(?:<{re.escape(token.rstrip('?'))}>){'?' * token.endswith('?')}"

    return re.compile("".join(map(token_to_regex, rule.sentences.split())))
