"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "original",
    "text_hash",
    "row",
    "node",
    "lane",
    "count",
    "size",
    "rank",
    "words",
    "key",
    "order_hash",
    "start",
    "length",
    "data",
    "rate",
    "_lane",
    "odd.name",
)

_FUNCTION_WORDS = ("the", "the", "the", "of", "of", "and", "a", "to", "in", "is")
_SYLLABLES = (
    "ba",
    "ren",
    "to",
    "mil",
    "sa",
    "qui",
    "dor",
    "fe",
    "lun",
    "pa",
    "vi",
    "ké",
)


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate sentences that mix random pseudo-words with a few English function words."""
    words = []
    for i in range(num_words):
        content_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else content_word
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows covering nulls, empty and very long texts, duplicate rows and a duplicate id."""
    rng = Random(7)
    duplicate_text = generate_prose(rng, 90)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "x"),
        (5, "\x00 é\u00a0\U0001f600 <s> <|endoftext|> \ufeff"),
        (6, generate_prose(rng, 30_000)),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, generate_prose(rng, 80)),
        (8, generate_prose(rng, 70)),
        (None, generate_prose(rng, 60)),
        (None, None),
        (-(2**63), generate_prose(rng, 55)),
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with a single language and source, and sequential ids starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (n, text, "en", "web", text and len(text) or 0)
            for n, text in enumerate(texts)
        ],
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from :func:`edge_case_rows`, adding nulls in other columns and :data:`COLLIDING_COLUMNS`."""
    rows = [
        (*row, ("en", None)[n % 2], ("web", "books", None)[n % 3], None)
        for n, row in enumerate(edge_case_rows())
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, F.lit("mine"))
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
