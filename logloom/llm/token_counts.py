"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel.

Tokenization near a chunk boundary can differ from that of the full text. Adjacent chunks are therefore
spliced within their overlap, at the start of an *alignment unit* that both have at the same offsets:

* For a SentencePiece BPE model, a unit is a token. A sequence is the BPE encoding of its text if and only
  if every adjacent token pair is the encoding of its own text. Around a shared token, every such pair
  comes from one of the chunks, so the spliced sequence is the encoding of the full text.
* For a ``tokenizers`` file, a unit is a pre-token. Pre-tokens are encoded independently, and the
  pre-tokenizer carries no state from one to the next.

If adjacent chunks share no unit, e.g. within a long run of one letter, the document is retried with a
larger overlap. In the worst case it becomes a single chunk, so counts are always exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.functions.sql import extend, named_columns
from logloom.llm.batches import split_batches, spread
from logloom.llm.columns import IDENTITY_COLUMNS, with_identity
from logloom.llm.vocabulary import Vocabulary
from logloom.operators.joins import null_safe_join, union_all
from logloom.sources.filesystem import Location
from logloom.sources.scratch import materialize_and_measure
from logloom.tasks import Batches, Columns, map_partitions, iter_tuples

# (start character offset, stop character offset, number of preceding tokens in the chunk).
AlignmentUnit = tuple[int, int, int]

_OVERLAP_GROWTH_FACTOR = 8


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: Location,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, n_chunks, overlap)`` for every row; other columns are ignored.

    Counts match the tokenizer's output for the full text, without added special tokens. Null or empty
    text has 0 bytes and 0 tokens. ``overlap`` is the overlap width at which the chunks aligned, or 0 for
    text of at most ``chunk_chars`` bytes, which is encoded in the task that reads it.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    vocabulary = Vocabulary.read(docs_df.sparkSession, tokenizer_path)
    texts_df = extend(
        with_identity(spread(docs_df)),
        n_bytes="bigint(coalesce(octet_length(text), 0))",
    )
    unchunked_df = map_partitions(
        texts_df.filter(f"n_bytes <= {chunk_chars}").select(
            "doc_id", "n_bytes", "text"
        ),
        partial(_count_tokens_unchunked, vocabulary=vocabulary),
        "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT",
    )
    count_dfs = [extend(unchunked_df, n_chunks="1L", overlap="0L")]

    pending_df = texts_df.filter(f"n_bytes > {chunk_chars}").select(
        *IDENTITY_COLUMNS, "n_bytes", "text"
    )
    while True:
        spliced_df, metrics = materialize_and_measure(
            _count_tokens_chunked(
                pending_df, vocabulary, max(chunk_chars, overlap_chars), overlap_chars
            ),
            failed="count_if(NOT aligned)",
        )
        exploded_df = spliced_df.filter("aligned").selectExpr(
            "*", "explode(sequence(1, copies))"
        )
        count_dfs.append(
            extend(exploded_df, overlap=f"{overlap_chars}L").select(
                count_dfs[0].columns
            )
        )
        if not metrics["failed"]:
            return union_all(count_dfs)
        pending_df = null_safe_join(
            pending_df,
            spliced_df.filter("NOT aligned").select(*IDENTITY_COLUMNS),
            IDENTITY_COLUMNS,
        )
        overlap_chars *= _OVERLAP_GROWTH_FACTOR


def _count_tokens_chunked(
    texts_df: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    """Return, per distinct document, whether all its chunks ``aligned`` and, if so, its token count."""
    key_schema = "doc_id BIGINT, text_hash BIGINT, n_bytes BIGINT, chunk INT"
    doc_keys = [*IDENTITY_COLUMNS, "n_bytes"]
    chunks_df = map_partitions(
        texts_df,
        partial(_split_into_chunks, stride=stride, overlap=overlap),
        f"{key_schema}, text STRING",
    )
    encoded_df = map_partitions(
        chunks_df.repartition(*IDENTITY_COLUMNS, "chunk"),
        partial(_encode_chunks, vocabulary=vocabulary, stride=stride, overlap=overlap),
        f"{key_schema}, tokens BIGINT, head ARRAY<BIGINT>, head_before ARRAY<INT>,"
        " tail ARRAY<BIGINT>, tail_before ARRAY<INT>",
    )
    window_spec = f"OVER (PARTITION BY {', '.join(doc_keys)} ORDER BY chunk)"
    boundaries_df = extend(
        encoded_df.groupBy(*encoded_df.columns).count(),
        next_head=f"lead(head) {window_spec}",
        next_before=f"lead(head_before) {window_spec}",
    )
    # Each chunk contributes its tokens before the splice point (seam), minus the next chunk's tokens before it.
    boundaries_df = extend(
        boundaries_df,
        seam="array_min(array_intersect(tail, next_head))",
        share="""IF(next_head IS NULL, tokens,
            get(tail_before, int(array_position(tail, seam)) - 1)
            - get(next_before, int(array_position(next_head, seam)) - 1))""",
    )
    return boundaries_df.groupBy(*doc_keys).agg(
        F.max("count").alias("copies"),
        *named_columns(
            n_tokens="sum(share)",
            n_chunks="count(*)",
            aligned="every(share IS NOT NULL)",
        ),
    )


def _count_tokens_unchunked(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        tokenizer = vocabulary.load()
        texts = batch["text"].fill_null("").to_pylist()
        if vocabulary.is_sentencepiece:
            encodings = map(tokenizer.encode, texts)
        else:
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        yield batch["doc_id"], batch["n_bytes"], [
            len(encoding) for encoding in encodings
        ]


def _split_into_chunks(
    batches: Batches, stride: int, overlap: int
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        chunks = (
            (*doc_key, chunk_index, text[start : start + stride + overlap])
            for *doc_key, text in iter_tuples([batch])
            for chunk_index, start in enumerate(
                range(0, max(1, len(text) - overlap), stride)
            )
        )
        yield list(zip(*chunks, strict=True))


def _encode_chunks(
    batches: Batches, vocabulary: Vocabulary, stride: int, overlap: int
) -> Iterator[Columns]:
    """Yield each chunk's token count and the alignment units in its head and tail overlaps."""
    encode = _tokens_as_units if vocabulary.is_sentencepiece else _pre_tokens_as_units

    def get_overlap_units(
        units: list[AlignmentUnit], origin: int, margin: int
    ) -> tuple[list[int], list[int]]:
        low = origin + margin
        high = origin + overlap - margin
        overlap_units = [unit for unit in units if low <= unit[0] < unit[1] <= high]
        return [
            (start - origin) << 32 | stop - origin for start, stop, _ in overlap_units
        ], [u[2] for u in overlap_units]

    for batch in split_batches(batches):
        rows = []
        for *chunk_key, text in iter_tuples([batch]):
            num_tokens, units, margin = encode(vocabulary.load(), text)
            rows.append(
                (
                    *chunk_key,
                    num_tokens,
                    *get_overlap_units(units, 0, margin),
                    *get_overlap_units(units, stride, margin),
                )
            )
        yield list(zip(*rows, strict=True))


def _tokens_as_units(
    tokenizer: SentencePieceProcessor, text: str
) -> tuple[int, list[AlignmentUnit], int]:
    """Return the token count, the units and a margin that skips the space prepended to every input."""
    offsets = tokenizer.encode_as_offset_mapping(text)["offsets"]
    return (
        len(offsets),
        [
            (start, stop, token_index)
            for token_index, (start, stop) in enumerate(offsets)
        ],
        1,
    )


def _pre_tokens_as_units(
    tokenizer: Tokenizer, text: str
) -> tuple[int, list[AlignmentUnit], int]:
    """Return the token count, the units and a margin that skips a special token split by a chunk boundary."""
    encoding = tokenizer.encode(text, add_special_tokens=False)
    offsets, units = encoding.offsets, []
    for _, word_group in groupby(range(len(offsets)), encoding.word_ids.__getitem__):
        token_indices = list(word_group)
        units.append(
            (
                offsets[token_indices[0]][0],
                offsets[token_indices[-1]][1],
                token_indices[0],
            )
        )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        len(offsets),
        units,
        4 + max((len(token.content) for token in added_tokens), default=0),
    )
