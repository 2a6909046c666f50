"""Text quality filters based on per-language character and common-word distributions.

Each text gets two histograms, one over character classes and one over its language's most common words.
They are compared with the language's reference profile by Jensen-Shannon distance, which ranges from 0
for identical distributions to 1 for disjoint ones. Only built-in Spark expressions are used.

Only :func:`compute_text_metrics` reads the raw text. Both profiling and filtering use its output, so
materialize that without ``text`` when filtering a corpus against its own profiles.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from logloom.functions.sql import extend, named_columns
from logloom.llm.batches import spread
from logloom.llm.columns import (
    with_materialized_columns,
    restored,
    with_working_columns,
)
from logloom.operators.joins import null_safe_join
from logloom.operators.ranking import top_per_group
from logloom.sources.scratch import Workspace, materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# There are three more classes: whitespace, non-uppercase letters, and a final catch-all.
_CHAR_CLASS_PATTERNS = (r"\p{Lu}", r"\p{N}", r".,;:\x27\x22()\-", "!?", "#*$%&|<>")
_CLASS_COUNT = len(_CHAR_CLASS_PATTERNS) + 3
# Long words are high-cardinality and mostly rare, so they are counted by hash bucket first. Results stay exact.
_SHORT_WORD_CHARS = 5
_LONG_WORD_BUCKETS = 1 << 13

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text. Distance thresholds apply after correcting for sampling noise."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.28
    max_word_distance: float = 0.38


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add :data:`METRIC_COLUMNS`, per-class ``char_counts`` and ``lower_words`` (joined by single spaces).

    Words are split on ASCII whitespace; a null text has none. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a trigram that occurs more
    than once. Texts are never truncated, and no shuffle is needed.
    """
    df = with_materialized_columns(
        with_working_columns(spread(docs), text="coalesce(text, '')"),
        words=f"array_remove(split(text, r'[{_WHITESPACE_CHARS}]'), '')",
        lines=f"filter(split(text, r'\\n'), line -> line RLIKE r'[^{_WHITESPACE_CHARS}]')",
    )
    df = with_materialized_columns(
        _with_char_counts(df),
        n_words="bigint(size(words))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        lower_words="lower(concat_ws(' ', words))",
    )
    return restored(
        _with_repeated_word_count(df), *METRIC_COLUMNS, "char_counts", "lower_words"
    )


def build_language_profiles(
    metrics_df: DataFrame, common_words: int = 24, min_documents: int = 20
) -> DataFrame:
    """Aggregate :func:`compute_text_metrics` output into ``(lang, common, word_counts, char_counts)`` profiles.

    ``common`` lists a language's most frequent words of any length, with ties broken by code-point order.
    The first element of ``word_counts`` counts all other words. A null language forms its own group. Trusted
    texts give the most discriminative profiles, but any corpus that is mostly prose works.

    With too few texts, each would effectively be compared with itself. A language with fewer than
    ``min_documents`` texts containing words therefore falls back to corpus-wide character counts and null
    word counts. If the whole corpus is that small, no profiles are returned.
    """
    class_sums = (
        f"array({', '.join(f'sum(char_counts[{i}])' for i in range(_CLASS_COUNT))})"
    )
    aggregates = named_columns(
        documents="count(*)", words="sum(n_words)", char_counts=class_sums
    )
    with Workspace() as workspace:
        lang_totals, corpus_stats = workspace.measured_table(
            metrics_df.filter("n_words > 0").groupBy("lang").agg(*aggregates),
            documents="coalesce(sum(documents), 0)",
            char_counts=f"array_join({class_sums}, ', ', '0')",
        )
        eligible_totals = lang_totals.filter(
            f"{corpus_stats['documents']} >= {min_documents}"
        )
        top_words = _top_words_per_language(metrics_df, common_words, workspace)
        word_lists = top_words.groupBy("lang").agg(
            *named_columns(listed="sort_array(collect_list(struct(rank, word, count)))")
        )
        other_word_count = (
            "aggregate(listed.count, words, (rest, count) -> rest - count)"
        )
        profiles = null_safe_join(eligible_totals, word_lists, ["lang"]).select(
            "lang",
            *named_columns(
                common="listed.word",
                word_counts=f"IF(documents >= {min_documents}, array_prepend(listed.count, {other_word_count}), NULL)",
                char_counts=f"IF(documents >= {min_documents}, char_counts, array({corpus_stats['char_counts']}))",
            ),
        )
        return materialize(profiles)


def apply_quality_rules(
    metrics_df: DataFrame,
    profiles: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``base_failed``, ``char_distance``, ``word_distance`` and ``kept`` to :func:`compute_text_metrics` output.

    Texts with too few words (including null and empty texts) or too many repeated words are flagged
    ``base_failed`` and never kept. Histograms are unreliable below the minimum length, so the distances
    are null there. They are also null if ``lang`` has no profile, in which case only the base rules apply.
    """
    input_cols = ("lang", "n_words", "n_repeat_words", "char_counts", "lower_words")
    reference_df = profiles.selectExpr(
        "lang", "common", "word_counts AS usual_words", "char_counts AS usual_chars"
    )
    df = null_safe_join(
        with_working_columns(metrics_df, **{name: name for name in input_cols}),
        reference_df,
        ["lang"],
        "left",
    )
    has_min_words = f"n_words >= {max(thresholds.min_words, 1)}"
    df = with_materialized_columns(
        _with_common_word_counts(df),
        char_distance=f"IF({has_min_words}, {jensen_shannon_distance('char_counts', 'usual_chars')}, NULL)",
        word_distance=f"IF({has_min_words}, {jensen_shannon_distance('word_counts', 'usual_words')}, NULL)",
    )
    passes_char_check = _within_threshold_expr(
        "char_distance", thresholds.max_char_distance, "char_counts"
    )
    passes_word_check = _within_threshold_expr(
        "word_distance", thresholds.max_word_distance, "word_counts"
    )
    df = extend(
        df,
        base_failed=f"n_words < {thresholds.min_words} OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words",
        kept=f"NOT base_failed AND {passes_char_check} AND {passes_word_check}",
    )
    return restored(df, "base_failed", "char_distance", "word_distance", "kept")


def jensen_shannon_distance(left: str, right: str) -> str:
    """Return a SQL expression for the base-2 Jensen-Shannon distance between two arrays of counts."""

    def normalize_expr(counts: str) -> str:
        return _array_sum_expr(
            counts, f"total -> transform({counts}, count -> try_divide(count, total))"
        )

    terms = "IF(p > 0, p * log2(2 * p / (p + q)), 0) + IF(q > 0, q * log2(2 * q / (p + q)), 0)"
    return f"sqrt(abs({_array_sum_expr(f'zip_with({normalize_expr(left)}, {normalize_expr(right)}, (p, q) -> {terms})')}) / 2)"


def _top_words_per_language(
    metrics_df: DataFrame, k: int, workspace: Workspace
) -> DataFrame:
    """Return each language's exact top ``k`` as ``(lang, word, count, rank)`` without shuffling the full vocabulary.

    A bucket's count is an upper bound on the count of any word in it, so only buckets that reach the count
    of the k-th most frequent short word are recounted per word.
    """
    words = metrics_df.filter("n_words > 0").selectExpr(
        "lang", "explode(split(lower_words, ' ')) AS word"
    )
    words = extend(
        words,
        bucket=f"IF(length(word) > {_SHORT_WORD_CHARS}, pmod(hash(word), {_LONG_WORD_BUCKETS}), NULL)",
    )
    counts = workspace.table(
        words.groupBy(
            "lang", "bucket", *named_columns(word="IF(bucket IS NULL, word, NULL)")
        ).count()
    )
    top_short_words = top_per_group(
        counts.filter("bucket IS NULL").drop("bucket"), k, ["lang"], ["-count", "word"]
    )
    cutoffs = top_short_words.filter(f"rank = {k}").selectExpr("lang", "count AS bar")
    candidate_buckets = null_safe_join(
        counts.filter("bucket IS NOT NULL"), cutoffs, ["lang"], "left"
    ).filter("count >= coalesce(bar, 0)")
    candidate_buckets, stats = workspace.measured_table(
        candidate_buckets.select("lang", "bucket"), buckets="count(*)"
    )
    if not stats["buckets"]:
        return top_short_words
    long_word_counts = (
        null_safe_join(words, candidate_buckets, ["lang", "bucket"], "left_semi")
        .groupBy("lang", "word")
        .count()
    )
    return top_per_group(
        top_short_words.drop("rank").union(long_word_counts),
        k,
        ["lang"],
        ["-count", "word"],
    )


def _array_sum_expr(array_expr: str, finish: str = "total -> total") -> str:
    return f"aggregate({array_expr}, 0D, (sum, number) -> sum + number, {finish})"


def _within_threshold_expr(distance: str, threshold: float, counts: str) -> str:
    """Return a SQL predicate that checks a distance against ``threshold``, correcting for sampling bias.

    A sample of size n over k bins diverges from its source distribution by about (k - 1) / (8 n ln 2) bits.
    """
    sampling_bias = (
        f"try_divide(size({counts}) - 1, 8 * ln(2) * {_array_sum_expr(counts)})"
    )
    return (
        f"coalesce({distance} * {distance} - {sampling_bias} <= {threshold**2}D, true)"
    )


def _with_char_counts(df: DataFrame) -> DataFrame:
    """Add ``char_counts``, ``word_chars`` and ``n_symbols``. Non-uppercase letters are stripped first for speed."""
    df = with_materialized_columns(df, visible="concat_ws('', words)")
    df = with_materialized_columns(
        df,
        word_chars="bigint(length(visible))",
        marked=r"regexp_replace(regexp_replace(visible, '[a-z]+', ''), r'[\p{Ll}\p{Lo}\p{Lm}\p{M}]+', '')",
    )
    class_counts = ", ".join(
        f"bigint(length(regexp_replace(marked, r'[^{pattern}]+', '')))"
        for pattern in _CHAR_CLASS_PATTERNS
    )
    df = with_materialized_columns(df, marks=f"array({class_counts})")
    space_and_letter_counts = (
        "array(length(text) - word_chars, word_chars - length(marked))"
    )
    other_count = f"length(marked) - bigint({_array_sum_expr('marks')})"
    all_counts = f"concat({space_and_letter_counts}, marks, array({other_count}))"
    return with_materialized_columns(
        df, char_counts=all_counts, n_symbols="element_at(marks, -1)"
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, derived from the positions of duplicate trigram pairs, each packed into one integer.

    Sorting integers is much faster than sorting strings, so each trigram is encoded as its hash followed by
    its position. Adjacent entries with equal hashes are then verified by comparing their words. On any hash
    collision, the document falls back to sorting its trigrams as strings.
    """

    def duplicate_pairs_expr(
        sorted_array: str, are_equal: str, left_pos: str, right_pos: str
    ) -> str:
        packed = f"IF({are_equal}, shiftleft({left_pos}, 32) | {right_pos}, 0)"
        return f"array_remove(zip_with({sorted_array}, slice({sorted_array}, 2, windows), (one, next) -> {packed}), 0)"

    def trigram_expr(pos: str) -> str:
        return f"concat_ws(' ', words[{pos}], words[{pos} + 1], words[{pos} + 2])"

    trigram_hashes = "hashes"
    for slice_start in (2, 3):
        trigram_hashes = f"zip_with({trigram_hashes}, slice(hashes, {slice_start}, windows), (sum, next) -> sum * 8191 + next)"
    sort_keys = f"transform(slice({trigram_hashes}, 1, windows), (sum, at) -> shiftleft(coalesce(sum, 0), 32) | at)"
    df = with_materialized_columns(
        df,
        hashes="transform(words, word -> crc32(word))",
        windows="greatest(size(words) - 2, 0)",
    )
    df = with_materialized_columns(df, by_hash=f"sort_array({sort_keys})")
    df = with_materialized_columns(
        df,
        alike=duplicate_pairs_expr(
            "by_hash", "shiftright(one ^ next, 32) = 0", "one", "(next & 2147483647)"
        ),
    )

    first_pos = "int(shiftright(twin, 32))"
    second_pos = "int(twin & 2147483647)"
    no_collisions = (
        f"forall(alike, twin -> {trigram_expr(first_pos)} = {trigram_expr(second_pos)})"
    )
    sorted_trigrams = f"sort_array(transform(by_hash, (number, at) -> struct({trigram_expr('at')} AS text, at)))"
    exact_pairs = duplicate_pairs_expr(
        "sorted", "one.text = next.text", "bigint(one.at)", "next.at"
    )
    df = with_materialized_columns(
        df,
        twins=f"IF({no_collisions}, alike, transform(array({sorted_trigrams}), sorted -> {exact_pairs})[0])",
    )
    start_positions = f"array_union(transform(twins, twin -> {first_pos}), transform(twins, twin -> {second_pos}))"
    covered_positions = (
        f"flatten(transform({start_positions}, at -> array(at, at + 1, at + 2)))"
    )
    return with_materialized_columns(
        df, n_repeat_words=f"bigint(size(array_distinct({covered_positions})))"
    )


def _with_common_word_counts(df: DataFrame) -> DataFrame:
    """Add ``word_counts`` in profile order: all other words first, then each common word.

    ``find_in_set`` on a comma-separated list is much faster than an array search, so commas within words
    are replaced with tabs. Every list position is appended once as a sentinel, and the counts are derived
    from the run lengths of the sorted positions.
    """
    df = with_materialized_columns(
        df,
        listed=r"array_join(transform(common, word -> replace(word, ',', '\t')), ',')",
        asked=r"split(replace(lower_words, ',', '\t'), ' ')",
    )
    matched_positions = "array_remove(transform(asked, word -> coalesce(find_in_set(word, listed), 0)), 0)"
    sentinels = "sequence(1, size(common) + 1)"
    df = with_materialized_columns(
        df,
        places=f"sort_array(concat(IF(listed = '', array(), {matched_positions}), {sentinels}))",
    )
    df = with_materialized_columns(
        df,
        runs="array_remove(transform(places, (place, at) -> IF(place = get(places, at - 1), -1, at)), -1)",
    )
    common_counts = "transform(common, (word, at) -> runs[at + 1] - runs[at] - 1)"
    return with_materialized_columns(
        df,
        word_counts=f"array_prepend({common_counts}, n_words - size(places) + size(runs))",
    )
