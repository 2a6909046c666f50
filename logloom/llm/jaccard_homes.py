"""Prefix filtering for the Jaccard join: assign sets to trie partitions using only their prefixes.

With all sets sorted by one global order, the first few common elements of two similar sets lie in a short
*prefix* of each, and in an even shorter prefix of the smaller set. Postings are ``(node, size, place, shingle)``
rows, one per prefix element, where ``place`` is the 0-based position.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame

from logloom.functions.sql import extend, named_columns
from logloom.operators.joins import null_safe_join

# A prefix is extended by one shingle per this many in the set, which raises the required prefix overlap equally.
_SHINGLES_PER_SAMPLE = 20
_SAMPLE_SIZE = f"((size + {_SHINGLES_PER_SAMPLE - 1}) div {_SHINGLES_PER_SAMPLE})"
# Shingles in at most this many sets cannot skew a trie partition, so they are not ranked by frequency.
_RARE_SHINGLE_MAX_FREQUENCY = 16
_ASSIGNMENT_COLUMNS = ("node", "size", "typical")


@dataclass(frozen=True)
class PrefixFilter:
    """Prefix length, set size and overlap bounds derived from a Jaccard threshold."""

    threshold: Fraction

    def length(self, size: int) -> int:
        """Return the prefix length for a set of the given size."""
        return size - ceil(size * self.threshold) + ceil(size / _SHINGLES_PER_SAMPLE)

    def hopeful(self, postings: DataFrame) -> DataFrame:
        """Return the ``node`` of each candidate set: one that shares enough prefix shingles to possibly have a match."""
        shared_counts = (
            _filter_shared_postings(postings)
            .groupBy("node", "size")
            .agg(*named_columns(shared="count(*)"))
        )
        return shared_counts.filter(self._enough("shared")).select("node")

    def rarest_first(self, shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
        """Build postings from all ``(node, size, shingle)`` rows, ordered rarest first by :func:`count_frequent_shingles`."""
        window_spec = "PARTITION BY node ORDER BY holders NULLS FIRST, shingle"
        with_frequencies = null_safe_join(
            shingles, frequencies.hint("merge"), ["shingle"], "left"
        )
        ranked = extend(
            with_frequencies, place=f"row_number() OVER ({window_spec}) - 1"
        )
        return ranked.filter(f"place < {self._length_of_size}").drop("holders")

    def with_homes(self, postings: DataFrame) -> DataFrame:
        """Return ``(node, size, shingles, reach, typical, home)`` for the candidate sets (see :meth:`hopeful`).

        ``shingles`` holds a set's shared prefix shingles, ``typical`` measures how frequent they are, and ``reach``
        is an upper bound on its overlap with any match. ``home`` is its home partition, keyed by its most frequent
        prefix shingle. A set that cannot be the smaller side of a pair has a null ``home`` and only probes.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        in_short_prefix = f"place < size * {denominator - numerator} div {denominator + numerator} + {_SAMPLE_SIZE}"
        may_be_smaller = f"count_if({in_short_prefix}) >= least({_SAMPLE_SIZE}, size * {numerator} div {denominator})"
        prefix_stats = (
            _filter_shared_postings(postings)
            .groupBy("node", "size")
            .agg(
                *named_columns(
                    shingles="collect_list(shingle)",
                    reach="size - min(place)",
                    typical=f"sum(ln(count)) / {self._length_of_size}",
                    home=f"IF({may_be_smaller}, min(struct(-count AS rank, shingle)), NULL)",
                )
            )
        )
        return prefix_stats.filter(self._enough("size(shingles)"))

    def seats(self, candidates: DataFrame) -> DataFrame:
        """Assign sets to their home and probe partitions as ``(home, node, size, typical, stored, probes)`` rows.

        A set probes the partitions that pass the prefix overlap and size filters, but only those ordered before
        its own home. Any two similar sets are therefore compared in one partition.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        postings = candidates.selectExpr(
            *_ASSIGNMENT_COLUMNS, "reach", "home", "explode(shingles) AS shingle"
        )
        partition_bounds = postings.filter("home IS NOT NULL").groupBy(
            "shingle", *named_columns(host="home")
        )
        partition_bounds = partition_bounds.agg(
            *named_columns(smallest="min(size)", farthest="max(reach)")
        )
        size_filter = f"least(reach, farthest) * {denominator + numerator} >= (size + smallest) * {numerator}"
        probe_assignments = (
            null_safe_join(postings, partition_bounds, ["shingle"])
            .filter(f"(home IS NULL OR host < home) AND {size_filter}")
            .groupBy(*named_columns(home="host.shingle"), *_ASSIGNMENT_COLUMNS)
            .count()
            .filter(self._enough("count"))
            .selectExpr(
                "home", *_ASSIGNMENT_COLUMNS, "false AS stored", "true AS probes"
            )
        )
        home_assignments = candidates.filter("home IS NOT NULL").selectExpr(
            "home.shingle", *_ASSIGNMENT_COLUMNS, "true", "true"
        )
        return probe_assignments.union(home_assignments)

    @property
    def _length_of_size(self) -> str:
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"(size * {denominator - numerator} div {denominator} + {_SAMPLE_SIZE})"

    def _enough(self, overlap_expr: str) -> str:
        """Return a SQL predicate that checks whether a prefix overlap meets the minimum for a set of this ``size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"bigint({overlap_expr}) * {_SHINGLES_PER_SAMPLE * denominator} >= size * {numerator}"


def count_frequent_shingles(shingles: DataFrame) -> DataFrame:
    """Return ``(shingle, holders)`` with the exact number of sets containing each shingle, omitting rare shingles."""
    return (
        shingles.groupBy("shingle")
        .agg(*named_columns(holders="count(*)"))
        .filter(f"holders > {_RARE_SHINGLE_MAX_FREQUENCY}")
    )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    # Referencing all columns in the count lets both sides of the join reuse the same upstream shuffle.
    counts = (
        postings.groupBy("shingle")
        .agg(*named_columns(count="count(node, size)"))
        .filter("count > 1")
    )
    return null_safe_join(postings, counts, ["shingle"])
