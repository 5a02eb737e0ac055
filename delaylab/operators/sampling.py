"""Deterministic samples, splits and folds of exact sizes.

Each row's key is hashed with the seed, and rows are sampled in hash order. That order does not
depend on the physical data layout, so every job reproduces the same split independently.
Selecting the first k rows needs no sort: hashes are uniformly distributed, so a few counting
passes find the cutoff hash, and sample membership becomes a row-level predicate.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from delaylab.operators.ordering import with_position

SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.15
FOLDS = 3

_DIGEST_DIGITS = 32
# Each counting pass narrows a search to about 1/4096 of its rows.
_DIGITS_PER_PASS = 3
# Sorts after every hex digit, so appending it to a hash prefix gives that prefix's upper bound.
_HEX_UPPER_BOUND = "g"


def digest(seed: int | str, *key: Column) -> Column:
    """Hash the seed and key to determine a row's sampling order.

    Use distinct string seeds to keep samples for different purposes independent.
    """
    return F.md5(
        F.concat_ws(":", F.lit(str(seed)), *(part.cast("string") for part in key))
    )


@dataclass
class _CutoffSearch:
    """Search state: the cutoff falls after ``wanted`` of the ``size`` hashes with ``prefix``."""

    stratum: int | str
    wanted: int
    size: int
    prefix: str = ""

    @property
    def is_done(self) -> bool:
        return not 0 < self.wanted < self.size or len(self.prefix) == _DIGEST_DIGITS

    @property
    def cutoff(self) -> str:
        return self.prefix + _HEX_UPPER_BOUND if self.wanted else self.prefix

    def narrow(self, counts: list[Row]) -> None:
        for stratum, prefix, size in counts:
            if stratum == self.stratum and prefix.startswith(self.prefix):
                if self.wanted <= size:
                    self.prefix, self.size = prefix, size
                    return
                self.wanted -= size


class HashSampler:
    """Samples rows in hash order within a few strata. Scans ``rows`` two to four times."""

    def __init__(self, rows: DataFrame, order: Column, stratum: Column):
        self._rows = rows.select(stratum.alias("stratum"), order.alias("digest"))
        self._coarse_counts = self._counts(self._rows, _DIGITS_PER_PASS)
        self.sizes: Counter[int | str] = Counter()
        for row in self._coarse_counts:
            self.sizes[row.stratum] += row["count"]

    def cutoffs(self, quotas: Sequence[tuple[int | str, int]]) -> list[str]:
        """For each (stratum, k), return a cutoff with exactly k of the stratum's hashes below it."""
        if any(k < 0 for _, k in quotas):
            raise ValueError("Cannot draw a negative number of rows")
        searches = [
            _CutoffSearch(stratum, k, self.sizes[stratum]) for stratum, k in quotas
        ]
        digits = 0
        while pending := [search for search in searches if not search.is_done]:
            if not digits:
                digits = _DIGITS_PER_PASS
                counts = self._coarse_counts
            else:
                is_final_pass = (
                    max(search.size for search in pending) <= 16**_DIGITS_PER_PASS
                )
                digits = _DIGEST_DIGITS if is_final_pass else digits + _DIGITS_PER_PASS
                counts = self._counts(self._rows.filter(self._within(pending)), digits)
            for search in pending:
                search.narrow(counts)
        return [search.cutoff for search in searches]

    @staticmethod
    def _within(searches: list[_CutoffSearch]) -> Column:
        predicates = [
            (F.col("stratum") == search.stratum)
            & F.col("digest").startswith(search.prefix)
            for search in searches
        ]
        return reduce(operator.or_, predicates)

    @staticmethod
    def _counts(rows: DataFrame, digits: int) -> list[Row]:
        """Collect counts by stratum and hash prefix: at most 4096 per search at any input size."""
        return sorted(
            rows.groupBy("stratum", F.substring("digest", 1, digits)).count().collect()
        )


def exact_sample(rows: DataFrame, size: int | None, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement.

    Returns all rows if ``size`` is None or at least the row count.
    """
    return rows.filter(is_sampled(rows, size, seed))


def is_sampled(rows: DataFrame, size: int | None, seed: int = SEED) -> Column:
    """Return the predicate on ``row_id`` that selects the rows of ``exact_sample``."""
    if size is None:
        return F.lit(True)
    row_hash = digest(f"sample-{seed}", F.col("row_id"))
    (cutoff,) = HashSampler(rows, row_hash, F.lit(0)).cutoffs([(0, size)])
    return row_hash < cutoff


def build_stratified_predicates(
    rows: DataFrame, shares: Sequence[float | Fraction], seed: int | str
) -> list[Column]:
    """Build predicates for successive splits, stratified by ``is_delayed``.

    Split i takes the fraction ``shares[i]`` of the remaining rows, rounded up. The predicates are
    cumulative: predicate i matches the rows of split i and of all earlier splits.
    """
    if not all(0 <= share < 1 for share in shares):
        raise ValueError(f"Shares must be at least 0 and below 1, not {list(shares)}")
    row_hash = digest(seed, F.col("row_id"))
    sampler = HashSampler(rows, row_hash, F.col("is_delayed"))
    remaining, quotas = sampler.sizes.copy(), []
    for share in shares:
        size = math.ceil(remaining.total() * Fraction(str(share)))
        n_delayed = math.floor(
            Fraction(size * remaining[1], remaining.total() or 1) + Fraction(1, 2)
        )
        remaining.subtract({0: size - n_delayed, 1: n_delayed})
        quotas += [(label, sampler.sizes[label] - remaining[label]) for label in (0, 1)]
    cutoffs = sampler.cutoffs(quotas)
    return [
        row_hash
        < F.when(F.col("is_delayed") == 1, delayed_cutoff).otherwise(on_time_cutoff)
        for on_time_cutoff, delayed_cutoff in zip(
            cutoffs[::2], cutoffs[1::2], strict=True
        )
    ]


def stratified_split(
    rows: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    validation_share: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``is_validation``, which flags a subset of 'train'."""
    is_test, is_held_out = build_stratified_predicates(
        rows, [test_share, validation_share], seed
    )
    split = F.when(is_test, "test").otherwise("train")
    return rows.withColumns({"split": split, "is_validation": is_held_out & ~is_test})


def with_folds(rows: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a stratified ``fold`` column, assigned round-robin in hash order within each class."""
    n_rows, n_on_time = rows.agg(
        F.count("*"), F.count_if(F.col("is_delayed") == 0)
    ).first()
    # Sorting is fast when the leading bytes of the first sort key decide most comparisons. The
    # class label alone has too few distinct values, so concatenate it with the hash.
    sort_key = F.concat(
        F.col("is_delayed").cast("string"), digest(seed, F.col("row_id"))
    )
    keyed = rows.withColumn("_turn", sort_key)
    ordered = with_position(keyed, ["_turn", "row_id"], n_rows, drop=["_turn"])
    index_in_class = (
        F.col("position") - 1 - F.col("is_delayed") * F.lit(n_on_time).cast("bigint")
    )
    return ordered.withColumn("fold", (index_in_class % folds).cast("int")).drop(
        "position"
    )


def class_weights(rows: DataFrame) -> DataFrame:
    """Compute a balanced row ``weight`` per class, so every class has the same total weight."""
    window = Window.partitionBy()
    weight = F.sum("n_rows").over(window) / (
        F.count("*").over(window) * F.col("n_rows")
    )
    return (
        rows.groupBy("is_delayed")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("weight", weight)
    )
