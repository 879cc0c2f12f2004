"""Deterministic, exact-size train/test splits and class weights.

Each row is assigned a seeded hash of its key, and the rows with the smallest hashes form the test
set. The cutoff is found by iteratively refining a histogram of the hashes, so the rows are never
sorted or shuffled, and the result is independent of row order and partitioning.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, when, xxhash64

from barsmith.functions.numbers import integer_divide
from barsmith.operators.series import Series, running_total
from barsmith.operators.skew import lookup_join
from barsmith.session import materialize

SEED = 42
HASH_BITS = 64
HISTOGRAM_BITS = 8

# The cutoff search switches to a top-k query once k is at most this value.
FINAL_SEARCH_ROWS = 5000


@dataclass(frozen=True)
class Split:
    """Rows assigned to 'train' or 'test' in ``subset``, with per-stratum sizes for both sets.

    ``train_counts`` holds the actual training row counts. They are lower than ``train_sizes`` only
    when the key at the cutoff is duplicated, since all of its duplicates go to the test set.
    """

    rows: DataFrame
    train_sizes: dict[Hashable, int]
    test_sizes: dict[Hashable, int]
    train_counts: dict[Hashable, int] | None = None

    @property
    def train(self) -> DataFrame:
        return self.rows.where(col("subset") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(col("subset") == "test")

    @property
    def n_train(self) -> int:
        return sum(self.train_sizes.values())

    @property
    def n_test(self) -> int:
        return sum(self.test_sizes.values())


def allocate_test_counts(
    sizes: Mapping[Hashable, int], test_share: Fraction
) -> dict[Hashable, int]:
    """Allocate ``ceil(test_share * n)`` test rows across strata by the largest remainder method.

    Ties are broken in favor of the lower stratum.
    """
    total = sum(sizes.values())
    n_test = math.ceil(test_share * total)
    test_sizes = {stratum: n_test * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(n_test * sizes[stratum] % total), stratum)
    )
    for stratum in by_remainder[: n_test - sum(test_sizes.values())]:
        test_sizes[stratum] += 1
    return test_sizes


def random_sort_key(key: Sequence[str], seed: int = SEED) -> Column:
    """Build a pseudorandom sort key from two seeded hashes of ``key``; the second breaks ties."""
    return struct(
        xxhash64(lit(seed), *key).alias("draw"),
        xxhash64(*key, lit(seed)).alias("tiebreak"),
    )


def holdout_split(
    rows: DataFrame,
    key: Sequence[str],
    test_share: Fraction,
    stratify: str | None = None,
    seed: int = SEED,
) -> Split:
    """Randomly assign exactly ``ceil(test_share * n)`` rows to the test set.

    ``key`` must be unique. If ``stratify`` names a label column, each class is sampled
    proportionally, and rows with a null label are in neither subset. The input is scanned several
    times, so materialize it first if it is expensive to compute.
    """
    stratum = col(stratify) if stratify else lit(0)
    sort_key = random_sort_key(key, seed)
    has_stratum = stratum.isNotNull()
    hashes = rows.where(has_stratum).select(
        stratum.alias("stratum"), sort_key.alias("ticket")
    )

    histograms = _hash_histograms(hashes, HASH_BITS - HISTOGRAM_BITS)
    sizes = {value: sum(histogram.values()) for value, histogram in histograms.items()}
    test_sizes = allocate_test_counts(sizes, test_share)

    is_test, train_counts = lit(False), dict(sizes)
    cutoff_ranks = {value: size for value, size in test_sizes.items() if size}
    for value, (cutoff, n_duplicates) in _nth_hash_per_stratum(
        hashes, cutoff_ranks, histograms
    ).items():
        is_test |= (stratum == value) & (sort_key <= cutoff)
        train_counts[value] -= test_sizes[value] + n_duplicates
    assigned = rows.withColumn(
        "subset", when(is_test, "test").when(has_stratum, "train")
    )
    train_sizes = {value: sizes[value] - test_sizes[value] for value in sizes}
    return Split(assigned, train_sizes, test_sizes, train_counts)


def holdout_within_groups(
    rows: DataFrame,
    groups: Sequence[str],
    key: Sequence[str],
    test_share: Fraction,
    label_col: str,
    seed: int = SEED,
) -> DataFrame:
    """Split each group like ``holdout_split``, stratified by a 0/1 label.

    Scales to many groups of any size.
    """
    stratum_cols = [*groups, label_col]
    sizes = rows.groupBy(stratum_cols).agg(F.count("*").alias("_size"))
    sizes = sizes.withColumn("_total", F.sum("_size").over(Window.partitionBy(*groups)))
    ranked = Series.of(
        rows.withColumn("_one", lit(1)), stratum_cols, [random_sort_key(key, seed)]
    ).derive(
        lambda df, window: df.withColumn("_rank", running_total("_one", window)),
        summed=["_one"],
    )
    with_sizes = lookup_join(ranked.rows, sizes, stratum_cols, "inner")
    total = col("_total")
    denominator = test_share.denominator
    scaled_quota = integer_divide(
        total * test_share.numerator + denominator - 1, denominator
    ) * col("_size")
    # With two classes, largest remainder rounds to the nearest integer; ties go to class 0.
    margin = 2 * scaled_quota - (2 * col("_rank") - 1) * total
    is_test = (margin > 0) | ((margin == 0) & (col(label_col) == 0))
    return with_sizes.select(
        *rows.columns, when(is_test, "test").otherwise("train").alias("subset")
    )


def class_counts(rows: DataFrame, label_col: str = "target") -> DataFrame:
    """Count the rows in each class."""
    return rows.groupBy(label_col).agg(F.count("*").alias("n_rows"))


def balanced_weights(rows: DataFrame, label_col: str = "target") -> DataFrame:
    """Return each class's share of the rows and the sample weight that equalizes class totals."""
    global_window = Window.partitionBy()
    total = F.sum("n_rows").over(global_window)
    n_classes = F.count("*").over(global_window)
    return class_counts(rows, label_col).withColumns(
        {"share": col("n_rows") / total, "weight": total / (n_classes * col("n_rows"))}
    )


def _bucket(shift: int) -> Column:
    return shiftright("ticket.draw", shift)


def _hash_histograms(hashes: DataFrame, shift: int) -> dict[Hashable, dict[int, int]]:
    """Count the hashes in each bucket per stratum, in ascending bucket order."""
    histograms = {}
    counts = hashes.groupBy("stratum", _bucket(shift)).count()
    for stratum, bucket, count in sorted(counts.collect()):
        histograms.setdefault(stratum, {})[bucket] = count
    return histograms


def _nth_hash_per_stratum(
    hashes: DataFrame,
    ranks: dict[Hashable, int],
    histograms: dict[Hashable, dict[int, int]],
) -> dict[Hashable, tuple[Column, int]]:
    """Find the ``_nth_smallest_hash`` at each stratum's 1-based rank from leading-bit histograms.

    Candidates for all strata are filtered together, so more strata do not require more passes.
    """
    shift, ranks, cutoffs = HASH_BITS - HISTOGRAM_BITS, dict(ranks), {}
    while ranks:
        is_candidate = lit(False)
        for stratum in ranks:
            for bucket, count in histograms[stratum].items():
                if ranks[stratum] <= count:
                    break
                ranks[stratum] -= count
            is_candidate |= (col("stratum") == stratum) & (_bucket(shift) == bucket)
        pending_ranks = {
            stratum: n for stratum, n in ranks.items() if n > FINAL_SEARCH_ROWS
        }
        if pending_ranks and shift == 0:
            raise ValueError("The key of a split must be unique")
        hashes = materialize(hashes.where(is_candidate))
        for stratum, n in ranks.items():
            if stratum not in pending_ranks:
                cutoffs[stratum] = _nth_smallest_hash(
                    hashes.where(col("stratum") == stratum), n
                )
        ranks, shift = pending_ranks, shift - HISTOGRAM_BITS
        if ranks:
            histograms = _hash_histograms(hashes, shift)
    return cutoffs


def _nth_smallest_hash(hashes: DataFrame, n: int) -> tuple[Column, int]:
    """Return the ``n``-th smallest hash (for small ``n``) and how many duplicates rank after it."""
    fields = hashes.orderBy("ticket").limit(n).agg(F.max("ticket")).first()[0].asDict()
    cutoff = struct(
        *[lit(value).cast("bigint").alias(name) for name, value in fields.items()]
    )
    return cutoff, hashes.where(col("ticket") <= cutoff).count() - n
