"""Exact-size stratified sampling. Results depend on ``row_id`` and the seed, not on partitioning or row order."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from scoreloom.functions.draws import DEFAULT_SEED, random_bits
from scoreloom.functions.sql import case, aliased_columns
from scoreloom.operators.core.ordered import draws_at_ranks
from scoreloom.operators.labels import count_rows_by_class, report_class_distribution

TEST_FRACTION = 0.2
NUM_FOLDS = 5


def _with_stratified_bucket(
    df: DataFrame,
    bucket_sizes: Mapping[int, Sequence[int]],
    salt: str,
    seed: int,
    stratum: str = "target",
) -> DataFrame:
    """Add a zero-based bucket index ``_part``, given the ``bucket_sizes`` of each ``stratum``.

    Each stratum is ordered by a pseudo-random key and split into buckets. Only the boundary keys are looked
    up. Each row is then assigned by comparing its key with them, which avoids shuffling the rows themselves.
    """
    keyed_df = df.select("*", *aliased_columns(_draw=random_bits("row_id", salt, seed)))
    boundaries = [
        (key, bucket, end)
        for key, sizes in bucket_sizes.items()
        for bucket, end in enumerate(accumulate(sizes))
        if end
    ]
    upper_bounds = draws_at_ranks(
        keyed_df.select(*aliased_columns(stratum=stratum, draw="_draw")),
        {(key, end) for key, _, end in boundaries},
        rows=sum(map(sum, bucket_sizes.values())),
    )
    branches = [
        (f"{stratum} = {key} AND _draw <= {upper_bounds[key, end]}L", str(bucket))
        for key, bucket, end in boundaries
    ]
    return keyed_df.select("*", *aliased_columns(_part=case(branches, "0"))).drop(
        "_draw"
    )


def _compute_even_bucket_sizes(num_rows: int, num_buckets: int) -> list[int]:
    return [
        (num_rows + num_buckets - bucket) // num_buckets
        for bucket in range(1, num_buckets + 1)
    ]


def compute_split_sizes(
    class_counts: Mapping[int, int], test_share: float = TEST_FRACTION
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the row counts per class for the training and test sets. The test set size is rounded up."""
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    num_rows = class_counts[0] + class_counts[1]
    num_test_rows = math.ceil(num_rows * Fraction(str(test_share)))
    num_test_positives = (
        (2 * num_test_rows * class_counts[1] + num_rows) // (2 * num_rows)
        if num_rows
        else 0
    )
    test_counts = {0: num_test_rows - num_test_positives, 1: num_test_positives}
    return {
        target: class_counts[target] - test_counts[target] for target in test_counts
    }, test_counts


def with_split(
    df: DataFrame,
    test_share: float = TEST_FRACTION,
    folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
    stratify: bool = True,
) -> DataFrame:
    """Add ``data_split`` and, for training rows, ``fold``. ``stratify`` preserves class proportions in each split and fold."""
    train_counts, test_counts = compute_split_sizes(
        count_rows_by_class(df) if stratify else {0: df.count(), 1: 0}, test_share
    )
    if stratify:
        report_class_distribution("Training set", train_counts)
        report_class_distribution("Test set", test_counts)
    bucket_sizes = {
        key: [test_counts[key], *_compute_even_bucket_sizes(train_counts[key], folds)]
        for key in test_counts
    }
    split_cols = aliased_columns(
        data_split="if(_part > 0, 'train', 'test')", fold="nullif(_part, 0)"
    )
    return (
        _with_stratified_bucket(
            df, bucket_sizes, "split", seed, "target" if stratify else "0"
        )
        .select("*", *split_cols)
        .drop("_part")
    )


def with_folds(
    df: DataFrame,
    class_counts: Mapping[int, int],
    folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a one-based ``fold`` column without a shuffle. Within each class, fold sizes differ by at most one row."""
    bucket_sizes = {
        target: _compute_even_bucket_sizes(count, folds)
        for target, count in class_counts.items()
    }
    return (
        _with_stratified_bucket(df, bucket_sizes, "folds", seed)
        .select("*", *aliased_columns(fold="_part + 1"))
        .drop("_part")
    )


def compute_fold_sizes(
    class_counts: Mapping[int, int], folds: int
) -> dict[int, dict[int, int]]:
    """Return the number of rows per class that ``with_folds`` assigns to each fold."""
    counts_by_fold = zip(
        *(_compute_even_bucket_sizes(count, folds) for count in class_counts.values())
    )
    return {
        fold: dict(zip(class_counts, counts))
        for fold, counts in enumerate(counts_by_fold, 1)
    }


def undersample(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Downsample the majority class to exactly the minority class size. Single-class input is returned unchanged."""
    class_counts = count_rows_by_class(df)
    minority_count = min(class_counts.values())
    if minority_count in (0, max(class_counts.values())):
        return df
    bucket_sizes = {
        target: [minority_count, count - minority_count]
        for target, count in class_counts.items()
    }
    return (
        _with_stratified_bucket(df, bucket_sizes, "undersample", seed)
        .filter("_part = 0")
        .drop("_part")
    )
