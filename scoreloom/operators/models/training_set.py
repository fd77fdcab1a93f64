"""Prepared training data, checkpointed for repeated scans during model fitting."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.draws import DEFAULT_SEED, random_bits
from scoreloom.functions.sql import aliased_columns, number
from scoreloom.operators.core.blocks import as_matrix, packed
from scoreloom.operators.core.frames import (
    CONCURRENT_JOBS,
    Item,
    Result,
    map_concurrently,
)
from scoreloom.operators.labels import count_rows_by_class
from scoreloom.operators.preparation.resampling import Resampler
from scoreloom.operators.preparation.splits import compute_fold_sizes, with_folds
from scoreloom.sources.workspace import checkpoint

CLASS_WEIGHTS = ("balanced", "none")

_MAX_ROWS_PER_PARTITION = 500_000


def _partitions(num_rows: int) -> int:
    """Choose a partition count that limits scheduling overhead on small inputs and partition size on large ones."""
    return max(
        math.ceil(math.sqrt(num_rows / 2500)),
        math.ceil(num_rows / _MAX_ROWS_PER_PARTITION),
        1,
    )


def _repartition_deterministically(df: DataFrame, num_partitions: int) -> DataFrame:
    """Partition and sort by ``row_id`` for reproducibility, since Spark ML samples by partition and row position."""
    return df.repartition(num_partitions, "row_id").sortWithinPartitions("row_id")


def class_weights(
    class_counts: dict[int, int], class_weight: str
) -> tuple[float, float]:
    """Return the weights of a good and a bad row. ``"balanced"`` gives each class half of the total weight."""
    if class_weight == "none":
        return 1.0, 1.0
    num_rows = class_counts[0] + class_counts[1]
    return num_rows / (2 * class_counts[0]), num_rows / (2 * class_counts[1])


@dataclass(frozen=True)
class TrainingSet:
    """Training rows ``(row_id, target, features, fold)`` with their feature count and class counts.

    ``folds`` maps each cross-validation fold to its class counts. Fold 0 is never held out.
    """

    rows: DataFrame
    width: int
    sizes: dict[int, int]
    folds: dict[int, dict[int, int]]
    seed: int
    _results: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _lock: threading.RLock = field(
        default_factory=threading.RLock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls, points: DataFrame, width: int, folds: int = 0, seed: int = DEFAULT_SEED
    ) -> TrainingSet:
        """Build a checkpointed training set from ``points``, optionally assigning stratified folds."""
        class_counts = count_rows_by_class(points)
        df = (
            with_folds(points, class_counts, folds, seed)
            if folds
            else points.selectExpr("*", "0 AS fold")
        )
        partitioned_df = _repartition_deterministically(
            df, _partitions(sum(class_counts.values()))
        )
        return cls(
            checkpoint(partitioned_df),
            width,
            class_counts,
            compute_fold_sizes(class_counts, folds),
            seed,
        )

    @property
    def partitions(self) -> int:
        return _partitions(sum(self.sizes.values()))

    @property
    def has_both_classes(self) -> bool:
        return min(self.sizes.values()) > 0

    @property
    def bad_share(self) -> float:
        return self.sizes[1] / max(sum(self.sizes.values()), 1)

    def side_by_side(
        self, fit_fn: Callable[[Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Run fits concurrently. Each holds its own copy of the data, so they run sequentially if one fills the cluster."""
        spark = self.rows.sparkSession
        max_copies = (
            spark.sparkContext.defaultParallelism
            * _MAX_ROWS_PER_PARTITION
            // max(sum(self.sizes.values()), 1)
        )
        return map_concurrently(
            spark, fit_fn, items, min(max(max_copies, 1), CONCURRENT_JOBS)
        )

    def once(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Compute a value on first use and cache it for later fits. It must depend only on this training set."""
        with self._lock:
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def blocks(self) -> DataFrame:
        """Return ``target``, ``fold`` and ``features`` packed into blocks, checkpointed once and shared across fits."""
        return self.once(
            "packed",
            lambda: checkpoint(packed(self.rows.select("target", "fold", "features"))),
        )

    def sample(self, max_rows: int) -> np.ndarray:
        """Collect the features of up to ``max_rows`` rows, sampled deterministically by ``row_id``."""
        sort_key = F.expr(random_bits("row_id", "sample of features", self.seed))
        return as_matrix(
            self.rows.orderBy(sort_key)
            .limit(max_rows)
            .select("features")
            .toArrow()["features"]
        )

    def fold(self, fold: int) -> DataFrame:
        return self.rows.filter(f"fold = {fold}")

    def sizes_without(self, fold: int) -> dict[int, int]:
        return {
            target: count - self.folds[fold][target]
            for target, count in self.sizes.items()
        }

    def without(self, fold: int) -> TrainingSet:
        train_df = self.rows.filter(f"fold <> {fold}")
        class_counts = self.sizes_without(fold)
        return self.once(
            ("without", fold),
            lambda: replace(self, rows=train_df, sizes=class_counts, folds={}),
        )

    def for_one_of(self, num_fits: int) -> TrainingSet:
        """Return this training set with its partition count scaled down for one of ``num_fits`` concurrent fits.

        Every task of a tree fit builds a histogram per node, so extra partitions multiply the work.
        """
        num_partitions = max(
            math.ceil(self.partitions / num_fits),
            math.ceil(sum(self.sizes.values()) / _MAX_ROWS_PER_PARTITION),
        )
        return (
            replace(
                self, rows=_repartition_deterministically(self.rows, num_partitions)
            )
            if num_partitions < self.partitions
            else self
        )

    def resampled(self, strategy: str) -> TrainingSet:
        """Return a training set rebalanced with ``strategy``, without folds."""
        resampled_df = Resampler(self.rows.drop("fold"), self.seed).training_points(
            strategy
        )
        return TrainingSet.of(resampled_df, self.width, seed=self.seed)

    def resampled_around(self, fold: int, strategy: str) -> TrainingSet:
        """Hold out ``fold`` unchanged and resample the remaining rows without it to avoid leakage."""
        resampled = self.without(fold).resampled(strategy)
        class_counts = {
            target: count + self.folds[fold][target]
            for target, count in resampled.sizes.items()
        }
        return replace(
            self,
            rows=resampled.rows.unionByName(self.fold(fold)),
            sizes=class_counts,
            folds={fold: self.folds[fold]},
        )

    def labelled_vectors(self, class_weight: str) -> DataFrame:
        """Return the rows in Spark ML's input schema: ``features``, ``label`` and ``weight``."""
        good_weight, bad_weight = class_weights(self.sizes, class_weight)
        return self.rows.select(
            array_to_vector("features").alias(
                "features", metadata={"ml_attr": {"num_attrs": self.width}}
            ),
            F.col("target")
            .cast("double")
            .alias("label", metadata={"ml_attr": {"type": "binary"}}),
            *aliased_columns(
                weight=f"if(target = 1, {number(bad_weight)}, {number(good_weight)})"
            ),
        )
