"""Neighbour-based class rebalancing: SMOTE variants, Tomek links and edited nearest neighbours (ENN)."""

import logging
import threading
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame

from scoreloom.functions.draws import (
    DEFAULT_SEED,
    random_bits,
    random_choice,
    random_fraction,
)
from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.core.frames import run_concurrently
from scoreloom.operators.core.ordered import shuffled_rank
from scoreloom.operators.labels import count_rows_by_class
from scoreloom.operators.neighbours.search import NUM_PROBES, nearest_neighbours
from scoreloom.operators.preparation.splits import undersample
from scoreloom.sources.workspace import checkpoint

log = logging.getLogger(__name__)

STRATEGIES = (
    "none",
    "smote",
    "adasyn",
    "borderline",
    "tomek",
    "smoteenn",
    "smotetomek",
    "undersample",
)
SMOTE_NEIGHBOURS = 5
BORDERLINE_NEIGHBOURS = 10
ENN_NEIGHBOURS = 3

_ROWS_PER_CHUNK = 4096
_NULL_LINEAGE_COLUMNS = {
    "seed_row_id": "bigint(NULL)",
    "partner_row_id": "bigint(NULL)",
    "gap": "double(NULL)",
    "copy_no": "bigint(NULL)",
}


def find_tomek_links(neighbours_df: DataFrame) -> DataFrame:
    """Return the ``row_id`` of both rows in every Tomek link (mutual nearest neighbours of different classes)."""
    return (
        neighbours_df.filter("neighbour_rank = 1 AND target <> neighbour_target")
        .groupBy(
            *aliased_columns(
                low="least(row_id, neighbour_id)", high="greatest(row_id, neighbour_id)"
            )
        )
        .count()
        .filter("count = 2")
        .selectExpr("explode(array(low, high)) AS row_id", "true AS in_link")
    )


class Resampler:
    """Resamples points ``(row_id, target, features)``, reusing neighbour searches across strategies.

    Oversampling returns the input rows plus synthetic minority rows. A synthetic row has no ``row_id``
    and is interpolated at the fraction ``gap`` of the way from ``seed_row_id`` to ``partner_row_id``, one of
    the seed row's five nearest minority neighbours. ``copy_no`` numbers the synthetic rows of each seed row.

    Neighbour searches probe a fixed number of cells per row; only ``tomek`` uses an exact search.
    The points are read several times, so they should be a materialized table or a projection of one.
    """

    def __init__(self, points: DataFrame, seed: int = DEFAULT_SEED):
        self.points = points
        self.seed = seed
        class_counts = count_rows_by_class(self.points)
        self._rarer = 1 if class_counts[1] <= class_counts[0] else 0
        self._minority = self.points.filter(f"target = {self._rarer}")
        self._minority_size = class_counts[self._rarer]
        self._balanced_size = 2 * max(class_counts.values())
        self._shortfall = (
            abs(class_counts[0] - class_counts[1])
            if self._minority_size > SMOTE_NEIGHBOURS
            else 0
        )
        self._results: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = defaultdict(threading.Lock)

    def smote(self) -> DataFrame:
        """Add synthetic rows from uniformly sampled seed rows until the classes are balanced."""
        return self._oversample(
            self._uniform_quotas(self._minority, self._minority_size)
        )

    def adasyn(self) -> DataFrame:
        """Oversample each minority row in proportion to ``hardness``, the majority count among its five nearest neighbours."""
        hardness_df = self._surroundings().selectExpr(
            "row_id", "near_majority AS hardness"
        )
        total_hardness = hardness_df.selectExpr("sum(hardness)").first()[0]
        quotas_df = None
        if total_hardness and self._shortfall:
            quotas_df = hardness_df.selectExpr(
                "row_id",
                f"bigint(rint({self._shortfall}D * hardness / {total_hardness})) AS quota",
            )
        return self._oversample(quotas_df, hardness_df)

    def borderline(self) -> DataFrame:
        """Oversample only ``in_danger`` rows: at least half, but not all, of their ten nearest neighbours are majority rows."""
        in_danger = f"wider_majority >= {BORDERLINE_NEIGHBOURS // 2} AND wider_majority < {BORDERLINE_NEIGHBOURS}"
        flagged_df = self._surroundings().select(
            "row_id", *aliased_columns(in_danger=in_danger)
        )
        seeds_df = flagged_df.filter("in_danger")
        return self._oversample(
            self._uniform_quotas(seeds_df, seeds_df.count()), flagged_df
        )

    def tomek(self) -> DataFrame:
        """Add each row's nearest neighbour and set ``kept`` to false for the majority row of each Tomek link."""
        neighbours_df = checkpoint(nearest_neighbours(self.points, 1))
        nearest_df = neighbours_df.selectExpr(
            "row_id", "neighbour_id AS nearest_row_id", "distance"
        )
        return (
            self.points.join(nearest_df, "row_id", "left")
            .join(find_tomek_links(neighbours_df), "row_id", "left")
            .fillna(False, ["in_link"])
            .select(
                "*", *aliased_columns(kept=f"NOT in_link OR target = {self._rarer}")
            )
        )

    def smote_enn(self) -> DataFrame:
        """Return the ``smote`` rows with a ``sample_id``, flagged ``kept`` if their three nearest neighbours share their class."""
        mismatched_df = (
            self._sample_neighbours()
            .filter("target <> neighbour_target")
            .selectExpr("row_id AS sample_id", "false AS kept")
            .distinct()
        )
        return (
            self._samples()
            .join(mismatched_df, "sample_id", "left")
            .fillna(True, ["kept"])
        )

    def smote_tomek(self) -> DataFrame:
        """Return the ``smote`` rows with a ``sample_id``, setting ``kept`` to false for both rows of each Tomek link."""
        links_df = find_tomek_links(self._sample_neighbours()).selectExpr(
            "row_id AS sample_id", "false AS kept"
        )
        return (
            self._samples().join(links_df, "sample_id", "left").fillna(True, ["kept"])
        )

    def training_points(self, strategy: str) -> DataFrame:
        """Return the points resampled with one of the ``STRATEGIES``, or unchanged if the strategy is unknown."""
        samplers = {
            "none": lambda: self.points,
            "smote": lambda: self._identified(self.smote()),
            "adasyn": lambda: self._identified(self.adasyn()),
            "borderline": lambda: self._identified(self.borderline()),
            "tomek": lambda: checkpoint(self.tomek().filter("kept")),
            "smoteenn": lambda: checkpoint(self.smote_enn().filter("kept")),
            "smotetomek": lambda: checkpoint(self.smote_tomek().filter("kept")),
            "undersample": lambda: checkpoint(undersample(self.points, self.seed)),
        }
        if strategy not in samplers:
            log.warning(
                "Unknown sampling strategy %r; the rows stay as they are", strategy
            )
            return self.points
        resampled_df = samplers[strategy]()
        id_column = "sample_id" if "sample_id" in resampled_df.columns else "row_id"
        return resampled_df.selectExpr(f"{id_column} AS row_id", "target", "features")

    def _identified(self, oversampled_df: DataFrame) -> DataFrame:
        """Assign each synthetic row a 64-bit hash of its lineage as its id, and checkpoint the result."""
        row_id = f"coalesce(row_id, {random_bits('seed_row_id, copy_no', 'sample', self.seed)})"
        return checkpoint(
            oversampled_df.select(*aliased_columns(row_id=row_id), "target", "features")
        )

    def _once(self, cache_key: str, compute: Callable[[], DataFrame]) -> DataFrame:
        with self._locks[cache_key]:
            if cache_key not in self._results:
                self._results[cache_key] = checkpoint(compute())
        return self._results[cache_key]

    def _partners(self) -> DataFrame:
        """Return the ids and features of each minority row's nearest minority neighbours."""

        def find_minority_neighbours() -> DataFrame:
            neighbours_df = nearest_neighbours(
                self._minority, SMOTE_NEIGHBOURS, with_features=True, probes=NUM_PROBES
            )
            partners_expr = "sort_array(collect_list(struct(neighbour_id, neighbour_features AS features)))"
            return neighbours_df.groupBy("row_id").agg(
                *aliased_columns(partners=partners_expr)
            )

        return self._once("partners", find_minority_neighbours)

    def _surroundings(self) -> DataFrame:
        """Count the majority rows among each minority row's five and ten nearest neighbours.

        ``_partners`` runs concurrently because its result is needed next.
        """

        def count_majority_neighbours() -> DataFrame:
            # Each row matches itself, unless its lower-id duplicates outnumber the requested neighbours.
            neighbours_df = nearest_neighbours(
                self.points,
                BORDERLINE_NEIGHBOURS + 1,
                self._minority,
                probes=NUM_PROBES,
            )
            rank_expr = "count_if(neighbour_id <> row_id) OVER (PARTITION BY row_id ORDER BY neighbour_rank) AS place"
            count_exprs = {
                name: f"int(count_if(neighbour_target <> target AND place <= {k}))"
                for name, k in (
                    ("near_majority", SMOTE_NEIGHBOURS),
                    ("wider_majority", BORDERLINE_NEIGHBOURS),
                )
            }
            return (
                neighbours_df.selectExpr("*", rank_expr)
                .groupBy("row_id")
                .agg(*aliased_columns(count_exprs))
            )

        return run_concurrently(
            self.points.sparkSession,
            lambda: self._once("surroundings", count_majority_neighbours),
            self._partners,
        )[0]

    def _samples(self) -> DataFrame:
        return self._once("samples", lambda: self._numbered(self.smote()))

    def _sample_neighbours(self) -> DataFrame:
        points = self._samples().selectExpr("sample_id AS row_id", "target", "features")
        return self._once(
            "sample neighbours",
            lambda: nearest_neighbours(points, ENN_NEIGHBOURS, probes=NUM_PROBES),
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        id_exprs = ["coalesce(row_id, seed_row_id)", "coalesce(copy_no, 0)"]
        ranked_df = shuffled_rank(
            checkpoint(df), [], id_exprs, "sample", self.seed, self._balanced_size
        )
        return ranked_df.withColumnRenamed("place", "sample_id")

    def _uniform_quotas(self, seeds_df: DataFrame, num_seeds: int) -> DataFrame | None:
        """Assign each required synthetic row to a uniformly sampled seed row and return the count per seed row."""
        if not (num_seeds and self._shortfall):
            return None
        draws_df = self.points.sparkSession.range(self._shortfall)
        quotas_df = draws_df.groupBy(
            *aliased_columns(place=random_choice("id", "seed", self.seed, num_seeds))
        ).agg(*aliased_columns(quota="count(*)"))
        ranked_df = shuffled_rank(
            seeds_df.select("row_id"), [], ["row_id"], "seeds", self.seed, num_seeds
        )
        return ranked_df.join(quotas_df, "place").drop("place")

    def _oversample(
        self, quotas_df: DataFrame | None, annotations_df: DataFrame | None = None
    ) -> DataFrame:
        original_df = (
            self.points
            if annotations_df is None
            else self.points.join(annotations_df, "row_id", "left")
        )
        original_df = original_df.select("*", *aliased_columns(_NULL_LINEAGE_COLUMNS))
        if quotas_df is None:
            return original_df
        partner_expr = f"element_at(partners, int({random_choice('row_id, copy_no', 'partner', self.seed, SMOTE_NEIGHBOURS)}))"
        # A few seed rows may have very large quotas, so split them into chunks and repartition to avoid skew.
        synthetic_df = (
            quotas_df.filter("quota > 0")
            .join(self._minority, "row_id")
            .join(self._partners(), "row_id")
            .selectExpr(
                "*", f"explode(sequence(1L, quota, {_ROWS_PER_CHUNK}L)) AS burst"
            )
            .repartition("row_id", "burst")
            .selectExpr(
                "*",
                f"explode(sequence(burst, least(burst + {_ROWS_PER_CHUNK - 1}, quota))) AS copy_no",
            )
            .select(
                "*",
                *aliased_columns(
                    partner=partner_expr,
                    gap=random_fraction("row_id, copy_no", "gap", self.seed),
                ),
            )
            .selectExpr(
                "target",
                "zip_with(features, partner.features, (own, other) -> own + gap * (other - own)) AS features",
                "row_id AS seed_row_id",
                "partner.neighbour_id AS partner_row_id",
                "gap",
                "copy_no",
            )
        )
        return original_df.unionByName(synthetic_df, allowMissingColumns=True)
