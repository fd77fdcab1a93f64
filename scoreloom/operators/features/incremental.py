"""A persisted feature table that is updated incrementally from batches of transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.features.activity import trading_moments
from scoreloom.operators.features.lookbacks import (
    prepare_customer_sales,
    build_lookback_columns,
    unpivot_lookbacks,
    within,
)
from scoreloom.sources.store import Store
from scoreloom.sources.workspace import checkpoint

_TOTALS_TABLE = "customer_totals"
_TIMESTAMPS_TABLE = "trading_moments"
_MEASURES = ("txn_count", "active_days", "sum_amount", "max_amount", "std_amount")


def _build_batch_aggs(lookback: str) -> dict[str, str]:
    amount = within(lookback, "amount")
    return {
        "txn_count": f"count({within(lookback, 'transaction_id')})",
        "amounts": f"count({amount})",
        "total": f"coalesce(sum({amount}), 0D)",
        "scatter": f"coalesce(var_pop({amount}) * count({amount}), 0D)",
        "lowest": f"min({amount})",
        "highest": f"max({amount})",
    }


def _build_merge_exprs(lookback: str) -> dict[str, str]:
    """Build expressions that merge the ``new`` and ``old`` totals, using Chan's formula for squared deviations."""

    def qualify_columns(measure: str) -> tuple[str, str]:
        return f"new.{measure}_{lookback}", f"old.{measure}_{lookback}"

    def build_sum_expr(measure: str) -> str:
        return "({} + coalesce({}, 0))".format(*qualify_columns(measure))

    (new_count, old_count), (new_total, old_total) = qualify_columns(
        "amounts"
    ), qualify_columns("total")
    mean_delta = (
        f"try_divide({new_total}, {new_count}) - try_divide({old_total}, {old_count})"
    )
    correction_term = f"try_divide(pow({mean_delta}, 2) * {new_count} * {old_count}, {build_sum_expr('amounts')})"
    return {
        "txn_count": build_sum_expr("txn_count"),
        "amounts": build_sum_expr("amounts"),
        "total": build_sum_expr("total"),
        "scatter": f"{build_sum_expr('scatter')} + coalesce({correction_term}, 0D)",
        "lowest": "least({}, {})".format(*qualify_columns("lowest")),
        "highest": "greatest({}, {})".format(*qualify_columns("highest")),
        "active_days": build_sum_expr("active_days"),
    }


def _build_feature_exprs(lookback: str) -> dict[str, str]:
    std = f"sqrt(scatter_{lookback} / (amounts_{lookback} - 1))"
    return {
        "sum_amount": f"total_{lookback}",
        "max_amount": f"coalesce(highest_{lookback}, 0D)",
        "std_amount": f"if(highest_{lookback} > lowest_{lookback}, {std}, 0D)",
    }


class IncrementalFeatureStore:
    """Lookback features per customer, updated from each batch (delivery) without rereading earlier ones.

    Stores mergeable totals per customer and, because distinct counts cannot be merged, the
    timestamps seen so far. A batch is committed when its totals are published together with its
    ID. Timestamps of uncommitted batches are ignored, so an update can be safely interrupted at any point.
    """

    def __init__(self, store: Store):
        self.store = store

    def deliveries(self) -> list[str]:
        """Return the IDs of the applied batches, oldest first."""
        return self.store.notes(_TOTALS_TABLE).get("deliveries", [])

    def apply(self, batch_id: str, transactions: DataFrame) -> bool:
        """Upsert the totals of the customers in a batch. Return False if the batch was already applied."""
        applied_batches = self.deliveries()
        if batch_id in applied_batches:
            return False
        timestamps, totals = self._summarise(
            prepare_customer_sales(transactions), applied_batches
        )
        if applied_batches:
            totals = (
                totals.alias("new")
                .join(
                    self.store.read(_TOTALS_TABLE).alias("old"), "customer_id", "left"
                )
                .select(
                    "customer_id",
                    *aliased_columns(
                        last_received_at="greatest(new.last_received_at, old.last_received_at)"
                    ),
                    *aliased_columns(
                        sale_rows="new.sale_rows + coalesce(old.sale_rows, 0)"
                    ),
                    *build_lookback_columns(_build_merge_exprs),
                )
            )
        recorded_batches = self.store.notes(_TIMESTAMPS_TABLE).get("deliveries", [])
        if batch_id not in recorded_batches:
            batch_timestamps = timestamps.withColumn("delivery", F.lit(batch_id))
            self.store.append(
                _TIMESTAMPS_TABLE,
                batch_timestamps,
                {"deliveries": [*recorded_batches, batch_id]},
            )
        self.store.upsert(
            _TOTALS_TABLE,
            totals,
            ["customer_id"],
            {"deliveries": [*applied_batches, batch_id]},
        )
        return True

    def reconcile(self, history: DataFrame) -> bool:
        """Recompute customers whose row count in ``history`` differs from the stored count. Return True if any did.

        ``history`` must hold every transaction that the applied batches should have contained. Unless a
        count differs, only its customer IDs are read.
        """
        applied_batches = self.deliveries()
        sales = prepare_customer_sales(history)
        row_counts = sales.groupBy("customer_id").agg(
            *aliased_columns(sale_rows="count(*)")
        )
        changed_customers = checkpoint(
            row_counts.join(
                self.store.read(_TOTALS_TABLE), row_counts.columns, "anti"
            ).select("customer_id")
        )
        if changed_customers.isEmpty():
            return False
        timestamps, totals = self._summarise(
            sales.join(changed_customers, "customer_id", "semi"), []
        )
        self.store.append(
            _TIMESTAMPS_TABLE,
            timestamps.withColumn("delivery", F.lit(applied_batches[-1])),
            self.store.notes(_TIMESTAMPS_TABLE),
        )
        self.store.upsert(
            _TOTALS_TABLE, totals, ["customer_id"], {"deliveries": applied_batches}
        )
        return True

    def features(self) -> DataFrame:
        """Return the current features, one row per customer and lookback."""
        wide_df = self.store.read(_TOTALS_TABLE).select(
            "*", *build_lookback_columns(_build_feature_exprs)
        )
        return unpivot_lookbacks(wide_df, _MEASURES, keep=["last_received_at"])

    def _summarise(
        self, sales: DataFrame, applied_batches: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the timestamps in ``sales`` and the per-customer totals to add to those of ``applied_batches``."""
        timestamps = checkpoint(
            trading_moments(sales).select("customer_id", "transaction_date", "days")
        )
        overall_aggs = aliased_columns(
            last_received_at="max(received_at)", sale_rows="count(*)"
        )
        totals = sales.groupBy("customer_id").agg(
            *overall_aggs, *build_lookback_columns(_build_batch_aggs)
        )
        return timestamps, totals.join(
            self._newly_active(timestamps, applied_batches), "customer_id"
        )

    def _newly_active(
        self, timestamps: DataFrame, applied_batches: list[str]
    ) -> DataFrame:
        """Count, per customer and lookback, the batch's timestamps not previously seen in that lookback."""
        join_keys = ["customer_id", "transaction_date"]
        if applied_batches:
            # Predicate pushdown on this bound lets Parquet skip all history before the batch's earliest sale.
            min_timestamp = timestamps.selectExpr(
                "string(min(transaction_date))"
            ).first()[0]
            seen_timestamps = (
                self.store.read(_TIMESTAMPS_TABLE)
                .filter(F.col("delivery").isin(applied_batches))
                .filter(
                    F.col("transaction_date")
                    >= F.lit(min_timestamp).cast("timestamp_ntz")
                )
                .groupBy(*join_keys)
                .agg(*aliased_columns(seen="true", seen_days="min(days)"))
            )
            timestamps = timestamps.join(seen_timestamps, join_keys, "left")
        else:
            timestamps = timestamps.select(
                "*", *aliased_columns(seen="boolean(NULL)", seen_days="bigint(NULL)")
            )

        def build_new_timestamp_aggs(lookback: str) -> dict[str, str]:
            timestamp = within(lookback, "transaction_date")
            previously_seen = within(lookback, "seen", "seen_days")
            return {
                "active_days": f"count_if({timestamp} IS NOT NULL AND {previously_seen} IS NULL)"
            }

        return timestamps.groupBy("customer_id").agg(
            *build_lookback_columns(build_new_timestamp_aggs)
        )
