"""Bin assignment and weight of evidence (WoE) encoding using stored bins.

Bins are compiled into ``CASE`` expressions, so encoding needs no join or shuffle, runs in generated
code, and supports both batch and streaming DataFrames.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row

from scoreloom.functions.numeric import is_finite
from scoreloom.functions.sql import (
    case,
    aliased_columns,
    number,
    quoted,
    text,
    without_wholestage_codegen,
)
from scoreloom.operators.binning.woe import as_category, with_woe
from scoreloom.operators.core.frames import collect_settings_rows
from scoreloom.operators.core.long_form import unpivot, var_name


class BinLookup:
    """Maps values to bins using a table with ``var_name, bin_id, lower_edge, upper_edge, category, woe``.

    A value matches its variable's lowest ``bin_id`` whose range contains it (both edges inclusive) or
    whose category equals it exactly. A number within ``tolerance`` of an edge is treated as on that edge.
    """

    def __init__(self, bins: DataFrame, tolerance: float = 0.0):
        self._tolerance = tolerance
        self.bins: dict[str, list[Row]] = defaultdict(list)
        for row in sorted(
            collect_settings_rows(bins), key=lambda row: (row.bin_id, row.var_name)
        ):
            self.bins[row.var_name].append(row)

    def choose(
        self,
        df: DataFrame,
        variable: str,
        result_fn: Callable[[Row], str],
        otherwise: str,
    ) -> str:
        """Build a ``CASE`` expression that returns ``result_fn`` of the matching bin, or ``otherwise`` if none matches."""
        bins = self.bins[variable]
        if self._is_categorical(df, variable):
            value = as_category(df, variable)
            category_bins = [row for row in bins if row.category is not None]
            branches = [
                (f"{value} = {text(row.category)}", result_fn(row))
                for row in category_bins
            ]
        else:
            numeric_bins = [
                row for row in bins if None not in (row.lower_edge, row.upper_edge)
            ]
            branches = [(self._encloses(row), result_fn(row)) for row in numeric_bins]
        return case(branches, otherwise)

    def bin_id(self, df: DataFrame, variable: str) -> str:
        """Build a SQL expression for the matching bin's ID, or null if no bin matches."""
        return self.choose(df, variable, lambda row: f"{row.bin_id}L", "bigint(NULL)")

    def woe(self, df: DataFrame, variable: str) -> str:
        """Build a SQL expression for the matching bin's WoE.

        Unmatched finite numbers fall back to the first bin's WoE. All other unmatched values get 0.
        """
        first_woe = number(self.bins[variable][0].woe)
        numeric_fallback = f"if({is_finite(quoted(variable))}, {first_woe}, 0D)"
        otherwise = "0D" if self._is_categorical(df, variable) else numeric_fallback
        return self.choose(df, variable, lambda row: number(row.woe), otherwise)

    def with_woe_columns(self, df: DataFrame) -> DataFrame:
        """Add a ``<variable>_woe`` column for every variable."""
        woe_exprs = {
            f"{variable}_woe": without_wholestage_codegen(self.woe(df, variable))
            for variable in self.bins
        }
        return df.select("*", *aliased_columns(woe_exprs))

    def row_per_variable(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return one ``(*keep_cols, var_name, bin_id, woe)`` row per input row and variable."""
        match_exprs = [
            f"({self.bin_id(df, variable)}, {self.woe(df, variable)})"
            for variable in self.bins
        ]
        long_df = unpivot(
            df, match_exprs, "struct<bin_id: bigint, woe: double>", keep_cols
        )
        return long_df.select(*keep_cols, var_name(list(self.bins)), "value.*")

    def _is_categorical(self, df: DataFrame, variable: str) -> bool:
        has_only_categories = all(
            row.category is not None and row.lower_edge is None
            for row in self.bins[variable]
        )
        return (
            has_only_categories or df.schema[variable].dataType.typeName() == "string"
        )

    def _encloses(self, bin_row: Row) -> str:
        lower = number(bin_row.lower_edge - self._tolerance)
        upper = number(bin_row.upper_edge + self._tolerance)
        return f"{quoted(bin_row.var_name)} <= {upper} AND {quoted(bin_row.var_name)} >= {lower}"


def backtest(labelled_df: DataFrame, bins: DataFrame) -> DataFrame:
    """Compare each bin's stored WoE with the WoE observed in ``labelled_df``."""
    counts_df = (
        BinLookup(bins)
        .row_per_variable(labelled_df, ["target"])
        .groupBy("var_name", "bin_id")
        .agg(*aliased_columns(total="count(*)", bad="sum(target)"))
    )
    all_bins_df = (
        counts_df.unionByName(
            bins.selectExpr("var_name", "bin_id", "woe AS stored_woe"),
            allowMissingColumns=True,
        )
        .groupBy("var_name", *aliased_columns(bin_no="bin_id"))
        .agg(
            *aliased_columns(
                total="coalesce(sum(total), 0)",
                bad="coalesce(sum(bad), 0)",
                stored_woe="max(stored_woe)",
            )
        )
        .selectExpr(
            "*",
            "sum(if(bin_no IS NULL, total, 0)) OVER (PARTITION BY var_name) AS unmatched_rows",
        )
        .filter("bin_no IS NOT NULL")
    )
    return with_woe(all_bins_df).selectExpr(
        "bin_no AS bin_id",
        "var_name",
        "total",
        "good",
        "bad",
        "unmatched_rows",
        "stored_woe",
        "woe AS observed_woe",
        "iv AS observed_iv",
    )
