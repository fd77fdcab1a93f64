"""Tests for core utilities: SQL literals, quantiles, running totals and skew-resistant joins."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from scoreloom.functions.dates import whole_days
from scoreloom.functions.probability import normal_p_value, student_p_value
from scoreloom.functions.sql import aliased_columns, number, text
from scoreloom.operators.core import frames, tallies
from scoreloom.operators.core.blocks import packed, sum_over_blocks
from scoreloom.operators.core.ordered import running_totals, shuffled_rank
from scoreloom.operators.core.quantiles import (
    class_quantiles,
    column_quantiles,
    quantile_levels,
    group_quantiles,
)
from scoreloom.operators.core.skew import join_group_summary, salted_join
from tests.support import assert_same_rows, to_pandas

rng = np.random.default_rng(1)
SERIES = [
    rng.normal(size=3000),
    1e9 + rng.random(3000),
    np.concatenate([np.zeros(2000), rng.lognormal(0, 9, 1000)]),
    10.0 ** -rng.integers(1, 320, 500).astype(float),
    np.array([1.0, np.nextafter(1.0, 2), np.nextafter(1.0, 0)] * 40),
    np.array([-0.0, 0.0, -5.0]),
    np.array([3.0, 4.0]),
    np.array([7.0]),
]


@pytest.fixture(scope="module")
def values(spark):
    long_pdf = pd.concat(
        [
            pd.DataFrame({"var_no": var_no, "value": series})
            for var_no, series in enumerate(SERIES)
        ]
    )
    return spark.createDataFrame(long_pdf, "var_no int, value double").repartition(5)


@pytest.fixture(scope="module")
def series_table(spark):
    """Return a wide DataFrame with one NaN-padded column per series and a binary target."""
    wide_pdf = pd.DataFrame(
        {str(var_no): pd.Series(series) for var_no, series in enumerate(SERIES)}
    )
    return spark.createDataFrame(
        wide_pdf.assign(target=np.arange(len(wide_pdf)) % 2)
    ).repartition(5)


def test_literals_and_aliases_preserve_special_characters_and_values(spark):
    special_text = "it's \\n ${spark.app.name} `é😀`\n"
    inexact_float = 0.1 + 0.2
    row = (
        spark.range(1)
        .select(
            *aliased_columns(
                {"a`b.c": text(special_text)},
                x=number(inexact_float),
                y=number(-math.inf),
            )
        )
        .first()
    )
    assert row.asDict() == {"a`b.c": special_text, "x": inexact_float, "y": -math.inf}


@pytest.mark.parametrize(
    ("later", "days"),
    [
        ("2024-01-01 23:00:00", -1),
        ("2024-01-02 02:00:00", 0),
        ("2024-01-01 00:30:00", -1),
        ("2024-01-03 00:30:00", 1),
    ],
)
def test_days_are_rounded_down(spark, later, days):
    days_expr = whole_days(
        f"(TIMESTAMP_NTZ '{later}' - TIMESTAMP_NTZ '2024-01-02 00:30:00')"
    )
    assert spark.range(1).selectExpr(days_expr).first()[0] == days


@pytest.mark.parametrize("degrees", [1, 2, 7, 1000, 199_999, 200_001, 10**7])
@pytest.mark.parametrize("t", [0.0, 0.01, -1.0, 1.75, 6.0])
def test_student_p_value_matches_numerical_integration(t, degrees):
    def integrate_tail(start_angle: float) -> float:
        angles = np.linspace(
            start_angle, min(math.pi / 2, 14 / math.sqrt(degrees)), 400_001
        )
        return np.trapezoid(
            np.exp((1 - degrees) / 2 * np.log1p(np.tan(angles) ** 2)), angles
        )

    expected = integrate_tail(math.atan(abs(t) / math.sqrt(degrees))) / integrate_tail(
        0
    )
    assert student_p_value(t, degrees) == pytest.approx(expected, abs=5e-10)


def test_normal_p_value():
    assert normal_p_value(-1.959963984540054) == pytest.approx(0.05)


@pytest.mark.parametrize(
    "limits", [{}, {"NEW_CELLS_PER_SCAN": 64, "_CELLS_PER_SCAN": 1000}]
)
def test_column_quantiles_are_exact_regardless_of_scan_count(
    series_table, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(tallies, name, limit)
    actual = column_quantiles(
        series_table, series_table.columns[:-1], quantile_levels(8)
    )
    for quantiles, series in zip(actual.values(), SERIES, strict=True):
        np.testing.assert_allclose(
            quantiles, np.quantile(series, np.linspace(0, 1, 9)), rtol=4e-16
        )


def test_class_quantiles_match_column_quantiles_per_class(series_table, many_scans):
    columns = series_table.columns[:-1]
    levels = [Fraction(0), Fraction(1, 3), Fraction(9, 10)]
    assert class_quantiles(series_table, columns, levels) == {
        (name, target): quantiles
        for target in (0, 1)
        for name, quantiles in column_quantiles(
            series_table.where(f"target = {target}"), columns, levels
        ).items()
    }


def test_group_quantiles_match_column_quantiles(values, series_table, as_on_a_cluster):
    counts_df = values.groupBy(*aliased_columns(name="string(var_no)"), "value").agg(
        *aliased_columns(rows="count(*)")
    )
    expected = column_quantiles(
        series_table, series_table.columns[:-1], quantile_levels(10)
    )
    assert dict(group_quantiles(counts_df, ["name"], 10).collect()) == expected


def test_sum_over_blocks_tree_aggregates_many_partitions(spark):
    blocks = packed(
        spark.range(1000, numPartitions=70).selectExpr(
            "1 AS one", "array(id, -id) AS pair"
        )
    )
    assert list(
        sum_over_blocks(blocks, lambda block: block.sum(axis=0), (3,), 5000)
    ) == [1000, 499_500, -499_500]


def test_running_totals_match_window_function(spark, as_on_a_cluster):
    df = spark.range(5000, numPartitions=7).selectExpr(
        "id", "int(id % 9 > 0) AS key", "id % 5 AS n"
    )
    expected_df = df.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY key ORDER BY id DESC) AS running_n",
        "sum(n) OVER (PARTITION BY key) AS total_n",
    )
    assert_same_rows(running_totals(df, ["key"], ["-id"], ["n"]), expected_df)


def test_running_totals_distribute_duplicate_rows_across_partitions(
    spark, as_on_a_cluster
):
    duplicates_df = spark.range(8000, numPartitions=16).selectExpr(
        "0 AS key", "id * 0 AS value", "1 AS n"
    )
    actual = to_pandas(
        running_totals(duplicates_df, ["key"], ["value"], ["n"]).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert sorted(actual.running_n) == list(range(1, 8001))
    assert actual.task.nunique() > 2


def test_shuffled_rank_depends_on_ids_and_seed_only(spark):
    df = spark.range(500).selectExpr("id", "id % 2 AS key")
    ranks = to_pandas(shuffled_rank(df, ["key"], ["id"], "test", 1), "id").place
    assert ranks.equals(
        to_pandas(
            shuffled_rank(df.repartition(3), ["key"], ["id"], "test", 1), "id"
        ).place
    )
    assert not ranks.equals(
        to_pandas(shuffled_rank(df, ["key"], ["id"], "test", 2), "id").place
    )
    assert sorted(ranks[::2]) == list(range(1, 251))


def test_salted_join_matches_inner_join_and_distributes_hot_key(spark, as_on_a_cluster):
    skewed_df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0L, id % 700) AS key", "id"
    )
    lookup_df = spark.range(600).selectExpr("id AS key", "id * 2 AS twice")
    key_counts_df = skewed_df.groupBy("key").agg(*aliased_columns(key_rows="count(*)"))
    joined_df = salted_join(
        skewed_df, lookup_df.join(key_counts_df, "key"), "key", rows_per_salt=100
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    assert (
        to_pandas(joined_df.selectExpr("spark_partition_id() AS task"))
        .task.value_counts(normalize=True)
        .max()
        < 0.25
    )


@pytest.mark.parametrize(("max_groups", "broadcast"), [(10, True), (9, False)])
def test_group_summary_is_broadcast_only_within_max_groups(
    spark, as_on_a_cluster, capsys, max_groups, broadcast
):
    df = spark.range(100).selectExpr("id % 10 AS key", "id")
    summary_df = df.groupBy("key").count()
    joined_df = join_group_summary(df, summary_df, ["key"], max_groups=max_groups)
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
    assert_same_rows(joined_df, df.join(summary_df, "key"))


def test_oversized_settings_table_raises_value_error(spark):
    with pytest.raises(ValueError, match="at most"):
        frames.collect_settings_rows(spark.range(frames.MAX_SETTINGS_ROWS + 1))


@pytest.mark.parametrize("partitions", [3, 12])
def test_large_sum_collects_one_row_regardless_of_partition_count(
    spark, monkeypatch, partitions
):
    blocks = packed(
        spark.range(0, 1200, numPartitions=partitions).selectExpr("sin(id) AS value")
    )
    collected, to_arrow = [], type(blocks).toArrow
    monkeypatch.setattr(
        type(blocks),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )

    def compute_sum(size: int) -> np.ndarray:
        return sum_over_blocks(
            blocks, lambda block: np.full(size, block.sum()), (size,), partitions
        )

    assert (compute_sum(40_000) == compute_sum(1)).all()
    assert [table.num_rows for table in collected] == [1, partitions]
