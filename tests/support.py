"""Shared test helpers: table I/O, assertions and reference implementations."""

from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from scoreloom.sources.tables import MODEL_FEATURES

FEATURES = list(MODEL_FEATURES)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def save(data_dir: Path, **tables: pd.DataFrame) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, pdf in tables.items():
        pdf.to_parquet(
            data_dir / f"{table_name}.parquet", index=False, coerce_timestamps="us"
        )
    return str(data_dir)


def to_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Null and NaN are treated as distinct, and floating-point values are compared within ``tolerance``.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sortable_cols = [
        field.name for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(sortable_cols, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert actual[name].type == expected[name].type, name
        if name in float_cols:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def find_shuffle_exchanges(plan) -> Iterator:
    """Yield the shuffle Exchange nodes of an executed physical plan."""
    node_name = plan.nodeName()
    if node_name == "Exchange":
        yield plan
    if node_name == "AdaptiveSparkPlan":
        yield from find_shuffle_exchanges(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from find_shuffle_exchanges(plan.plan())
    for child_index in range(plan.children().size()):
        yield from find_shuffle_exchanges(plan.children().apply(child_index))


def load_preprocessed(
    data_dir: str, table_name: str = "model_train", scaled: bool = False
) -> pd.DataFrame:
    """Load a table with median-imputed and optionally standardised features, sorted by its first column.

    The imputation and scaling statistics are computed from ``model_train``.
    """
    train_pdf, pdf = (
        load(data_dir, name).replace([np.inf, -np.inf], np.nan)
        for name in ("model_train", table_name)
    )
    medians = train_pdf[FEATURES].median().fillna(0)
    imputed = train_pdf[FEATURES].fillna(medians)
    pdf[FEATURES] = pdf[FEATURES].fillna(medians)
    if scaled:
        pdf[FEATURES] = (pdf[FEATURES] - imputed.mean()) / imputed.std(ddof=0).where(
            imputed.nunique() > 1, 1
        )
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def brute_force_knn(
    points: np.ndarray, k: int, queries: np.ndarray | None = None, norm_order: int = 2
) -> tuple:
    """Return the indices and distances of each query's k nearest neighbours, breaking ties by lowest index."""
    indices, distances = [], []
    points = np.ascontiguousarray(points)
    for query_index, query in enumerate(points if queries is None else queries):
        query_distances = np.linalg.norm(points - query, ord=norm_order, axis=1)
        order = np.argsort(query_distances, kind="stable")
        nearest = (order[order != query_index] if queries is None else order)[:k]
        indices.append(nearest)
        distances.append(query_distances[nearest])
    return np.array(indices), np.array(distances)


def auc(target, score) -> float:
    target = np.asarray(target)
    ranks = pd.Series(np.asarray(score)).rank().to_numpy()
    return (ranks[target == 1].mean() - (target.sum() + 1) / 2) / (1 - target).sum()


def fit_reference_logistic(
    x, y, l1: float = 0.0, l2: float = 0.0, weights=1.0
) -> np.ndarray:
    """Fit a logistic regression and return its intercept and coefficients.

    Uses accelerated proximal gradient descent with restarts.
    """
    design = np.column_stack([np.ones(len(x)), x])
    y = np.asarray(y)
    penalty_mask = np.arange(design.shape[1]) > 0
    step = 1 / (np.linalg.norm(design.T * np.sqrt(weights), 2) ** 2 / 4 + l2)
    coefs = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(500_000):
        new_coefs = lookahead - step * (
            design.T @ (weights * (logistic(design @ lookahead) - y))
            + l2 * penalty_mask * lookahead
        )
        new_coefs = np.sign(new_coefs) * np.maximum(
            np.abs(new_coefs) - step * l1 * penalty_mask, 0
        )
        if np.abs(new_coefs - lookahead).max() < 1e-8 * step:
            return new_coefs
        momentum_steps = (
            0
            if (lookahead - new_coefs) @ (new_coefs - coefs) > 0
            else momentum_steps + 1
        )
        coefs, lookahead = new_coefs, new_coefs + momentum_steps / (
            momentum_steps + 3
        ) * (new_coefs - coefs)
    raise AssertionError("The descent did not converge")


def logistic(log_odds):
    return (1 + np.tanh(np.asarray(log_odds) / 2)) / 2
