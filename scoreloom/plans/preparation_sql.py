"""DuckDB reference queries for the quality check, imputation and scaling jobs."""

from scoreloom.sources.tables import MODEL_FEATURES

FEATURE_LIST = ", ".join(MODEL_FEATURES)

MODEL_VALUES_CTES = f"""
both_sets AS (SELECT 'train' AS data_split, * FROM model_train UNION ALL SELECT 'test', * FROM model_test),
cells AS (
    SELECT data_split, row_id, target, var_name, CASE WHEN isfinite(cell) THEN cell END AS v
    FROM both_sets UNPIVOT INCLUDE NULLS (cell FOR var_name IN ({FEATURE_LIST}))
),
vals AS (FROM cells WHERE data_split = 'train' AND v IS NOT NULL)"""

TRAIN_TEST_QUALITY_CHECK = f"""
WITH {MODEL_VALUES_CTES},
numbers AS (
    SELECT data_split, column_name, CASE WHEN isfinite(cell) THEN cell END AS v
    FROM (SELECT data_split, COLUMNS(* EXCLUDE (data_split, row_id, customer_id, loan_type, target))::DOUBLE
          FROM both_sets) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (data_split))))
),
counted AS (
    SELECT column_name, v, count(*) FILTER (data_split = 'train') AS train,
           count(*) FILTER (data_split = 'test') AS test
    FROM numbers GROUP BY ALL
)
SELECT column_name, coalesce(max(train) FILTER (v IS NULL), 0) AS train_missing,
       coalesce(max(test) FILTER (v IS NULL), 0) AS test_missing, count(v) FILTER (train > 0) AS train_distinct,
       train_distinct <= 1 AS dropped, coalesce(max(train) FILTER (v IS NOT NULL), 0) / sum(train) AS top_share,
       NOT dropped AND top_share > 0.95 AS quasi_constant
FROM counted GROUP BY column_name
"""


def _build_transform_query(stats_sql: str, transform_expr: str) -> str:
    columns = ", ".join(
        f"max({transform_expr}) FILTER (var_name = '{feature}') AS {feature}"
        for feature in MODEL_FEATURES
    )
    return f"""
WITH {MODEL_VALUES_CTES}
SELECT data_split, row_id, {columns}, target
FROM cells LEFT JOIN (SELECT var_name, {stats_sql} FROM vals GROUP BY var_name) USING (var_name)
GROUP BY data_split, row_id, target
"""


_SCALING_EXPR = "(v - centre) / coalesce(nullif(spread, 0), 1)"

MEDIAN_IMPUTATION = _build_transform_query(
    "median(v) AS middle", "coalesce(v, middle, 0)"
)
STANDARD_SCALING = _build_transform_query(
    "avg(v) AS centre, stddev_pop(v) AS spread", _SCALING_EXPR
)
MINMAX_SCALING = _build_transform_query(
    "min(v) AS centre, max(v) - min(v) AS spread", _SCALING_EXPR
)
ROBUST_SCALING = _build_transform_query(
    "median(v) AS centre, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS spread",
    _SCALING_EXPR,
)
