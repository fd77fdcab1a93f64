"""DuckDB reference query for naive Bayes, the only classifier here with a closed-form solution."""

from scoreloom.plans.preparation_sql import MODEL_VALUES_CTES

NAIVE_BAYES_MODEL = f"""
WITH {MODEL_VALUES_CTES},
filled AS (
    SELECT data_split, row_id, target, var_name, coalesce(v, middle, 0) AS v
    FROM cells LEFT JOIN (SELECT var_name, median(v) AS middle FROM vals GROUP BY ALL) USING (var_name)
),
scaled AS (
    SELECT data_split, row_id, target, var_name, (v - centre) / coalesce(nullif(spread, 0), 1) AS z
    FROM filled JOIN (
        SELECT var_name, avg(v) AS centre, stddev_pop(v) AS spread FROM filled WHERE data_split = 'train' GROUP BY ALL
    ) USING (var_name)
),
normals AS (
    SELECT var_name, 2 * target - 1 AS side, count(*) AS size, avg(z) AS mean, var_pop(z) + 1e-9 AS variance
    FROM scaled WHERE data_split = 'train' GROUP BY ALL
),
evidence AS (
    SELECT row_id, target, side, ln(max(size)) - sum(ln(variance) + pow(z - mean, 2) / variance) / 2 AS log_weight
    FROM scaled JOIN normals USING (var_name) WHERE data_split = 'test' GROUP BY ALL
),
posterior AS (
    SELECT row_id, target,
           CASE count(*) WHEN 1 THEN (max(side) + 1) / 2
                         ELSE 1 / (1 + exp(least(-sum(side * log_weight), 700))) END AS p
    FROM evidence GROUP BY row_id, target
)
SELECT row_id, target AS true_label, (p > 0.5)::INT AS predicted_label, p AS predicted_probability FROM posterior
"""
