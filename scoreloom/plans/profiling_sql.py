"""DuckDB SQL queries that reproduce the results of the profiling jobs."""

BORROWER_VALUES_CTES = """
layout AS (
    SELECT cid AS place, name AS var_name,
           CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END AS data_type
    FROM pragma_table_info('borrower_features')
),
raw_cells AS (
    SELECT row_id, target, var_name, cell
    FROM borrower_features UNPIVOT INCLUDE NULLS (
        cell FOR var_name IN (COLUMNS(* EXCLUDE (row_id, customer_id, merchant_id, loan_type, target))))
),
cells AS (SELECT row_id, target, var_name, CASE WHEN isfinite(cell) THEN cell END AS v FROM raw_cells),
vals AS (FROM cells WHERE v IS NOT NULL),
other_cells AS (
    SELECT var_name, cell
    FROM (
        SELECT row_id::VARCHAR AS row_id, customer_id::VARCHAR AS customer_id, merchant_id, loan_type,
               target::VARCHAR AS target
        FROM borrower_features
    ) UNPIVOT INCLUDE NULLS (cell FOR var_name IN (COLUMNS(*)))
)"""

_MISSING_STATS_CTE = """
gaps AS (
    SELECT *, round_even(1000 * missing_count / n, 0) / 10 AS missing_pct
    FROM (
        SELECT var_name, count(*) AS n, count(*) FILTER (cell IS NULL OR isnan(cell)) AS missing_count,
               count(*) FILTER (isinf(cell)) AS unusable, coalesce(sum(cell) FILTER (isfinite(cell)), 0) AS total,
               avg(cell) FILTER (isfinite(cell)) AS mean
        FROM raw_cells GROUP BY var_name
        UNION ALL
        SELECT var_name, count(*), count(*) - count(cell), count(*) FILTER (cell IN ('NA', 'N/A', 'NaT', '')),
               NULL, NULL
        FROM other_cells GROUP BY var_name
    )
)"""

MISSING_VALUES_REPORT = f"""
WITH {BORROWER_VALUES_CTES}, {_MISSING_STATS_CTE}
SELECT var_name AS column_name, missing_count, missing_pct,
       row_number() OVER (ORDER BY missing_count DESC, place)::INT AS missing_rank
FROM gaps JOIN layout USING (var_name) WHERE missing_count > 0
"""

HANDLE_MISSING_VALUES = f"""
WITH {BORROWER_VALUES_CTES}, {_MISSING_STATS_CTE}
SELECT var_name AS column_name,
       CASE WHEN missing_pct > 90 THEN 'dropped' WHEN missing_count > 0 THEN 'filled' ELSE 'untouched' END AS action,
       missing_count, CASE action WHEN 'filled' THEN missing_count + unusable ELSE 0 END AS changed_count,
       CASE action WHEN 'filled' THEN total / n WHEN 'untouched' THEN mean END AS mean_after
FROM gaps
"""

FEATURE_SUMMARY = f"""
WITH {BORROWER_VALUES_CTES},
described AS (
    SELECT var_name, count(*) - count(v) AS null_count, count(DISTINCT v) + least(null_count, 1) AS unique_count,
           min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS std_value,
           CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END AS skewness
    FROM (SELECT var_name, v FROM cells UNION ALL SELECT 'target', target FROM borrower_features) GROUP BY var_name
    UNION ALL BY NAME
    SELECT var_name, count(*) - count(cell) AS null_count, count(DISTINCT cell) + least(null_count, 1) AS unique_count
    FROM other_cells WHERE var_name <> 'target' GROUP BY var_name
)
SELECT var_name AS column_name, data_type, described.* EXCLUDE (var_name) FROM layout JOIN described USING (var_name)
"""

PRUNE_UNINFORMATIVE_COLUMNS = f"""
WITH {BORROWER_VALUES_CTES},
described AS (
    SELECT var_name, count(DISTINCT [v]) AS variants, var_pop(coalesce(v, 0)) AS variance,
           list(v ORDER BY row_id) AS contents
    FROM cells GROUP BY var_name
    UNION ALL
    SELECT 'loan_type', count(DISTINCT [loan_type]), NULL, NULL FROM borrower_features
),
compared AS (
    SELECT *, first_value(var_name) OVER (PARTITION BY contents ORDER BY place) AS original
    FROM described JOIN layout USING (var_name)
)
SELECT var_name AS column_name,
       CASE WHEN variants = 1 THEN 'constant' WHEN variance <= 0.01 THEN 'quasi_constant'
            WHEN original <> var_name THEN 'duplicate' ELSE 'kept' END AS verdict,
       CASE verdict WHEN 'duplicate' THEN original END AS duplicate_of, variance
FROM compared
"""

_IQR_BOUNDS = """quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound"""
_WITHIN_BOUNDS = "v BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9"

IQR_OUTLIERS = f"""
WITH {BORROWER_VALUES_CTES}
SELECT row_id, var_name, v AS feature_value, lower_bound, upper_bound
FROM vals JOIN (SELECT var_name, {_IQR_BOUNDS} FROM vals GROUP BY var_name) USING (var_name)
WHERE NOT {_WITHIN_BOUNDS}
"""

WINSORIZE_FEATURES = f"""
WITH {BORROWER_VALUES_CTES},
caps AS (
    SELECT var_name, count(*) AS n_rows, list(v ORDER BY v)[n_rows // 100 + 1] AS lower_cap,
           list(v ORDER BY v DESC)[n_rows // 100 + 1] AS upper_cap
    FROM vals GROUP BY var_name
)
SELECT var_name, n_rows, lower_cap, upper_cap, count(*) FILTER (v < lower_cap) AS raised_count,
       count(*) FILTER (v > upper_cap) AS lowered_count, avg(v) AS mean_before,
       avg(least(greatest(v, lower_cap), upper_cap)) AS mean_after
FROM vals JOIN caps USING (var_name) GROUP BY ALL
"""

CORRELATION_MATRIX = f"""
WITH {BORROWER_VALUES_CTES},
placed AS (FROM cells JOIN layout USING (var_name)),
pairs AS (
    SELECT a.var_name AS var_a, b.var_name AS var_b, a.v + 0 * b.v AS x, b.v + 0 * a.v AS y
    FROM placed a JOIN placed b ON a.row_id = b.row_id AND a.place < b.place
)
SELECT var_a, var_b, count(x) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       coalesce(abs(correlation) >= 0.7, false) AS is_high, coalesce(abs(correlation) >= 0.95, false) AS is_redundant
FROM pairs GROUP BY var_a, var_b
"""

CLASS_BOXPLOT_STATS = f"""
WITH {BORROWER_VALUES_CTES}
SELECT var_name, target, count(*) AS n_rows, min(v) AS min_value, q1, median_value, q3, max(v) AS max_value,
       min(v) FILTER ({_WITHIN_BOUNDS}) AS whisker_low, max(v) FILTER ({_WITHIN_BOUNDS}) AS whisker_high,
       count(*) FILTER (NOT {_WITHIN_BOUNDS}) AS outlier_count
FROM vals JOIN (SELECT var_name, target, {_IQR_BOUNDS} FROM vals GROUP BY var_name, target) USING (var_name, target)
GROUP BY ALL
"""

CLASS_HISTOGRAMS = f"""
WITH {BORROWER_VALUES_CTES},
ranges AS (
    SELECT var_name, min(v) - (min(v) = max(v))::INT / 2 AS lo, max(v) + (min(v) = max(v))::INT / 2 AS hi
    FROM vals GROUP BY var_name
),
bins AS (
    SELECT var_name, target, size, bin_no::INT AS bin_no, lo + (bin_no - 1) * ((hi - lo) / 30) AS lower_edge,
           CASE bin_no WHEN 30 THEN hi ELSE lo + bin_no * ((hi - lo) / 30) END AS upper_edge
    FROM (SELECT *, unnest(range(1, 31)) AS bin_no FROM ranges)
    JOIN (SELECT var_name, target, count(*) AS size FROM vals GROUP BY ALL) USING (var_name)
)
SELECT b.var_name, b.target, bin_no, lower_edge, upper_edge, count(v) AS n_rows, count(v) / max(size) AS share
FROM bins b LEFT JOIN vals s
    ON s.var_name = b.var_name AND s.target = b.target AND v >= lower_edge AND (v < upper_edge OR bin_no = 30)
GROUP BY ALL
"""
