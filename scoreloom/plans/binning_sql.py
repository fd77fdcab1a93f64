"""DuckDB reference queries for the binning jobs."""

from scoreloom.plans.preparation_sql import MODEL_VALUES_CTES
from scoreloom.plans.profiling_sql import BORROWER_VALUES_CTES

_EDGES_CTE = """
variables AS MATERIALIZED (
    SELECT var_name, list(v ORDER BY v) AS sorted, count(*) AS n, count(DISTINCT v) AS variants,
           coalesce(max(max_bins), 8) AS max_bins
    FROM vals LEFT JOIN binning_rules USING (var_name) GROUP BY var_name
),
histogram AS MATERIALIZED (
    SELECT var_name, v, count(*) AS size, sum(target)::BIGINT AS bad, max(n) // 20 AS least_rows,
           max(max_bins) AS max_bins
    FROM vals JOIN variables USING (var_name) WHERE variants > 2 AND n >= 20 GROUP BY var_name, v
),
grown(var_name, cuts) AS (
    SELECT var_name, []::DOUBLE[] FROM variables
    UNION ALL
    SELECT var_name, list_append(cuts, cut)
    FROM (
        SELECT var_name, cuts, least_rows, (v + lead(v) OVER rising) / 2 AS cut,
               sum(size) OVER rising::DOUBLE AS n1, sum(size) OVER whole - n1 AS n2,
               sum(bad) OVER rising::DOUBLE AS b1, sum(bad) OVER whole - b1 AS b2
        FROM (
            SELECT *, len(list_filter(cuts, lambda cut: cut < v)) AS leaf
            FROM grown JOIN histogram USING (var_name) WHERE len(cuts) + 1 < max_bins
        )
        WINDOW whole AS (PARTITION BY var_name, leaf), rising AS (PARTITION BY var_name, leaf ORDER BY v)
    )
    WHERE least(n1, n2) >= least_rows AND b1 * n2 <> b2 * n1
    QUALIFY row_number() OVER (
        PARTITION BY var_name ORDER BY pow(b1 * n2 - b2 * n1, 2) / (n1 * n2 * (n1 + n2)) DESC, cut) = 1
),
tree_edges AS (
    SELECT var_name, list_sort(list_distinct(cuts || [sorted[1], sorted[n]])) AS edges
    FROM (SELECT var_name, max_by(cuts, len(cuts)) AS cuts FROM grown GROUP BY var_name) JOIN variables USING (var_name)
),
quantile_edges AS (
    SELECT var_name, list_sort(list_distinct(list(low + (high - low) * ((n - 1) * k % max_bins / max_bins)))) AS edges
    FROM (
        SELECT var_name, n, k, max_bins, sorted[(n - 1) * k // max_bins + 1] AS low,
               sorted[least((n - 1) * k // max_bins + 2, n)] AS high
        FROM (SELECT *, unnest(range(max_bins + 1)) AS k FROM variables)
    ) GROUP BY var_name
)"""


def _build_binning_sql(values_ctes: str, table: str) -> str:
    return f"""
WITH RECURSIVE {values_ctes}, {_EDGES_CTE},
chosen AS (
    SELECT var_name, n, CASE WHEN len(user_splits) > 0 THEN list_sort(list_distinct(user_splits))
                             WHEN len(t.edges) > 2 THEN t.edges ELSE q.edges END AS edges
    FROM variables JOIN tree_edges t USING (var_name) JOIN quantile_edges q USING (var_name)
    LEFT JOIN binning_rules USING (var_name)
),
counted AS (
    SELECT var_name, bin_no::INT AS bin_no, edges[bin_no] AS lower_edge, edges[bin_no + 1] AS upper_edge,
           count(*) AS total, sum(target)::BIGINT AS bad
    FROM (SELECT *, unnest(range(1, len(edges))) AS bin_no FROM chosen) JOIN vals USING (var_name)
    WHERE v <= edges[bin_no + 1] AND (v > edges[bin_no] OR (bin_no = 1 AND v = edges[1]))
    GROUP BY ALL HAVING count(*) >= max(n) // 20
    UNION ALL BY NAME
    SELECT 'loan_type' AS var_name, loan_type AS category, count(*) AS total, sum(target)::BIGINT AS bad
    FROM {table} WHERE loan_type IS NOT NULL
    GROUP BY loan_type HAVING count(*) >= (SELECT count(loan_type) // 20 FROM {table})
),
shares AS (
    SELECT *, total - bad AS good, good / (total + 1e-6) AS good_rate, bad / (total + 1e-6) AS bad_rate,
           good / (sum(total - bad) OVER own + 1e-6) AS g, bad / (sum(bad) OVER own + 1e-6) AS b,
           ln((g + 1e-6) / (b + 1e-6)) AS raw_woe
    FROM counted WINDOW own AS (PARTITION BY var_name)
),
enforced AS (
    SELECT shares.*, CASE WHEN category IS NOT NULL THEN raw_woe
                          WHEN monotonic_trend = 'ascending' THEN max(raw_woe) OVER so_far
                          WHEN monotonic_trend = 'descending' THEN min(raw_woe) OVER so_far ELSE raw_woe END AS woe,
           (g - b) * woe AS iv_component
    FROM shares LEFT JOIN binning_rules USING (var_name) WINDOW so_far AS (PARTITION BY var_name ORDER BY bin_no)
),
bins AS MATERIALIZED (
    SELECT *, sum(iv_component) OVER own AS iv, total / sum(total) OVER own AS share
    FROM enforced WINDOW own AS (PARTITION BY var_name)
),
rated AS (
    SELECT var_name, count(*)::INT AS bins, max(iv) AS iv, max(iv) BETWEEN 0.02 AND 0.8 AS selected,
           greatest(0.01, CASE WHEN count(*) < 3 THEN 0.25 WHEN count(*) > 10 THEN 0.35 ELSE 0.5 END
                          * pow(0.8, count(*) FILTER (share < 0.05))) AS quality_score
    FROM bins GROUP BY var_name
)"""


_BORROWER_BINS_CTE = _build_binning_sql(BORROWER_VALUES_CTES, "borrower_features")
_SELECT_EDGES = (
    "SELECT var_name, unnest(range(len(edges)))::INT AS edge_no, unnest(edges) AS edge"
)

TREE_BIN_EDGES = f"WITH RECURSIVE {BORROWER_VALUES_CTES}, {_EDGES_CTE} {_SELECT_EDGES} FROM tree_edges"

EQUAL_FREQUENCY_EDGES = f"WITH RECURSIVE {BORROWER_VALUES_CTES}, {_EDGES_CTE} {_SELECT_EDGES} FROM quantile_edges"

NUMERIC_WOE_TABLES = f"""{_BORROWER_BINS_CTE}
SELECT var_name, bin_no, lower_edge, upper_edge, total, good, bad, good_rate, bad_rate, raw_woe, woe, iv_component, iv
FROM bins WHERE category IS NULL
"""

CATEGORICAL_WOE_TABLE = f"""{_BORROWER_BINS_CTE}
SELECT category, total, good, bad, good_rate, bad_rate, woe, iv_component, iv FROM bins WHERE category IS NOT NULL
"""

IV_SELECTION_TABLE = f"""{_BORROWER_BINS_CTE}
SELECT var_name,
       CASE WHEN bins IS NULL THEN 'unknown' WHEN data_type = 'double' THEN 'numerical' ELSE 'categorical' END AS dtype,
       coalesce(bins, 0) AS bins, coalesce(iv, 0) AS iv, coalesce(quality_score, 0) AS quality_score,
       coalesce(selected, false) AS selected,
       coalesce(CASE WHEN rated.bins > 0 THEN monotonic_trend END, 'None') AS monotonic_trend,
       rated.bins IS NULL AS failed
FROM layout LEFT JOIN rated USING (var_name) LEFT JOIN binning_rules USING (var_name)
WHERE data_type = 'double' OR var_name = 'loan_type'
"""

IV_STRENGTH_RANKING = f"""{_BORROWER_BINS_CTE}
SELECT var_name, row_number() OVER (ORDER BY round(iv, 9) DESC, var_name)::INT AS iv_rank, iv,
       CASE WHEN iv < 0.02 THEN 'Not useful' WHEN iv < 0.1 THEN 'Weak' WHEN iv < 0.3 THEN 'Medium'
            WHEN iv < 0.5 THEN 'Strong' ELSE 'Suspicious' END AS strength
FROM rated QUALIFY iv_rank <= 20
"""

WOE_MONOTONICITY_CHECK = f"""{_BORROWER_BINS_CTE},
steps AS (
    SELECT var_name, bin_no, raw_woe - lag(raw_woe) OVER (PARTITION BY var_name ORDER BY bin_no) AS rise FROM bins
)
SELECT var_name, monotonic_trend, count(bin_no)::INT AS bins,
       count(*) FILTER (CASE monotonic_trend WHEN 'ascending' THEN rise < 0 ELSE rise > 0 END)::INT AS violations,
       violations / greatest(count(bin_no) - 1, 1) AS violation_rate, violations = 0 AS is_monotonic
FROM layout JOIN binning_rules USING (var_name) LEFT JOIN steps USING (var_name)
WHERE data_type = 'double' AND monotonic_trend IN ('ascending', 'descending') GROUP BY var_name, monotonic_trend
"""

WOE_ENCODE_TRAIN_TEST = f"""{_build_binning_sql(MODEL_VALUES_CTES, "model_train")},
firsts AS (
    SELECT var_name, min_by(woe, bin_no) AS first_woe FROM bins JOIN rated USING (var_name) WHERE selected GROUP BY ALL
)
SELECT data_split, row_id, c.var_name,
       CASE WHEN v IS NULL THEN 0 ELSE coalesce(min_by(woe, bin_no), first_woe) END AS woe, target
FROM cells c JOIN firsts USING (var_name)
LEFT JOIN bins ON bins.var_name = c.var_name AND v BETWEEN lower_edge AND upper_edge
GROUP BY data_split, row_id, c.var_name, v, first_woe, target
UNION ALL
SELECT data_split, row_id, 'loan_type', coalesce(woe, 0), target
FROM both_sets LEFT JOIN bins ON category = loan_type WHERE 'loan_type' IN (SELECT var_name FROM firsts)
"""
