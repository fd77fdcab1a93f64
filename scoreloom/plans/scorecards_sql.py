"""DuckDB SQL queries that reproduce the results of the jobs that apply the production scorecard."""

from scoreloom.plans.preparation_sql import FEATURE_LIST

POINTS_CTE = """
points AS (
    SELECT var_name, bin_id, round_even(20 / ln(2) * coefficient * woe, 0)::INT AS points,
           round_even(600 - 20 / ln(2) * ln(20) + 20 / ln(2) * woe, 0)::INT AS standalone_points
    FROM scorecard_bins JOIN scorecard_weights USING (var_name)
    UNION ALL
    SELECT 'Base Score', 0, round_even(600 - 20 / ln(2) * ln(20) + 20 / ln(2) * coefficient, 0)::INT, NULL
    FROM scorecard_weights WHERE var_name = 'intercept'
)"""

DISTINCT_REVISIONS = (
    "(SELECT DISTINCT ON (application_id, revision) * FROM loan_applications)"
)


def scored(name: str, table: str) -> str:
    """Build the CTEs that score ``table``. The query must also include ``POINTS_CTE``.

    ``<name>_matches`` holds the matched bin per input row and variable, and ``<name>`` holds the scored rows.
    """
    return f"""
{name}_rows AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM {table}),
{name}_cells AS (
    SELECT line, var_name, CASE WHEN isfinite(cell) THEN cell END AS v, NULL AS label
    FROM {name}_rows UNPIVOT INCLUDE NULLS (cell FOR var_name IN ({FEATURE_LIST}))
    UNION ALL
    SELECT line, 'loan_type', NULL, loan_type FROM {name}_rows
),
{name}_matches AS (
    SELECT line, var_name, v, min_by(woe, bin_id) AS first_woe,
           min(bin_id) FILTER (v BETWEEN lower_edge AND upper_edge OR label = category) AS bin_id
    FROM {name}_cells JOIN scorecard_bins USING (var_name) GROUP BY line, var_name, v
),
{name} AS (
    SELECT * EXCLUDE (misses, earned), coalesce(misses, 0)::INT AS unmatched,
           ((SELECT points FROM points WHERE var_name = 'Base Score') + coalesce(earned, 0))::INT AS credit_score
    FROM {name}_rows LEFT JOIN (
        SELECT line, count(*) FILTER (bin_id IS NULL) AS misses, sum(points) AS earned
        FROM {name}_matches JOIN scorecard_weights USING (var_name) LEFT JOIN points USING (var_name, bin_id)
        GROUP BY line
    ) USING (line)
)"""


SCORECARD_POINTS_TABLE = f"""
WITH {POINTS_CTE}
FROM points JOIN (
    SELECT var_name, min(points) AS min_points, max(points) AS max_points, max_points - min_points AS points_range,
           sum(min(points)) OVER ()::INT AS min_score, sum(max(points)) OVER ()::INT AS max_score
    FROM points GROUP BY var_name
) USING (var_name)
"""

WOE_TRANSFORM_APPLICATIONS = f"""
WITH {POINTS_CTE}, {scored("scored", DISTINCT_REVISIONS)}
SELECT application_id, revision, var_name, bin_id, coalesce(woe, CASE WHEN v IS NULL THEN 0 ELSE first_woe END) AS woe
FROM scored_matches JOIN scored_rows USING (line) LEFT JOIN scorecard_bins USING (var_name, bin_id)
"""

SCORE_APPLICATIONS = f"""
WITH {POINTS_CTE}, {scored("scored", DISTINCT_REVISIONS)}
SELECT application_id, revision, customer_id, credit_score, unmatched FROM scored
"""

CREDIT_SCORE_HISTOGRAMS = f"""
WITH {POINTS_CTE}, {scored("scored", "model_test")},
members AS (SELECT unnest(['all', if(target = 1, 'bad', 'good')]) AS population, credit_score::DOUBLE AS v FROM scored),
ranges AS (
    SELECT population, min(v) - (min(v) = max(v))::INT / 2 AS lo, max(v) + (min(v) = max(v))::INT / 2 AS hi
    FROM members GROUP BY population
),
bins AS (
    SELECT population, k::INT AS bin_no, lo + (k - 1) * ((hi - lo) / 30) AS lower_edge,
           if(k = 30, hi, lo + k * ((hi - lo) / 30)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 31)) AS k FROM ranges)
)
SELECT bins.*, count(*) FILTER (v >= lower_edge AND (v < upper_edge OR bin_no = 30)) AS n_rows,
       n_rows / count(*) / (upper_edge - lower_edge) AS density
FROM bins JOIN members USING (population) GROUP BY population, bin_no, lower_edge, upper_edge
"""

SCORECARD_PERFORMANCE = f"""
WITH {POINTS_CTE}, {scored("scored", "model_test")},
placed AS (
    SELECT credit_score, target, min(credit_score) OVER () AS lo, max(credit_score) OVER () AS hi,
           rank() OVER (ORDER BY credit_score) + (count(*) OVER (PARTITION BY credit_score) - 1) / 2 AS midrank
    FROM scored
),
banded AS (
    SELECT *, unnest([0, CASE WHEN lo = hi THEN 5 ELSE greatest(ceil(10 * (credit_score - lo) / (hi - lo)), 1) END])
               AS band
    FROM placed
)
SELECT band::INT AS band, count(target) AS n_rows, count(*) FILTER (target = 0) AS good_count,
       count(*) FILTER (target = 1) AS bad_count, avg(target) AS bad_rate, avg(credit_score) AS avg_score,
       min(credit_score) AS min_score, max(credit_score) AS max_score,
       CASE band WHEN 0 THEN (avg(midrank) FILTER (target = 1) - (bad_count + 1) / 2) / nullif(good_count, 0) END
           AS roc_auc,
       2 * roc_auc - 1 AS gini
FROM range(11) bands(band) LEFT JOIN banded USING (band) GROUP BY band
"""

APPROVAL_CUTOFF_TABLE = f"""
WITH {POINTS_CTE}, {scored("scored", "borrower_features")}
SELECT DISTINCT ON (credit_score) credit_score AS cutoff, count(*) OVER approved AS approved_rows,
       sum(target) OVER approved::BIGINT AS bad_rows, approved_rows / count(*) OVER () AS approval_rate,
       bad_rows / approved_rows AS bad_rate,
       coalesce(sum(loan_total_due) FILTER (isfinite(loan_total_due)) OVER approved, 0) AS total_due,
       coalesce(sum(loan_shortfall) FILTER (isfinite(loan_shortfall)) OVER approved, 0) AS total_shortfall,
       total_shortfall / nullif(total_due, 0) AS loss_rate
FROM scored WINDOW approved AS (ORDER BY credit_score)
"""

SCORECARD_BIN_BACKTEST = f"""
WITH {POINTS_CTE}, {scored("scored", "borrower_features")},
counted AS (
    SELECT bin_id, var_name, count(target) AS total, count(*) FILTER (target = 0) AS good,
           count(*) FILTER (target = 1) AS bad, woe AS stored_woe
    FROM scorecard_bins LEFT JOIN (FROM scored_matches JOIN scored_rows USING (line)) USING (var_name, bin_id)
    GROUP BY ALL
),
shares AS (
    SELECT *, good / (sum(good) OVER own + 1e-6) AS g, bad / (sum(bad) OVER own + 1e-6) AS b,
           ln((g + 1e-6) / (b + 1e-6)) AS observed_woe
    FROM counted WINDOW own AS (PARTITION BY var_name)
)
SELECT bin_id, var_name, total, good, bad,
       ((SELECT count(*) FROM borrower_features) - sum(total) OVER own)::BIGINT AS unmatched_rows,
       stored_woe, observed_woe, sum((g - b) * observed_woe) OVER own AS observed_iv
FROM shares WINDOW own AS (PARTITION BY var_name)
"""
