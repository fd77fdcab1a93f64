"""DuckDB reference queries for the monitoring jobs."""

from scoreloom.plans.preparation_sql import FEATURE_LIST, MODEL_VALUES_CTES

# isfinite is required: Parquet statistics exclude NaN, and DuckDB may skip the range check based on them.
_IS_VALID_PROBABILITY = (
    "isfinite(predicted_probability) AND predicted_probability BETWEEN 0 AND 1"
)

_OUTCOMES_CTE = f"""
used AS (
    SELECT model_name, data_split, row_index, fold, true_label AS y, predicted_probability AS p,
           coalesce(predicted_label = 1, false)::INT AS flagged
    FROM model_scores WHERE true_label IN (0, 1) AND {_IS_VALID_PROBABILITY}
),
curve AS (
    SELECT DISTINCT model_name, data_split, p, sum(y) OVER (PARTITION BY model_name, data_split, p)::BIGINT AS bad_here,
           sum(y) OVER falling::BIGINT AS tp, sum(1 - y) OVER falling::BIGINT AS fp,
           sum(y) OVER whole::BIGINT AS bads, sum(1 - y) OVER whole::BIGINT AS goods,
           abs(sum(y) OVER rising * goods - sum(1 - y) OVER rising * bads) / nullif(goods * bads, 0) AS gap
    FROM used
    WINDOW whole AS (PARTITION BY model_name, data_split), rising AS (PARTITION BY model_name, data_split ORDER BY p),
           falling AS (PARTITION BY model_name, data_split ORDER BY p DESC)
)"""


def _build_auc_sql(group_keys: str) -> str:
    return f"""(
    SELECT {group_keys}, (avg(midrank) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(sum(1 - y), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY p) + (count(*) OVER (PARTITION BY {group_keys}, p) - 1) / 2
                   AS midrank
        FROM used
    ) GROUP BY {group_keys}
)"""


_LEADERBOARD_CTES = f"""{_OUTCOMES_CTE},
decided AS (
    SELECT model_name, data_split, count(*) AS n_rows, avg((y = flagged)::INT) AS accuracy,
           coalesce(avg(y) FILTER (flagged = 1), 0) AS precision_score,
           coalesce(avg(flagged) FILTER (y = 1), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           CASE WHEN min(p) < max(p) THEN -avg(ln(greatest(CASE y WHEN 1 THEN p ELSE 1 - p END, pow(2, -52)))) END
               AS log_loss
    FROM used GROUP BY model_name, data_split
),
swept AS (
    SELECT model_name, data_split, max(gap) AS ks_statistic,
           sum(bad_here / bads * tp / (tp + fp)) FILTER (gap IS NOT NULL) AS pr_auc
    FROM curve GROUP BY ALL
),
board AS (
    SELECT decided.* EXCLUDE (log_loss), roc_auc, pr_auc, 2 * roc_auc - 1 AS gini, ks_statistic, log_loss,
           row_number() OVER (PARTITION BY data_split ORDER BY round(roc_auc, 12) DESC NULLS LAST, model_name)::INT
               AS auc_rank
    FROM decided JOIN swept USING (model_name, data_split)
    JOIN {_build_auc_sql("model_name, data_split")} USING (model_name, data_split)
)"""

# Requires ``expected(series, v)`` and ``actual(series, period, v)``; null values are placeholders for a series and period.
PSI_CTES = """
breakpoints AS (
    SELECT series, n, list_sort(list_distinct(list(low + (high - low) * ((n - 1) * k % 10 / 10)))) AS edges
    FROM (
        SELECT series, n, k, sorted[(n - 1) * k // 10 + 1] AS low, sorted[least((n - 1) * k // 10 + 2, n)] AS high
        FROM (
            SELECT *, unnest(range(11)) AS k
            FROM (SELECT series, list(v ORDER BY v) AS sorted, count(*) AS n FROM expected GROUP BY series)
        )
    ) GROUP BY series, n
),
deciles AS (
    SELECT series, edges[k] AS low, edges[k + 1] AS high, k + 1 = len(edges) AS closed
    FROM (SELECT *, unnest(range(1, len(edges))) AS k FROM breakpoints)
),
expected_shares AS (
    SELECT series, low, greatest(avg((v >= low AND (v < high OR (closed AND v = high)))::INT), 0.0001) AS e
    FROM expected JOIN deciles USING (series) GROUP BY ALL
),
actual_shares AS (
    SELECT series, period, low, greatest(avg((v >= low AND (v < high OR (closed AND v = high)))::INT), 0.0001) AS a
    FROM actual JOIN deciles USING (series) WHERE v IS NOT NULL GROUP BY ALL
),
stability AS (
    SELECT series, period, coalesce(n, 0) AS expected_rows, actual_rows,
           CASE WHEN n > 0 AND actual_rows > 0 THEN coalesce(total, 'inf'::DOUBLE) END AS psi,
           CASE WHEN psi < 0.1 THEN 'No significant change' WHEN psi < 0.25 THEN 'Minor change'
                WHEN psi >= 0.25 THEN 'Major change - investigate' END AS verdict
    FROM (SELECT series, period, count(v) AS actual_rows FROM actual GROUP BY ALL)
    LEFT JOIN breakpoints USING (series)
    LEFT JOIN (
        SELECT series, period, sum((a - e) * ln(a / e)) AS total
        FROM expected_shares JOIN actual_shares USING (series, low) GROUP BY ALL
    ) USING (series, period)
)"""

_SCORE_PSI_CTES = f"""
expected AS (
    SELECT model_name AS series, predicted_probability AS v
    FROM model_scores WHERE data_split = 'train' AND {_IS_VALID_PROBABILITY}
),
actual AS (
    SELECT model_name AS series, 0 AS period,
           CASE WHEN data_split = 'test' AND {_IS_VALID_PROBABILITY} THEN predicted_probability END AS v
    FROM model_scores
), {PSI_CTES}"""

MODEL_LEADERBOARD = f"WITH {_LEADERBOARD_CTES} SELECT * FROM board"

KS_STATISTICS = f"""
WITH {_OUTCOMES_CTE},
grid AS (
    SELECT model_name, data_split, k,
           abs(avg((p <= k / 99)::INT) FILTER (y = 0) - avg((p <= k / 99)::INT) FILTER (y = 1)) AS gap
    FROM (SELECT *, unnest(range(100)) AS k FROM used) GROUP BY ALL
)
FROM (
    SELECT model_name, data_split, max(gap) AS ks_exact,
           first(p ORDER BY gap DESC, p) FILTER (gap IS NOT NULL) AS ks_threshold
    FROM curve GROUP BY ALL
) JOIN (SELECT model_name, data_split, max(gap) AS ks_grid FROM grid GROUP BY ALL) USING (model_name, data_split)
"""

ROC_PR_CURVES = f"""
WITH {_OUTCOMES_CTE}
SELECT model_name, data_split, row_number() OVER (PARTITION BY model_name, data_split ORDER BY p DESC) AS point_no,
       p AS threshold, tp AS true_positives, fp AS false_positives, tp / nullif(bads, 0) AS tpr,
       fp / nullif(goods, 0) AS fpr, tp / (tp + fp) AS precision_score
FROM curve
"""

DECISION_THRESHOLDS = f"""
WITH {_OUTCOMES_CTE},
judged AS (
    SELECT *, CASE goal WHEN 'best_f1' THEN 2 * tp / greatest(tp + fp + bads, 1)
                   WHEN 'fewest_errors' THEN -(fp + bads - tp)
                   WHEN 'limit_false_positives' THEN CASE WHEN fp <= 0.2::DOUBLE * goods THEN tp END
                   ELSE CASE WHEN bads - tp <= 0.3::DOUBLE * bads THEN -fp END END AS merit
    FROM (
        SELECT *, unnest(['best_f1', 'fewest_errors', 'limit_false_positives', 'limit_false_negatives']) AS goal
        FROM (
            SELECT model_name, data_split, goods, bads, p, tp, fp FROM curve
            UNION SELECT model_name, data_split, goods, bads, 'inf'::DOUBLE, 0, 0 FROM curve
        )
    )
)
SELECT model_name, data_split, goal, p AS threshold, tp AS true_positives, fp AS false_positives,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(bads, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(tp + fp + bads, 0), 0) AS f1_score, fp / nullif(goods, 0) AS fpr
FROM judged WHERE merit IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name, data_split, goal ORDER BY merit DESC, p DESC) = 1
"""

CUMULATIVE_BAD_RATE = f"""
WITH {_OUTCOMES_CTE}
SELECT model_name, data_split, count(*) OVER riskier AS risk_rank, row_index, p AS predicted_probability,
       sum(y) OVER riskier::BIGINT AS cumulative_bad, cumulative_bad / risk_rank AS cumulative_bad_rate
FROM used WINDOW riskier AS (PARTITION BY model_name, data_split ORDER BY p DESC, row_index ROWS UNBOUNDED PRECEDING)
"""

CONFUSION_MATRIX = f"""
WITH {_OUTCOMES_CTE}
SELECT model_name, data_split, (cell // 2)::INT AS true_label, (cell % 2)::INT AS decided_label,
       count(*) FILTER (2 * y + (p >= 0.5)::INT = cell) AS n_rows
FROM (SELECT *, unnest(range(4)) AS cell FROM used) GROUP BY ALL
"""

CLASSIFICATION_REPORT = """
WITH classes AS (
    SELECT model_name, data_split, label::VARCHAR AS report_line,
           coalesce(avg((true_label = label)::INT) FILTER (predicted_label = label), 0) AS precision_score,
           coalesce(avg((predicted_label = label)::INT) FILTER (true_label = label), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (true_label = label) AS support
    FROM (SELECT *, unnest([0, 1]) AS label FROM model_scores WHERE true_label IN (0, 1) AND predicted_label IN (0, 1))
    GROUP BY model_name, data_split, label
)
FROM classes
UNION ALL
SELECT model_name, data_split, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY model_name, data_split
UNION ALL
SELECT model_name, data_split, 'weighted avg', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name, data_split
"""

PROBABILITY_BANDS_LIFT = f"""
WITH {_OUTCOMES_CTE},
ranges AS (SELECT model_name, data_split, min(p) AS lo, max(p) AS hi, avg(y) AS overall FROM used GROUP BY ALL),
banded AS (
    SELECT model_name, data_split, y, p,
           CASE WHEN lo = hi THEN 5
                ELSE 1 + len(list_filter(range(1, 10), lambda k: lo + k * ((hi - lo) / 10) < p)) END AS band
    FROM used JOIN ranges USING (model_name, data_split)
)
SELECT model_name, data_split, band::INT AS band, count(y) AS n_rows, count(*) FILTER (y = 0) AS good_count,
       count(*) FILTER (y = 1) AS bad_count, avg(1 - y) AS good_rate, avg(y) AS bad_rate, avg(p) AS avg_probability,
       min(p) AS min_probability, max(p) AS max_probability, avg(y) / nullif(max(overall), 0) AS lift
FROM (SELECT *, unnest(range(1, 11)) AS band FROM ranges) LEFT JOIN banded USING (model_name, data_split, band)
GROUP BY model_name, data_split, band
"""

SCORE_HISTOGRAMS = f"""
WITH {_OUTCOMES_CTE},
members AS (SELECT *, unnest(['all', CASE y WHEN 1 THEN 'bad' ELSE 'good' END]) AS population FROM used),
ranges AS (
    SELECT model_name, data_split, population, min(p) - (min(p) = max(p))::INT / 2 AS lo,
           max(p) + (min(p) = max(p))::INT / 2 AS hi
    FROM members GROUP BY ALL
),
bins AS (
    SELECT *, lo + (bin_no - 1) * ((hi - lo) / 30) AS lower_edge,
           CASE bin_no WHEN 30 THEN hi ELSE lo + bin_no * ((hi - lo) / 30) END AS upper_edge
    FROM (SELECT *, unnest(range(1, 31))::INT AS bin_no FROM ranges)
)
SELECT model_name, data_split, population, bin_no, lower_edge, upper_edge,
       count(*) FILTER (p >= lower_edge AND (p < upper_edge OR bin_no = 30)) AS n_rows,
       n_rows / count(*) / (upper_edge - lower_edge) AS density
FROM bins JOIN members USING (model_name, data_split, population)
GROUP BY model_name, data_split, population, bin_no, lower_edge, upper_edge
"""

MODEL_GRADES = f"""
WITH {_LEADERBOARD_CTES}
SELECT model_name, roc_auc, gini, ks_statistic,
       CASE WHEN roc_auc >= 0.85 AND gini >= 0.70 AND ks_statistic >= 0.40 THEN 'EXCELLENT'
            WHEN roc_auc >= 0.75 AND gini >= 0.50 AND ks_statistic >= 0.30 THEN 'GOOD'
            WHEN roc_auc >= 0.65 AND gini >= 0.30 AND ks_statistic >= 0.20 THEN 'ACCEPTABLE'
            ELSE 'NEEDS IMPROVEMENT' END AS grade,
       CASE WHEN roc_auc >= 0.85 THEN 'EXCELLENT' WHEN roc_auc >= 0.75 THEN 'GOOD'
            WHEN roc_auc >= 0.65 THEN 'ACCEPTABLE' ELSE 'NEEDS IMPROVEMENT' END AS auc_grade,
       CASE WHEN model_name IN ('logistic_regression', 'decision_tree') THEN 'High' ELSE 'Medium to Low' END
           AS interpretability,
       CASE WHEN model_name IN ('logistic_regression', 'naive_bayes') THEN 'Low' ELSE 'Medium to High' END
           AS deployment_complexity,
       grade IN ('EXCELLENT', 'GOOD') AS low_risk, auc_rank = 1 AS is_leader
FROM board WHERE data_split = 'test'
"""

DEPLOYMENT_GATE = f"""
WITH {_LEADERBOARD_CTES}, {_SCORE_PSI_CTES},
folds AS (
    SELECT model_name, stddev_pop(roc_auc) AS cv_std FROM {_build_auc_sql("model_name, data_split, fold")}
    WHERE data_split = 'cv' AND fold IS NOT NULL GROUP BY model_name HAVING count(roc_auc) > 1
)
SELECT model_name, test.roc_auc, test.gini, test.ks_statistic, psi, train.roc_auc - test.roc_auc AS auc_gap, cv_std,
       (6 - len(list_filter([test.roc_auc >= 0.7, test.gini >= 0.4, test.ks_statistic >= 0.3, psi < 0.1,
                             auc_gap < 0.05, cv_std < 0.02], lambda passed: passed)))::INT AS checks_failed,
       checks_failed = 0 AS deployable
FROM (SELECT series AS model_name, psi FROM stability) LEFT JOIN folds USING (model_name)
LEFT JOIN (FROM board WHERE data_split = 'test') test USING (model_name)
LEFT JOIN (FROM board WHERE data_split = 'train') train USING (model_name)
"""

SCORE_PSI = f"""
WITH {_SCORE_PSI_CTES}
SELECT series AS model_name, expected_rows, actual_rows, psi, verdict FROM stability
"""

FEATURE_PSI = f"""
WITH {MODEL_VALUES_CTES},
expected AS (SELECT var_name AS series, v FROM vals),
actual AS (SELECT var_name AS series, 0 AS period, CASE data_split WHEN 'test' THEN v END AS v FROM cells), {PSI_CTES}
SELECT series AS var_name, expected_rows, actual_rows, psi, verdict FROM stability
"""

MONTHLY_FEATURE_DRIFT = f"""
WITH {MODEL_VALUES_CTES},
expected AS (SELECT var_name AS series, v FROM vals),
actual AS (
    SELECT series, date_trunc('month', submitted_at)::DATE AS period, CASE WHEN isfinite(cell) THEN cell END AS v
    FROM (FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY revision DESC) = 1)
    UNPIVOT INCLUDE NULLS (cell FOR series IN ({FEATURE_LIST})) WHERE submitted_at IS NOT NULL
), {PSI_CTES}
SELECT period AS month_start, series AS var_name, expected_rows, actual_rows, psi, verdict FROM stability
"""
