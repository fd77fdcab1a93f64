"""DuckDB SQL for the expected streaming output after all applications have been processed."""

from scoreloom.plans.monitoring_sql import PSI_CTES
from scoreloom.plans.scorecards_sql import POINTS_CTE, DISTINCT_REVISIONS, scored

STREAM_SCORE_APPLICATIONS = f"""
WITH {POINTS_CTE}, {scored("scored", DISTINCT_REVISIONS)}
SELECT application_id, revision, customer_id, credit_score
FROM scored QUALIFY revision = max(revision) OVER (PARTITION BY application_id)
"""

STREAM_DRIFT_MONITOR = f"""
WITH {POINTS_CTE}, {scored("scored", DISTINCT_REVISIONS)}, {scored("baseline", "model_train")},
expected AS (SELECT 0 AS series, credit_score::DOUBLE AS v FROM baseline),
actual AS (
    SELECT 0 AS series, date_trunc('week', submitted_at)::DATE AS period, credit_score AS v
    FROM scored WHERE submitted_at IS NOT NULL
), {PSI_CTES}
SELECT period AS week_start, actual_rows AS n_rows, avg_score, psi, verdict
FROM stability JOIN (SELECT period, avg(v) AS avg_score FROM actual GROUP BY period) USING (period)
"""
