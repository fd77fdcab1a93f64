"""DuckDB SQL for the expected streaming customer features after all transactions have been processed."""

from scoreloom.plans.features_sql import SALES_CTE

STREAM_CUSTOMER_FEATURES = f"""
WITH {SALES_CTE}
SELECT customer_id, days_since_last_txn, days_since_first_txn, o.txn_count AS txn_count_overall,
       m.txn_count AS txn_count_1m, o.sum_amount AS sum_amount_overall, o.avg_amount AS avg_amount_overall,
       o.max_amount AS max_amount_overall, o.min_amount AS min_amount_overall, o.std_amount AS std_amount_overall,
       m.sum_amount AS sum_amount_1m
FROM (
    SELECT customer_id, coalesce(min(days), 0) AS days_since_last_txn, coalesce(max(days), 0) AS days_since_first_txn
    FROM sales GROUP BY customer_id
)
JOIN (FROM amounts WHERE lookback = 'overall') o USING (customer_id)
JOIN (FROM amounts WHERE lookback = '1m') m USING (customer_id)
"""
