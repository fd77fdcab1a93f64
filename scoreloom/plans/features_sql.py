"""DuckDB reference queries for the label and feature jobs."""

SALES_CTE = """
sales AS (
    SELECT *, CASE WHEN isfinite(face_amount) THEN face_amount END AS amount,
           floor((epoch_us(first_funded_date) - epoch_us(transaction_date)) / 86400e6)::BIGINT AS days
    FROM merchant_txns WHERE customer_id IS NOT NULL
),
lookbacks(lookback, length) AS (VALUES ('7d', 7), ('1m', 30), ('3m', 90), ('6m', 180), ('overall', NULL)),
windowed AS (
    SELECT c.customer_id, l.lookback, l.length, s.* EXCLUDE (customer_id)
    FROM (SELECT DISTINCT customer_id, unnest(['7d', '1m', '3m', '6m', 'overall']) AS lookback FROM sales) c
    JOIN lookbacks l USING (lookback)
    LEFT JOIN sales s ON s.customer_id = c.customer_id AND (l.length IS NULL OR s.days <= l.length)
),
amount_totals AS (
    SELECT customer_id, lookback, count(transaction_id) AS txn_count,
           coalesce(sum(amount::DECIMAL(38, 8))::DOUBLE, 0) AS sum_amount,
           coalesce(sum_amount / nullif(count(amount), 0), 0) AS avg_amount,
           coalesce(max(amount), 0) AS max_amount, coalesce(min(amount), 0) AS min_amount,
           CASE WHEN max_amount > min_amount THEN stddev_samp(amount) ELSE 0 END AS std_amount
    FROM windowed GROUP BY customer_id, lookback
),
amounts AS (
    SELECT *, coalesce(std_amount / nullif(avg_amount, 0), 0) AS cv_amount,
           coalesce(min_amount / nullif(max_amount, 0), 0) AS amount_min_max_ratio,
           coalesce(max_amount / nullif(sum_amount, 0), 0) AS dependency_ratio
    FROM amount_totals
),
gaps AS (
    SELECT customer_id, count(gap) AS gap_count, coalesce(avg(gap), 0) AS avg_days_between_txn
    FROM (
        SELECT customer_id, floor((epoch_us(transaction_date) - epoch_us(
                   lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date))) / 86400e6) AS gap
        FROM sales
    ) GROUP BY customer_id
)"""

_LOANS_CTE = """
outcomes AS (
    SELECT *, CASE WHEN loan_repayment_rate >= 100 AND loan_repay_days <= 10 THEN 0 ELSE 1 END AS target
    FROM (
        SELECT customer_id, loan_type,
               CASE WHEN isfinite(loan_total_due) THEN loan_total_due END AS loan_total_due,
               CASE WHEN isfinite(loan_repaid_amounts) THEN loan_repaid_amounts END AS loan_repaid_amounts,
               CASE WHEN isfinite(loan_repayment_rate) THEN loan_repayment_rate END AS loan_repayment_rate,
               CASE WHEN isfinite(loan_repay_days) THEN loan_repay_days END AS loan_repay_days,
               CASE WHEN isfinite(loan_shortfall) THEN loan_shortfall END AS loan_shortfall
        FROM merchant_txns
    )
),
loans AS (SELECT DISTINCT * FROM outcomes WHERE customer_id IS NOT NULL)"""

LOAN_OUTCOME_LABELS = f"WITH {_LOANS_CTE} SELECT * FROM loans"

TARGET_DISTRIBUTION = f"""
WITH {_LOANS_CTE}
SELECT grain, target, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY grain) AS share
FROM (SELECT 'transaction' AS grain, target FROM outcomes UNION ALL SELECT 'loan', target FROM loans)
GROUP BY grain, target
"""

RECENCY_FEATURES = f"""
WITH {SALES_CTE}
SELECT customer_id, merchant_id, coalesce(min(days), 0) AS days_since_last_txn,
       coalesce(max(days), 0) AS days_since_first_txn, coalesce(max(days) - min(days), 0) AS txn_days_range
FROM sales WHERE merchant_id IS NOT NULL GROUP BY customer_id, merchant_id
"""

WINDOW_AMOUNT_FEATURES = f"WITH {SALES_CTE} SELECT * FROM amounts"

WINDOW_MEDIAN_FEATURES = f"""
WITH {SALES_CTE}
SELECT customer_id, lookback, quantile_cont(amount, 0.25) AS q1_amount, median(amount) AS median_amount,
       quantile_cont(amount, 0.75) AS q3_amount
FROM windowed WHERE amount IS NOT NULL GROUP BY customer_id, lookback
"""

WINDOW_ZSCORE_FEATURES = f"""
WITH {SALES_CTE}
SELECT customer_id, lookback, coalesce(avg(z), 0) AS mean_abs_z, coalesce(max(z), 0) AS max_abs_z
FROM (
    SELECT customer_id, lookback, CASE WHEN max(amount) OVER own > min(amount) OVER own
               THEN abs(amount - avg(amount) OVER own) / stddev_pop(amount) OVER own END AS z
    FROM windowed WINDOW own AS (PARTITION BY customer_id, lookback)
) GROUP BY customer_id, lookback
"""

WINDOW_ACTIVITY_FEATURES = f"""
WITH {SALES_CTE}
SELECT customer_id, lookback, count(DISTINCT transaction_date) AS active_days,
       count(DISTINCT transaction_date::DATE) AS calendar_days,
       coalesce(length, CASE WHEN max(days) = 0 THEN 1 ELSE max(days) END) AS span_days,
       coalesce(active_days / span_days, 0) AS active_days_ratio,
       coalesce(count(transaction_id) / span_days, 0) AS avg_txn_per_day
FROM windowed GROUP BY customer_id, lookback, length
"""

TRANSACTION_GAP_FEATURES = f"WITH {SALES_CTE} SELECT * FROM gaps"


def _render_monthly_sql(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(month=month) for month in range(6))


MONTHLY_TREND_FEATURES = f"""
WITH {SALES_CTE}
SELECT customer_id,
       {_render_monthly_sql("coalesce(sum(amount) FILTER (5 - floor(days / 30) = {month}), 0) AS amount_m{month}")},
       {_render_monthly_sql("count(transaction_id) FILTER (5 - floor(days / 30) = {month}) AS count_m{month}")},
       ({_render_monthly_sql("({month} - 2.5) * amount_m{month}", " + ")}) / 17.5 AS sum_amount_slope_6m,
       ({_render_monthly_sql("({month} - 2.5) * count_m{month}", " + ")})::DOUBLE / 17.5 AS txn_count_slope_6m
FROM sales GROUP BY customer_id
"""

GROWTH_INTERACTION_FEATURES = f"""
WITH {SALES_CTE},
spans AS (SELECT customer_id, coalesce(nullif(max(days), 0), 1) AS span FROM sales GROUP BY customer_id)
SELECT customer_id,
       (m.txn_count - q.txn_count) / (q.txn_count + 1e-9) AS txn_count_growth_1m_vs_3m,
       (q.txn_count - h.txn_count) / (h.txn_count + 1e-9) AS txn_count_growth_3m_vs_6m,
       (m.sum_amount - q.sum_amount) / (q.sum_amount + 1e-9) AS sum_amount_growth_1m_vs_3m,
       (q.sum_amount - h.sum_amount) / (h.sum_amount + 1e-9) AS sum_amount_growth_3m_vs_6m,
       coalesce(w.txn_count / nullif(m.txn_count, 0), 0) AS rec_ratio_txn_7d_1m,
       coalesce(m.txn_count / nullif(q.txn_count, 0), 0) AS rec_ratio_txn_1m_3m,
       q.txn_count / span AS txn_density_3m, h.txn_count / span AS txn_density_6m,
       q.cv_amount * avg_days_between_txn AS vol_recency_3m, h.cv_amount * avg_days_between_txn AS vol_recency_6m,
       coalesce(m.avg_amount / nullif(h.avg_amount, 0), 0) AS avg_amt_ratio_1m_6m,
       coalesce(w.avg_amount / nullif(q.avg_amount, 0), 0) AS avg_amt_ratio_7d_3m,
       w.txn_count - m.txn_count / 4 AS txn_slope_7d_1m, m.txn_count - q.txn_count / 3 AS txn_slope_1m_3m
FROM spans JOIN gaps USING (customer_id)
JOIN (FROM amounts WHERE lookback = '7d') w USING (customer_id)
JOIN (FROM amounts WHERE lookback = '1m') m USING (customer_id)
JOIN (FROM amounts WHERE lookback = '3m') q USING (customer_id)
JOIN (FROM amounts WHERE lookback = '6m') h USING (customer_id)
"""

MONTHLY_FEATURE_SNAPSHOTS = f"""
WITH {SALES_CTE},
months AS (
    SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS snapshot_month,
           snapshot_month + INTERVAL 1 MONTH AS cut_off
    FROM sales WHERE transaction_date IS NOT NULL
),
known AS (
    SELECT m.customer_id, snapshot_month, transaction_id, amount,
           floor((epoch_us(cut_off) - epoch_us(transaction_date)) / 86400e6)::BIGINT AS age
    FROM months m
    LEFT JOIN sales s ON s.customer_id = m.customer_id AND transaction_date < cut_off AND received_at < cut_off
)
SELECT customer_id, snapshot_month, min(age) AS days_since_last_txn,
       count(transaction_id) FILTER (age <= 7) AS txn_count_7d,
       count(transaction_id) FILTER (age <= 30) AS txn_count_1m,
       count(transaction_id) FILTER (age <= 90) AS txn_count_3m,
       count(transaction_id) FILTER (age <= 180) AS txn_count_6m,
       coalesce(sum(amount) FILTER (age <= 7), 0) AS sum_amount_7d,
       coalesce(sum(amount) FILTER (age <= 30), 0) AS sum_amount_1m,
       coalesce(sum(amount) FILTER (age <= 90), 0) AS sum_amount_3m,
       coalesce(sum(amount) FILTER (age <= 180), 0) AS sum_amount_6m
FROM known GROUP BY customer_id, snapshot_month
"""

INCREMENTAL_FEATURE_REFRESH = f"""
WITH {SALES_CTE}
SELECT customer_id, lookback, txn_count, active_days, sum_amount, max_amount, std_amount, last_received_at
FROM amounts
JOIN (SELECT customer_id, lookback, count(DISTINCT transaction_date) AS active_days FROM windowed GROUP BY ALL)
    USING (customer_id, lookback)
JOIN (SELECT customer_id, max(received_at) AS last_received_at FROM sales GROUP BY ALL) USING (customer_id)
"""
