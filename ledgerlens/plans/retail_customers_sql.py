"""DuckDB SQL for what the jobs on whole retail transactions return."""

from ledgerlens.plans.retail_sql import ENRICHED_TRANSACTIONS_2023

_STRIPPED = r"regexp_replace({0}, '^[\s\x0b\x85\p{{Z}}]+|[\s\x0b\x85\p{{Z}}]+$', '', 'g')"
_CUSTOMER, _GENDER, _CATEGORY = (_STRIPPED.format(c) for c in ("customer_id", "gender", "product_category"))

USABLE_TRANSACTIONS = f"""
WITH unified AS (
  SELECT DISTINCT transaction_id, date, {_CUSTOMER} AS customer_id,
    CASE WHEN lower({_GENDER}) IN ('male', 'm') THEN 'Male' WHEN lower({_GENDER}) IN ('female', 'f') THEN 'Female' END AS gender,
    age,
    CASE lower({_CATEGORY}) WHEN 'beauty' THEN 'Beauty' WHEN 'clothing' THEN 'Clothing' WHEN 'electronics' THEN 'Electronics' END AS product_category,
    quantity, price_per_unit, total_amount
  FROM retail_transactions)
SELECT * FROM unified WHERE COLUMNS(* EXCLUDE (transaction_id, date, customer_id)) IS NOT NULL
"""

RETENTION_BY_FIRST_MONTH = f"""
WITH sales AS (SELECT DISTINCT transaction_id, {_CUSTOMER} AS customer, date_trunc('month', date)::DATE AS month, total_amount FROM retail_transactions),
cohorts AS (SELECT customer, min(month) AS cohort_month FROM sales GROUP BY customer),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_after, any_value(cohort_size) AS cohort_size,
  count(DISTINCT customer) AS customers, count(DISTINCT customer) / any_value(cohort_size) * 100 AS RetentionPercentage,
  sum(total_amount)::BIGINT AS TotalSpending
FROM sales JOIN cohorts USING (customer) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
"""

SEGMENT_SUBTOTALS_2023 = f"""
SELECT concat_ws('+', CASE WHEN grouping(gender_seg) = 0 THEN 'gender_seg' END, CASE WHEN grouping(item_seg) = 0 THEN 'item_seg' END,
    CASE WHEN grouping(month_seg) = 0 THEN 'month_seg' END, CASE WHEN grouping(day_seg) = 0 THEN 'day_seg' END) AS grouped_by,
  gender_seg, item_seg, month_seg, day_seg, count(*) AS PurchaseFreq, sum(quantity)::BIGINT AS TotalQuantity,
  trunc(avg(quantity))::BIGINT AS AvgQuantity, trunc(avg(total_amount))::BIGINT AS AvgSpending, sum(total_amount)::BIGINT AS TotalSpending
FROM (SELECT DISTINCT transaction_id, quantity, total_amount, gender_seg, item_seg, month_seg, day_seg FROM ({ENRICHED_TRANSACTIONS_2023}))
GROUP BY CUBE (gender_seg, item_seg, month_seg, day_seg)
"""

SCORED_CUSTOMERS = r"""
WITH sales AS (SELECT DISTINCT ON (transaction_id) * FROM retail_transactions),
customers AS (
  SELECT regexp_replace(customer_id, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS customer_id,
    max(date) AS LastPurchase, count(*) AS PurchaseFreq, sum(total_amount)::BIGINT AS TotalSpending FROM sales GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY LastPurchase) - 1) // count(*) OVER ())::INT AS RecencyScore,
  (1 + 5 * (rank() OVER (ORDER BY PurchaseFreq) - 1) // count(*) OVER ())::INT AS FrequencyScore,
  (1 + 5 * (rank() OVER (ORDER BY TotalSpending NULLS FIRST) - 1) // count(*) OVER ())::INT AS SpendingScore
FROM customers
"""
