"""DuckDB SQL for how many different customers buy."""

_CUSTOMER_DAYS = r"""
bought AS (SELECT DISTINCT regexp_replace(customer_id, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS customer, date AS day FROM retail_transactions)"""

ACTIVE_CUSTOMERS_PER_DAY = f"""
WITH {_CUSTOMER_DAYS},
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM bought)
SELECT date, count(DISTINCT customer) FILTER (WHERE day = date) AS customers, count(DISTINCT customer) AS active_customers
FROM days LEFT JOIN bought ON day BETWEEN date - 6 AND date GROUP BY date
"""

CUSTOMERS_PER_RANGE = f"""
WITH {_CUSTOMER_DAYS}, days AS (SELECT DISTINCT day FROM bought)
SELECT a.day AS first_day, b.day AS last_day, count(DISTINCT customer) AS customers
FROM days a JOIN days b ON a.day <= b.day JOIN bought ON bought.day BETWEEN a.day AND b.day GROUP BY a.day, b.day
"""
