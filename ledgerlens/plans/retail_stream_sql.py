"""DuckDB SQL for what the incremental retail jobs return once all rows have arrived."""

SALES_PER_DAY_AND_CATEGORY = """
SELECT date, product_category, count(*) AS NumbTransc, sum(quantity)::BIGINT AS TotalQuantity, sum(total_amount)::BIGINT AS TotalSales
FROM (SELECT DISTINCT ON (transaction_id) * FROM retail_transactions) GROUP BY date, product_category
"""
