"""Reference SQL (DuckDB dialect) stating what the retail jobs return, used to test them.

Each constant reads the raw table ``retail_transactions`` and covers 2023,
the jobs' default year.  DuckDB numbers Sunday 0 and Saturday 6.
"""

# One year of transactions with every label the reports group by.
_LABELLED_2023 = """
WITH y AS (
  SELECT *,
    CASE
      WHEN gender = 'Male' AND age BETWEEN 18 AND 30 THEN 'Young Men'
      WHEN gender = 'Male' AND age BETWEEN 31 AND 50 THEN 'Adult Men'
      WHEN gender = 'Male' AND age > 50 THEN 'Old Men'
      WHEN gender = 'Female' AND age BETWEEN 18 AND 30 THEN 'Young Woman'
      WHEN gender = 'Female' AND age BETWEEN 31 AND 50 THEN 'Adult Woman'
      WHEN gender = 'Female' AND age > 50 THEN 'Old Woman'
    END AS gender_seg,
    CASE WHEN quantity = 1 THEN 'Single Item' WHEN quantity > 1 THEN 'Multiple Item' END AS item_seg,
    CAST(month(date) AS INTEGER) AS month,
    'Q' || CAST(quarter(date) AS VARCHAR) AS quarter,
    CASE WHEN day(date) <= 10 THEN 'Early Month' WHEN day(date) <= 20 THEN 'Mid Month' ELSE 'End Month' END
      AS month_seg,
    CASE WHEN dayofweek(date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_seg
  FROM retail_transactions
  WHERE date >= DATE '2023-01-01' AND date < DATE '2024-01-01'
)
"""

_SPENDING = """COUNT(*) AS PurchaseFreq, CAST(SUM(quantity) AS BIGINT) AS TotalQuantity,
  AVG(quantity) AS AvgQuantity, AVG(total_amount) AS AvgSpending,
  CAST(SUM(total_amount) AS BIGINT) AS TotalSpending"""
_SALES = """COUNT(*) AS NumbTransc, CAST(SUM(quantity) AS BIGINT) AS TotalQuantity,
  AVG(total_amount) AS AvgSales, CAST(SUM(total_amount) AS BIGINT) AS TotalSales"""
_SALES_MEANS = """COUNT(*) AS NumberofPurchase, CAST(SUM(quantity) AS BIGINT) AS TotalQuantity,
  AVG(quantity) AS AvgQuantity, AVG(total_amount) AS AvgSales, CAST(SUM(total_amount) AS BIGINT) AS TotalSales"""
_SALES_TOTALS = """COUNT(*) AS NumbofPurchase, CAST(SUM(quantity) AS BIGINT) AS Quantity,
  CAST(SUM(total_amount) AS BIGINT) AS TotalSales"""


def _q(keys: str, measures: str, order: str, where: str = "") -> str:
    cond = f"WHERE {where}" if where else ""
    return f"{_LABELLED_2023} SELECT {keys}, {measures} FROM y {cond} GROUP BY {keys} ORDER BY {order}"


SPENDING_BY_GENDER = _q("gender", _SPENDING, "PurchaseFreq DESC")
SPENDING_BY_AGE = _q("age", _SPENDING, "TotalSpending DESC")
SPENDING_BY_SEGMENT = _q("gender_seg", _SPENDING, "PurchaseFreq DESC")
REVENUE_BY_SEGMENT_CATEGORY = f"""{_LABELLED_2023}
SELECT gender_seg, product_category, COUNT(product_category) AS TotalPurchase,
  CAST(SUM(quantity) AS BIGINT) AS TotalQuantity, CAST(SUM(total_amount) AS BIGINT) AS Revenue
FROM y GROUP BY gender_seg, product_category ORDER BY gender_seg NULLS FIRST, TotalPurchase DESC"""
SALES_BY_SEGMENT_PRICE = _q("gender_seg, price_per_unit", _SALES_TOTALS, "gender_seg NULLS FIRST")
SALES_BY_SEGMENT_CATEGORY_PRICE = _q(
    "gender_seg, product_category, price_per_unit", _SALES_TOTALS, "gender_seg NULLS FIRST"
)
SPENDING_BY_BASKET = _q("item_seg", _SPENDING, "PurchaseFreq DESC")
SPENDING_BY_SEGMENT_BASKET = _q("gender_seg, item_seg", _SPENDING, "gender_seg NULLS FIRST")
SPENDING_BY_CATEGORY_BASKET = _q("product_category, item_seg", _SPENDING, "product_category NULLS FIRST")
SALES_BY_CATEGORY_BASKET_PRICE = _q(
    "product_category, item_seg, price_per_unit", _SALES_TOTALS, "product_category NULLS FIRST"
)
SALES_BY_MONTH = _q("month", _SALES, "TotalSales DESC")
SALES_BY_QUARTER = _q("quarter", _SALES, "TotalSales DESC")
SALES_BY_MONTHPART = _q("month_seg", _SALES, "NumbTransc DESC")
SALES_BY_MONTH_MONTHPART = _q("month, month_seg", _SALES, "month")
SALES_BY_DAYTYPE = _q("day_seg", _SALES, "day_seg")
WEEKDAY_SALES_BY_MONTH = _q("day_seg, month", _SALES, "month", "day_seg = 'Weekday'")
WEEKEND_SALES_BY_MONTH = _q("day_seg, month", _SALES, "month", "day_seg = 'Weekend'")
SPENDING_BY_MONTH_GENDER = _q("month, gender", _SPENDING, "month")
SALES_BY_MONTH_SEGMENT = _q("month, gender_seg", _SALES_MEANS, "month")
SPENDING_BY_QUARTER_GENDER = _q("quarter, gender", _SPENDING, "quarter")
SALES_BY_QUARTER_SEGMENT = _q("quarter, gender_seg", _SALES_MEANS, "quarter")
SPENDING_BY_MONTHPART_GENDER = _q("month_seg, gender", _SPENDING, "month_seg")
SPENDING_BY_MONTHPART_SEGMENT = _q("month_seg, gender_seg", _SPENDING, "month_seg")
SPENDING_BY_DAYTYPE_GENDER = _q("day_seg, gender", _SPENDING, "day_seg")
WEEKDAY_SPENDING_BY_MONTH_GENDER = _q("month, day_seg, gender", _SPENDING, "month", "day_seg = 'Weekday'")
WEEKEND_SPENDING_BY_MONTH_GENDER = _q("month, day_seg, gender", _SPENDING, "month", "day_seg = 'Weekend'")
SPENDING_BY_DAYTYPE_SEGMENT = _q("day_seg, gender_seg", _SPENDING, "gender_seg NULLS FIRST")
WEEKDAY_SPENDING_BY_MONTH_SEGMENT = _q("month, day_seg, gender_seg", _SPENDING, "day_seg", "day_seg = 'Weekday'")
WEEKEND_SPENDING_BY_MONTH_SEGMENT = _q("month, day_seg, gender_seg", _SPENDING, "day_seg", "day_seg = 'Weekend'")
SALES_BY_CATEGORY = _q("product_category", _SALES_MEANS, "NumberofPurchase DESC")
SALES_BY_MONTH_CATEGORY = _q("month, product_category", _SALES_MEANS, "month")
SALES_BY_MONTH_CATEGORY_PRICE = _q("month, product_category, price_per_unit", _SALES_MEANS, "month")
SALES_BY_QUARTER_CATEGORY = _q("quarter, product_category", _SALES_MEANS, "quarter")
SALES_BY_QUARTER_CATEGORY_PRICE = _q("quarter, product_category, price_per_unit", _SALES_MEANS, "quarter")
SPENDING_BY_MONTHPART_CATEGORY = _q("month_seg, product_category", _SPENDING, "month_seg")
SPENDING_BY_MONTHPART_CATEGORY_PRICE = _q(
    "month_seg, product_category, price_per_unit",
    _SPENDING,
    "month_seg, product_category NULLS FIRST, PurchaseFreq DESC",
)
SPENDING_BY_DAYTYPE_CATEGORY = _q("day_seg, product_category", _SPENDING, "product_category NULLS FIRST")
SPENDING_BY_DAYTYPE_CATEGORY_PRICE = _q(
    "day_seg, product_category, price_per_unit", _SPENDING, "day_seg, product_category NULLS FIRST, PurchaseFreq DESC"
)
WEEKDAY_SPENDING_BY_MONTH_CATEGORY = _q(
    "month, day_seg, product_category", _SPENDING, "month, product_category NULLS FIRST", "day_seg = 'Weekday'"
)
WEEKDAY_SPENDING_BY_MONTH_CATEGORY_PRICE = _q(
    "month, day_seg, product_category, price_per_unit",
    _SPENDING,
    "month, product_category NULLS FIRST, price_per_unit NULLS FIRST",
    "day_seg = 'Weekday'",
)
WEEKEND_SPENDING_BY_MONTH_CATEGORY = _q(
    "month, day_seg, product_category", _SPENDING, "month, product_category NULLS FIRST", "day_seg = 'Weekend'"
)
WEEKEND_SPENDING_BY_MONTH_CATEGORY_PRICE = _q(
    "month, day_seg, product_category, price_per_unit",
    _SPENDING,
    "month, product_category NULLS FIRST, price_per_unit NULLS FIRST",
    "day_seg = 'Weekend'",
)

TRANSACTIONS_BY_DATE = "SELECT * FROM retail_transactions ORDER BY date"

REPEAT_PURCHASES = """
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id, date ORDER BY transaction_id) AS INTEGER) AS identifier
  FROM retail_transactions
) WHERE identifier > 1
"""

REPEATED_TRANSACTION_IDS = """
WITH counts AS (
  SELECT transaction_id, COUNT(*) AS copies FROM retail_transactions GROUP BY transaction_id HAVING COUNT(*) > 1
), variants AS (
  SELECT transaction_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM retail_transactions) GROUP BY transaction_id
)
SELECT c.transaction_id, c.copies, v.n > 1 AS differing
FROM counts c JOIN variants v ON c.transaction_id IS NOT DISTINCT FROM v.transaction_id
"""

GENDER_SEGMENTED_TRANSACTIONS = """
SELECT *,
  CASE
    WHEN gender = 'Male' AND age BETWEEN 18 AND 30 THEN 'Young Men'
    WHEN gender = 'Male' AND age BETWEEN 31 AND 50 THEN 'Adult Men'
    WHEN gender = 'Male' AND age > 50 THEN 'Old Men'
    WHEN gender = 'Female' AND age BETWEEN 18 AND 30 THEN 'Young Woman'
    WHEN gender = 'Female' AND age BETWEEN 31 AND 50 THEN 'Adult Woman'
    WHEN gender = 'Female' AND age > 50 THEN 'Old Woman'
  END AS gender_seg
FROM retail_transactions
"""

BASKET_SEGMENTED_TRANSACTIONS_2023 = f"""{_LABELLED_2023}
SELECT transaction_id, date, customer_id, gender, age, product_category, quantity, price_per_unit, total_amount,
  item_seg FROM y"""

CALENDAR_SEGMENTED_TRANSACTIONS_2023 = f"""{_LABELLED_2023}
SELECT transaction_id, date, customer_id, gender, age, product_category, quantity, price_per_unit, total_amount,
  month_seg, day_seg FROM y"""

ENRICHED_TRANSACTIONS_2023 = f"""{_LABELLED_2023}
SELECT transaction_id, date, customer_id, gender, age, product_category, quantity, price_per_unit, total_amount,
  gender_seg, month_seg, day_seg, item_seg FROM y"""

_SPEND_2023 = """
  FROM retail_transactions WHERE date >= DATE '2023-01-01' AND date < DATE '2024-01-01'"""

TOP_SPENDERS_2023 = f"""
SELECT customer_id, CAST(SUM(total_amount) AS BIGINT) AS TotalSpend {_SPEND_2023}
GROUP BY customer_id ORDER BY TotalSpend DESC NULLS LAST, customer_id NULLS FIRST LIMIT 5"""

BOTTOM_SPENDERS_2023 = f"""
SELECT customer_id, CAST(SUM(total_amount) AS BIGINT) AS TotalSpend {_SPEND_2023}
GROUP BY customer_id ORDER BY TotalSpend ASC NULLS FIRST, customer_id NULLS FIRST LIMIT 5"""

TOP_BEAUTY_SPENDERS_2023 = f"""
SELECT customer_id, 'Beauty' AS product_category, CAST(SUM(total_amount) AS BIGINT) AS TotalSpend {_SPEND_2023}
  AND product_category = 'Beauty'
GROUP BY customer_id ORDER BY TotalSpend DESC NULLS LAST, customer_id NULLS FIRST LIMIT 5"""

BOTTOM_BEAUTY_SPENDERS_2023 = f"""
SELECT customer_id, 'Beauty' AS product_category, CAST(SUM(total_amount) AS BIGINT) AS TotalSpend {_SPEND_2023}
  AND product_category = 'Beauty'
GROUP BY customer_id ORDER BY TotalSpend ASC NULLS FIRST, customer_id NULLS FIRST LIMIT 5"""

TOP_SPENDERS_PER_CATEGORY_2023 = f"""
SELECT product_category, rank, customer_id, TotalSpend FROM (
  SELECT product_category, customer_id, TotalSpend,
    CAST(ROW_NUMBER() OVER (PARTITION BY product_category
                            ORDER BY TotalSpend DESC NULLS LAST, customer_id NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT product_category, customer_id, CAST(SUM(total_amount) AS BIGINT) AS TotalSpend {_SPEND_2023}
        GROUP BY product_category, customer_id)
) WHERE rank <= 5 ORDER BY product_category NULLS FIRST, rank"""

BOTTOM_SPENDERS_PER_CATEGORY_2023 = f"""
SELECT product_category, rank, customer_id, TotalSpend FROM (
  SELECT product_category, customer_id, TotalSpend,
    CAST(ROW_NUMBER() OVER (PARTITION BY product_category
                            ORDER BY TotalSpend ASC NULLS FIRST, customer_id NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT product_category, customer_id, CAST(SUM(total_amount) AS BIGINT) AS TotalSpend {_SPEND_2023}
        GROUP BY product_category, customer_id)
) WHERE rank <= 5 ORDER BY product_category NULLS FIRST, rank"""
