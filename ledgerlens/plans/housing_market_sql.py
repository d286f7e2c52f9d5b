"""DuckDB SQL for what the housing market report returns."""

from ledgerlens.plans.housing_sql import CLEAN_SALES

MEDIAN_PRICES_PER_CITY = rf"""
SELECT regexp_replace(property_split_city, '^[\s\x0b\x85\p{{Z}}]+|[\s\x0b\x85\p{{Z}}]+$', '', 'g') AS city, year(sale_date_convert)::INT AS year,
  count(*) AS sales, count(sale_price) AS priced, median(sale_price)::DOUBLE AS MedianPrice
FROM ({CLEAN_SALES}) GROUP BY 1, 2
"""
