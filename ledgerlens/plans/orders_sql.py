"""DuckDB SQL for what the order reports return."""

OPEN_ORDER_PEAKS = """
WITH ends AS (SELECT l_orderkey, CASE WHEN count(*) = count(l_shipdate) THEN max(l_shipdate) END AS closes FROM lineitem GROUP BY l_orderkey),
spans AS (
  SELECT o_orderdate AS opens, closes FROM orders LEFT JOIN ends ON o_orderkey = l_orderkey
  WHERE o_orderdate IS NOT NULL AND (closes IS NULL OR closes > o_orderdate)),
edges AS (SELECT opens AS moment, 1 AS opened, 0 AS closed FROM spans UNION ALL SELECT closes, 0, 1 FROM spans WHERE closes IS NOT NULL),
starts AS (
  SELECT unnest(generate_series(min(date_trunc('month', moment))::TIMESTAMP, max(date_trunc('month', moment))::TIMESTAMP, INTERVAL 1 MONTH)) AS moment FROM edges),
moments AS (
  SELECT moment, sum(opened) AS opened, sum(closed) AS closed FROM (SELECT * FROM edges UNION ALL SELECT moment, 0, 0 FROM starts) GROUP BY moment),
counts AS (SELECT *, sum(opened - closed) OVER (ORDER BY moment) AS open FROM moments)
SELECT date_trunc('month', moment)::DATE AS month, sum(opened)::BIGINT AS opened, sum(closed)::BIGINT AS closed, max(open)::BIGINT AS peak_open,
  arg_min(moment, {'a': -open, 'b': moment}) AS peak_at, arg_max(open, moment)::BIGINT AS open_at_end
FROM counts GROUP BY ALL
"""

PRICE_QUANTILES_PER_YEAR = """
WITH lines AS (
  SELECT year(l_shipdate)::INT AS ship_year, l_returnflag, CASE WHEN isfinite(l_extendedprice) THEN l_extendedprice END AS price FROM lineitem),
found AS (
  SELECT ship_year, l_returnflag, count(*) AS lines, count(price) AS priced, quantile_cont(price, [0.05, 0.25, 0.5, 0.75, 0.95]) AS q
  FROM lines GROUP BY ship_year, l_returnflag)
SELECT ship_year, l_returnflag, lines, priced, q[1] AS p05, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p95 FROM found
"""
