"""Reference SQL (DuckDB dialect) stating what the housing cleaning steps return, used to test them.

Each step's statement builds on the previous one's, as the job does.
"""

SALES_BY_PARCEL = "SELECT * FROM property_sales ORDER BY parcel_id"

SALE_DATE_PREVIEW = "SELECT unique_id, sale_date, CAST(sale_date AS DATE) AS sale_date_convert FROM property_sales"

_DATED = """
  SELECT unique_id, parcel_id, property_address, CAST(CAST(sale_date AS DATE) AS TIMESTAMP) AS sale_date,
    sale_price, legal_reference, sold_as_vacant, owner_address, tax_district,
    CAST(sale_date AS DATE) AS sale_date_convert
  FROM property_sales"""

DATED_SALES = _DATED

ADDRESS_DONOR_PAIRS = """
SELECT a.unique_id AS a_unique_id, a.parcel_id AS a_parcel_id, a.property_address AS a_property_address,
  b.unique_id AS b_unique_id, b.parcel_id AS b_parcel_id, b.property_address AS b_property_address,
  COALESCE(a.property_address, b.property_address) AS filled_address
FROM property_sales a JOIN property_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL"""

_FILLED = f"""
  SELECT s.* REPLACE (COALESCE(s.property_address,
    (SELECT MIN(o.property_address) FROM property_sales o
     WHERE o.parcel_id = s.parcel_id AND o.unique_id <> s.unique_id)) AS property_address)
  FROM ({_DATED}) s"""

FILLED_SALES = _FILLED

PROPERTY_ADDRESS_PARTS = f"""
SELECT unique_id,
  CASE WHEN strpos(property_address, ',') > 0
       THEN substr(property_address, 1, strpos(property_address, ',') - 1) END AS property_split_address,
  CASE WHEN strpos(property_address, ',') > 0
       THEN substr(property_address, strpos(property_address, ',') + 1) ELSE property_address END
    AS property_split_city
FROM ({_FILLED})"""

_PROPERTY_SPLIT = f"""
  SELECT *,
    CASE WHEN strpos(property_address, ',') > 0
         THEN substr(property_address, 1, strpos(property_address, ',') - 1) END AS property_split_address,
    CASE WHEN strpos(property_address, ',') > 0
         THEN substr(property_address, strpos(property_address, ',') + 1) ELSE property_address END
      AS property_split_city
  FROM ({_FILLED})"""

PROPERTY_SPLIT_SALES = _PROPERTY_SPLIT

_OWNER_PARTS = """
    CASE WHEN len(p) <= 4 THEN NULLIF(p[-3], '') END AS owner_split_address,
    CASE WHEN len(p) <= 4 THEN NULLIF(p[-2], '') END AS owner_split_city,
    CASE WHEN len(p) <= 4 THEN NULLIF(p[-1], '') END AS owner_split_state"""

OWNER_ADDRESS_PARTS = f"""
SELECT unique_id, {_OWNER_PARTS}
FROM (SELECT unique_id, string_split(replace(owner_address, ',', '.'), '.') AS p FROM property_sales)"""

_OWNER_SPLIT = f"""
  SELECT * EXCLUDE (p), {_OWNER_PARTS}
  FROM (SELECT *, string_split(replace(owner_address, ',', '.'), '.') AS p FROM ({_PROPERTY_SPLIT}))"""

OWNER_SPLIT_SALES = _OWNER_SPLIT

VACANT_FLAG_PREVIEW = """
SELECT unique_id, sold_as_vacant,
  CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No' ELSE sold_as_vacant END
    AS sold_as_vacant_recoded
FROM property_sales"""

_RECODED = f"""
  SELECT * REPLACE (CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No'
                         ELSE sold_as_vacant END AS sold_as_vacant)
  FROM ({_OWNER_SPLIT})"""

RECODED_SALES = _RECODED

_DEDUPLICATED = f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_date, sale_price, legal_reference
                                 ORDER BY unique_id) AS rn
    FROM ({_RECODED})
  ) WHERE rn = 1"""

DEDUPLICATED_SALES = _DEDUPLICATED

CLEAN_SALES = f"""
SELECT unique_id, parcel_id, sale_price, legal_reference, sold_as_vacant, sale_date_convert,
  property_split_address, property_split_city, owner_split_address, owner_split_city, owner_split_state
FROM ({_DEDUPLICATED})"""
