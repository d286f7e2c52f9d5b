"""DuckDB SQL for which property addresses are similar: every pair with equal numbers is compared."""

SIMILAR_ADDRESSES = r"""
WITH texts AS (
  SELECT DISTINCT property_address AS address, trim(regexp_replace(
    translate(property_address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\s\x0b\x85\p{Z}]+', ' ', 'g')) AS plain
  FROM property_sales WHERE property_address IS NOT NULL),
forms AS (
  SELECT address, regexp_extract(plain, '^[0-9]*') AS number,
    list_distinct(list_transform(range(1, greatest(length(plain) - 2, 1) + 1), lambda i: substring(plain, i, 3))) AS pieces FROM texts),
compared AS (
  SELECT a.address AS address_a, b.address AS address_b, len(list_intersect(a.pieces, b.pieces)) AS shared, len(a.pieces) + len(b.pieces) AS total
  FROM forms a JOIN forms b ON a.number = b.number AND a.address < b.address),
used AS (SELECT DISTINCT property_address AS address, parcel_id FROM property_sales)
SELECT address_a, address_b, shared / (total - shared) AS similarity,
  (SELECT count(*) FROM used a JOIN used b USING (parcel_id) WHERE a.address = address_a AND b.address = address_b) AS shared_parcels
FROM compared WHERE shared / (total - shared) >= 0.7
"""
