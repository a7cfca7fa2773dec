-- Tag ids for every valid 12-, 13- or 14-digit barcode, company prefix 7 digits (partition 5),
-- filter 1, serials 0-2: uri filter.company.item.serial and the 24-hex SGTIN-96.
WITH b AS (
  SELECT upc_nbr, lpad(upc_nbr, 14, '0') AS g FROM item_master
  WHERE regexp_full_match(upc_nbr, '[0-9]*') AND length(upc_nbr) IN (12, 13, 14)
    AND substr(upc_nbr, length(upc_nbr), 1) = ((10 - list_sum([try_cast(substr(lpad(substr(upc_nbr, 1, length(upc_nbr) - 1), (greatest(length(substr(upc_nbr, 1, length(upc_nbr) - 1)), 13))::INT, '0'), i::INT, 1) AS INT) * (CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END) FOR i IN range(1, 14)]) % 10) % 10)::VARCHAR),
p AS (SELECT upc_nbr, substr(g, 2, 7) AS company, substr(g, 1, 1) || substr(g, 9, 5) AS item FROM b),
s AS (SELECT p.*, serial::BIGINT AS serial FROM p, range(0, 3) r(serial)),
e AS (
  SELECT *, (48::BIGINT << 50) | (1::BIGINT << 47) | (5::BIGINT << 44) | (company::BIGINT << 20) | item::BIGINT AS top58
  FROM s)
SELECT upc_nbr, serial, '1.' || company || '.' || item || '.' || serial::VARCHAR AS uri,
       lpad(hex((top58 << 2) | (serial >> 36)), 15, '0') || lpad(hex(serial & 68719476735), 9, '0') AS hex
FROM e
