-- Product barcodes per status: digits only, length 8, 12, 13 or 14, and a correct check digit.
WITH b AS (SELECT upc_nbr AS c, substr(upc_nbr, 1, length(upc_nbr) - 1) AS body FROM item_master)
SELECT CASE WHEN NOT regexp_full_match(c, '[0-9]*') THEN 'bad_chars'
            WHEN length(c) NOT IN (8, 12, 13, 14) THEN 'bad_length'
            WHEN substr(c, length(c), 1) = ((10 - list_sum([try_cast(substr(lpad(body, (greatest(length(body), 13))::INT, '0'), i::INT, 1) AS INT) * (CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END) FOR i IN range(1, 14)]) % 10) % 10)::VARCHAR THEN 'valid'
            ELSE 'bad_check' END AS status, count(*)::BIGINT AS n
FROM b GROUP BY 1
