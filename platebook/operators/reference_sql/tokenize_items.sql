SELECT item_name, regexp_extract_all(lower(coalesce(item_name, '')), '[a-z0-9_]+') AS tokens, CAST(len(regexp_extract_all(lower(coalesce(item_name, '')), '[a-z0-9_]+')) AS INTEGER) AS token_count
FROM (SELECT DISTINCT item_name FROM eats_order_details WHERE item_name IS NOT NULL)
