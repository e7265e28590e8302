WITH dup AS (
  SELECT export_id, count(*) - 1 AS extra FROM eats_order_details
  GROUP BY account_id, export_id, restaurant_id, order_id, order_time, order_status, item_name, item_quantity,
           customizations, special_instructions, order_price, currency, exported_at
  HAVING count(*) > 1
), pv AS (
  SELECT export_id, order_id, count(DISTINCT order_price) AS prices FROM eats_order_details GROUP BY 1, 2
)
SELECT l.export_id, count(*) AS lines,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') THEN try_strptime(substr(order_time, 1, 19), '%Y-%m-%d %H:%M:%S') END IS NULL) AS bad_time,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(order_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(order_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(18,4)) END IS NULL) AS bad_price,
       count(*) FILTER (WHERE item_name IS NULL OR trim(item_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS no_item,
       coalesce((SELECT sum(extra) FROM dup WHERE dup.export_id = l.export_id), 0)::BIGINT AS repeated_lines,
       count(DISTINCT order_id) AS orders,
       (SELECT count(*) FROM pv WHERE pv.export_id = l.export_id AND prices > 1) AS price_variants
FROM eats_order_details l GROUP BY l.export_id
