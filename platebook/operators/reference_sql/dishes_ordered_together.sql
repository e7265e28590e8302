WITH dishes AS (
  SELECT DISTINCT order_id, lower(trim(regexp_replace(nfc_normalize(item_name), '\s+', ' ', 'g'))) AS dish
  FROM eats_order_details
  WHERE trim(regexp_replace(item_name, '\s+', ' ', 'g')) <> ''
),
known AS (SELECT dish, count(*) AS n FROM dishes GROUP BY dish)
SELECT a.dish AS dish_a, b.dish AS dish_b, count(*) AS orders,
  count(*) * (SELECT count(DISTINCT order_id) FROM dishes) / (any_value(ka.n)::double * any_value(kb.n)) AS lift
FROM dishes a JOIN dishes b ON a.order_id = b.order_id AND a.dish < b.dish
JOIN known ka ON ka.dish = a.dish JOIN known kb ON kb.dish = b.dish
GROUP BY a.dish, b.dish
