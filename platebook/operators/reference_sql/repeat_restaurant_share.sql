SELECT export_id, count(DISTINCT order_id) AS orders, count(DISTINCT restaurant_id) AS restaurants,
       (count(DISTINCT order_id) - count(DISTINCT restaurant_id)) / count(DISTINCT order_id) AS repeat_share
FROM eats_order_details GROUP BY export_id
