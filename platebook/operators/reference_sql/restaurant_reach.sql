SELECT restaurant_id, count(DISTINCT account_id) AS accounts, count(DISTINCT export_id) AS exports, count(DISTINCT order_id) AS orders
FROM eats_order_details GROUP BY restaurant_id
