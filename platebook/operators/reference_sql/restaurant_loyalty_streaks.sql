WITH orders AS (
  SELECT export_id, order_id, min(restaurant_id) AS restaurant_id,
         min(CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') THEN try_strptime(substr(order_time, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS t
  FROM eats_order_details GROUP BY export_id, order_id
), starts AS (
  SELECT *, restaurant_id IS DISTINCT FROM lag(restaurant_id) OVER (PARTITION BY export_id ORDER BY t, order_id) AS starts
  FROM orders WHERE t IS NOT NULL
), streaks AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY export_id ORDER BY t, order_id) AS streak FROM starts
), lengths AS (
  SELECT export_id, restaurant_id, streak, count(*) AS n FROM streaks GROUP BY ALL
)
SELECT export_id, restaurant_id, max(n) AS longest_streak FROM lengths GROUP BY export_id, restaurant_id
