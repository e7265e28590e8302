WITH per_order AS (
  SELECT export_id, order_id, count(*) AS n FROM eats_order_details GROUP BY 1, 2
)
SELECT export_id, count(*) AS orders, CAST(sum(n) AS BIGINT) AS lines, sum(n) / count(*) AS mean_lines, max(n) AS max_lines
FROM per_order GROUP BY export_id
