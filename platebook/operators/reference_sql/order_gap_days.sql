WITH orders_t AS (
  SELECT export_id, order_id, min(CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') THEN try_strptime(substr(order_time, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS t FROM eats_order_details GROUP BY 1, 2
), gaps AS (
  SELECT export_id, t, epoch(t) - lag(epoch(t)) OVER (PARTITION BY export_id ORDER BY t) AS gap FROM orders_t WHERE t IS NOT NULL
), e AS (SELECT DISTINCT export_id FROM eats_order_details)
SELECT e.export_id, count(g.t) AS dated_orders,
       CASE WHEN count(g.t) >= 2 THEN avg(g.gap) / 86400.0 END AS mean_gap_days,
       CASE WHEN count(g.t) >= 2 THEN max(g.gap) / 86400.0 END AS max_gap_days
FROM e LEFT JOIN gaps g USING (export_id) GROUP BY e.export_id
