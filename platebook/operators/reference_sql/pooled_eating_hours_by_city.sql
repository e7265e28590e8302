WITH latest AS (
  SELECT account_id, arg_max(export_id, (exported_at, export_id)) AS export_id
  FROM (SELECT account_id, export_id, max(exported_at) AS exported_at FROM eats_order_details GROUP BY 1, 2)
  GROUP BY 1
), latest_lines AS (
  SELECT l.* FROM eats_order_details l JOIN latest USING (account_id, export_id)
), h AS (
  SELECT lower(trim(e.home_city)) AS city, hour(CASE WHEN regexp_full_match(l.order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') THEN try_strptime(substr(l.order_time, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS hr FROM latest_lines l LEFT JOIN data_exports e USING (export_id)
), c AS (SELECT DISTINCT city FROM h),
g AS (
  SELECT c.city, b.daypart, count(h.hr) AS lines FROM c CROSS JOIN (VALUES ('morning: 06-12h', 6, 11, 0), ('afternoon: 12-18h', 12, 17, 1), ('evening: 18-00h', 18, 23, 2), ('night: 00-06h', 0, 5, 3)) AS b(daypart, lo, hi, idx)
  LEFT JOIN h ON h.city IS NOT DISTINCT FROM c.city AND h.hr BETWEEN b.lo AND b.hi GROUP BY c.city, b.daypart
)
SELECT city, daypart, lines, CASE WHEN sum(lines) OVER (PARTITION BY city) > 0 THEN lines / sum(lines) OVER (PARTITION BY city) END AS share FROM g
