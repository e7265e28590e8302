WITH h AS (
  SELECT export_id, hour(CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') THEN try_strptime(substr(order_time, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS hr FROM eats_order_details
), e AS (SELECT DISTINCT export_id FROM eats_order_details)
SELECT e.export_id, b.daypart, CAST(count(h.hr) AS BIGINT) AS item_count
FROM e CROSS JOIN (VALUES ('morning: 06-12h', 6, 11, 0), ('afternoon: 12-18h', 12, 17, 1), ('evening: 18-00h', 18, 23, 2), ('night: 00-06h', 0, 5, 3)) AS b(daypart, lo, hi, idx)
LEFT JOIN h ON h.export_id = e.export_id AND h.hr BETWEEN b.lo AND b.hi
GROUP BY e.export_id, b.daypart
