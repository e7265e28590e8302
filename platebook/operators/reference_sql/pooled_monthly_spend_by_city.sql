WITH latest AS (
  SELECT account_id, arg_max(export_id, (exported_at, export_id)) AS export_id
  FROM (SELECT account_id, export_id, max(exported_at) AS exported_at FROM eats_order_details GROUP BY 1, 2)
  GROUP BY 1
), latest_lines AS (
  SELECT l.* FROM eats_order_details l JOIN latest USING (account_id, export_id)
), led AS (
  SELECT DISTINCT account_id, export_id, order_id, order_price, CAST(year(w) AS INTEGER) AS year, CAST(month(w) AS INTEGER) AS month, weekofyear(w) AS wk, isoyear(w) AS iy
  FROM (SELECT *, CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') THEN try_strptime(substr(order_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS w FROM latest_lines)
)
SELECT lower(trim(e.home_city)) AS city, year, month, count(DISTINCT led.account_id) AS accounts, CAST(round(sum(CASE WHEN regexp_full_match(trim(order_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(order_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(18,4)) END), 2) AS DECIMAL(38,2)) AS spend
FROM led LEFT JOIN data_exports e USING (export_id) WHERE year IS NOT NULL GROUP BY 1, 2, 3
