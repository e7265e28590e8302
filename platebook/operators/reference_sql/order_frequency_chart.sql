WITH ledger AS (
  SELECT DISTINCT export_id, order_id, order_price,
         CAST(year(wc) AS INTEGER) AS year, CAST(month(wc) AS INTEGER) AS month,
         CAST(weekofyear(wc) AS INTEGER) AS week, CAST(isoyear(wc) AS INTEGER) AS iso_year
  FROM (SELECT *, CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') THEN try_strptime(substr(order_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS wc FROM eats_order_details)
), ledger_amounts AS (
  SELECT *, CASE WHEN regexp_full_match(trim(order_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(order_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(18,4)) END AS amount FROM ledger
)
SELECT export_id, printf('%04d-%02d', year, month) AS period,
       CAST(count(*) FILTER (WHERE order_price IS NOT NULL AND order_price <> '') AS BIGINT) AS order_count
FROM ledger WHERE year IS NOT NULL GROUP BY export_id, year, month
