WITH ledger AS (
  SELECT DISTINCT export_id, order_id, order_price,
         CAST(year(wc) AS INTEGER) AS year, CAST(month(wc) AS INTEGER) AS month,
         CAST(weekofyear(wc) AS INTEGER) AS week, CAST(isoyear(wc) AS INTEGER) AS iso_year
  FROM (SELECT *, CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') THEN try_strptime(substr(order_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS wc FROM eats_order_details)
), ledger_amounts AS (
  SELECT *, CASE WHEN regexp_full_match(trim(order_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(order_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(18,4)) END AS amount FROM ledger
), y AS (
  SELECT export_id, year, sum(amount) AS total FROM ledger_amounts WHERE year IS NOT NULL GROUP BY 1, 2
), yp AS (
  SELECT *, lag(total) OVER (PARTITION BY export_id ORDER BY year) AS previous,
         row_number() OVER (PARTITION BY export_id ORDER BY year DESC) - 1 AS position FROM y
), m AS (
  SELECT export_id, year, month, sum(amount) AS total FROM ledger_amounts WHERE year IS NOT NULL GROUP BY 1, 2, 3
), mp AS (
  SELECT *, lag(total) OVER (PARTITION BY export_id ORDER BY year, month) AS previous,
         row_number() OVER (PARTITION BY export_id ORDER BY year DESC, month DESC) - 1 AS position FROM m
)
SELECT export_id, 'total' AS grain, 0 AS position, 'total' AS label, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS spend, CAST(NULL AS DOUBLE) AS delta_pct
FROM ledger_amounts GROUP BY export_id
UNION ALL
SELECT export_id, 'year', CAST(position AS INTEGER), CAST(year AS VARCHAR), CAST(round(total, 2) AS DECIMAL(38,2)), coalesce(CAST(round(CAST((total - previous) * 100 AS DOUBLE) / CAST(NULLIF(previous, 0) AS DOUBLE), 2) AS DOUBLE), 0.0) FROM yp WHERE position < 3
UNION ALL
SELECT export_id, 'month', CAST(position AS INTEGER), strftime(make_date(year, month, 1), '%B') || ' (' || CAST(year AS VARCHAR) || ')', CAST(round(total, 2) AS DECIMAL(38,2)), coalesce(CAST(round(CAST((total - previous) * 100 AS DOUBLE) / CAST(NULLIF(previous, 0) AS DOUBLE), 2) AS DOUBLE), 0.0) FROM mp WHERE position < 3
