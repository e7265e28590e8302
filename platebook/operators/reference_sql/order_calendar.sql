WITH t AS (SELECT DISTINCT order_time, CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{2}[0-5][0-9] UTC') THEN try_strptime(substr(order_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS w FROM eats_order_details WHERE order_time IS NOT NULL)
SELECT order_time, CAST(year(w) AS INTEGER) AS year, CAST(month(w) AS INTEGER) AS month, CAST(weekofyear(w) AS INTEGER) AS week, CAST(isoyear(w) AS INTEGER) AS iso_year FROM t
