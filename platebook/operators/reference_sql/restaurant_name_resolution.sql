WITH names AS (
  SELECT restaurant_id, restaurant_name, count(*) AS n FROM eats_restaurant_names
  WHERE restaurant_name IS NOT NULL AND restaurant_name <> '' GROUP BY 1, 2
), best AS (
  SELECT restaurant_id, restaurant_name AS name, n AS name_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY n DESC, restaurant_name COLLATE "binary") AS rn FROM names) WHERE rn = 1
), variants AS (SELECT restaurant_id, count(*) AS variants FROM names GROUP BY 1),
rows_ AS (SELECT restaurant_id, count(*) AS rows FROM eats_restaurant_names GROUP BY 1)
SELECT r.restaurant_id, b.name, b.name_rows, coalesce(v.variants, 0) AS variants, r.rows
FROM rows_ r LEFT JOIN best b USING (restaurant_id) LEFT JOIN variants v USING (restaurant_id)
