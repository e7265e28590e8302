WITH c AS (
  SELECT export_id, restaurant_name, count(*) AS order_count FROM eats_restaurant_names
  WHERE restaurant_name IS NOT NULL AND restaurant_name <> '' GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY order_count DESC, restaurant_name COLLATE "binary" ASC) AS rank FROM c
)
SELECT export_id, CAST(rank AS INTEGER) AS rank, restaurant_name, order_count FROM r WHERE rank <= 20
