SELECT export_id, restaurant_name, count(*) AS order_count FROM eats_restaurant_names
WHERE restaurant_name IS NOT NULL AND restaurant_name <> '' GROUP BY 1, 2
