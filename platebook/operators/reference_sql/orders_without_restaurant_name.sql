SELECT DISTINCT o.export_id, o.order_id, o.restaurant_id FROM eats_order_details o
WHERE NOT EXISTS (SELECT 1 FROM eats_restaurant_names n WHERE n.export_id = o.export_id AND n.restaurant_id = o.restaurant_id
                  AND n.restaurant_name IS NOT NULL AND n.restaurant_name <> '')
