WITH {labels_cte}
SELECT * FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM watch)
