SELECT product_id, count(*)::BIGINT AS product_order_count
FROM shop_orders WHERE product_id IS NOT NULL GROUP BY product_id
