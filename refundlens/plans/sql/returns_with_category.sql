SELECT r.return_id, r.order_id, r.customer_id, r.product_id, r.return_date, r.return_reason, p.category
FROM shop_returns r LEFT JOIN shop_products p ON p.product_id = r.product_id
