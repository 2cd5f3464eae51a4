SELECT p.product_id, p.product_category_name AS category, i.price, NULL::DOUBLE AS base_return_rate
FROM mkt_products p
LEFT JOIN (SELECT product_id, avg(price) AS price FROM mkt_order_items
           WHERE product_id IS NOT NULL GROUP BY product_id) i ON i.product_id = p.product_id
