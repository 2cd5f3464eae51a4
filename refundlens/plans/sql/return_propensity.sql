WITH {labels_cte},
prior AS (SELECT product_id, CASE WHEN category IN ('Fashion', 'Jewelry') THEN 0.15 ELSE 0.08 END::DOUBLE AS base
          FROM shop_products),
typed AS (SELECT customer_id, CASE WHEN is_fraudster THEN fraud_type END AS fraud_type FROM labels)
SELECT o.order_id, o.customer_id, o.product_id, p.base, t.fraud_type,
       CASE WHEN p.base IS NULL THEN NULL
            WHEN t.fraud_type = 'excessive_returner' THEN least(0.8, 4.0 * p.base)
            WHEN t.fraud_type IN ('wardrobing', 'empty_box') THEN least(0.6, 2.5 * p.base)
            ELSE p.base END AS return_probability
FROM shop_orders o LEFT JOIN prior p ON p.product_id = o.product_id
LEFT JOIN typed t ON t.customer_id = o.customer_id
