SELECT product_id, category,
       CASE WHEN category IN ('Fashion', 'Jewelry') THEN 0.15 ELSE 0.08 END::DOUBLE AS prior_return_rate
FROM shop_products
