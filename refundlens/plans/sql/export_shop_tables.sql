SELECT 'shop_customers' AS "table", count(*)::BIGINT AS rows FROM shop_customers
UNION ALL SELECT 'shop_products', count(*)::BIGINT FROM shop_products
UNION ALL SELECT 'shop_orders', count(*)::BIGINT FROM shop_orders
UNION ALL SELECT 'shop_returns', count(*)::BIGINT FROM shop_returns
