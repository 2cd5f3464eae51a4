WITH {first_items_cte}
SELECT 'customers' AS "table", count(*)::BIGINT AS rows FROM mkt_customers
UNION ALL SELECT 'products', count(*)::BIGINT FROM mkt_products
UNION ALL SELECT 'orders', count(*)::BIGINT FROM mkt_orders
UNION ALL SELECT 'returns', count(*)::BIGINT FROM mkt_orders o JOIN signals s ON s.order_id = o.order_id
