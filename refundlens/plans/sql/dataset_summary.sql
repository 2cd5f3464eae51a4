SELECT (SELECT count(*) FROM shop_customers)::BIGINT AS customers,
       (SELECT count(*) FROM shop_products)::BIGINT AS products,
       (SELECT count(*) FROM shop_orders)::BIGINT AS orders,
       (SELECT count(*) FROM shop_returns)::BIGINT AS returns,
       100.0 * (SELECT count(*) FROM shop_returns) / (SELECT count(*) FROM shop_orders) AS return_pct,
       (SELECT count(DISTINCT customer_id) FROM shop_customers WHERE is_fraudster)::BIGINT AS labelled_fraudsters
