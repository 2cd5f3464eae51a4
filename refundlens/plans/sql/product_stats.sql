WITH {order_facts_cte}
SELECT product_id, product_order_count, product_return_count, avg_refund, product_return_rate
FROM product_stats
