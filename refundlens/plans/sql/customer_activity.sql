WITH {order_facts_cte}
SELECT customer_id, total_orders, total_returns, return_rate, total_spent, total_refunded,
       avg_order_value, returned_categories
FROM features
