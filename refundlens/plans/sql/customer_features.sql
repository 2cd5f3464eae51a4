WITH {order_facts_cte}
SELECT customer_id, total_orders, total_returns, return_rate, total_spent, total_refunded,
       avg_order_value, avg_return_days, returns_within_7_days, late_return_rate,
       returned_categories, expensive_return_rate, rejection_rate, suspicious_reason_rate
FROM features
