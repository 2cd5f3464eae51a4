WITH {order_facts_cte}
SELECT customer_id, avg_return_days, returns_within_7_days, late_return_rate FROM features
