WITH {order_facts_cte}
SELECT customer_id, suspicious_reason_rate FROM features
