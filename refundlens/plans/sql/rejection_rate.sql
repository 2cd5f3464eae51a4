WITH {order_facts_cte}
SELECT customer_id, rejection_rate FROM features
