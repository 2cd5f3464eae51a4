WITH {order_facts_cte}
SELECT customer_id, expensive_return_rate FROM features
