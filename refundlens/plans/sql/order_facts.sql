WITH {order_facts_cte}
SELECT * FROM j
