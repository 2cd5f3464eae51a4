WITH {order_facts_cte}
SELECT (row_number() OVER (ORDER BY return_rate DESC, customer_id))::INTEGER AS rank,
       customer_id, total_orders, total_returns, return_rate
FROM features
ORDER BY return_rate DESC, customer_id
LIMIT 20
