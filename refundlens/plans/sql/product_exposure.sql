WITH {order_facts_cte}
SELECT customer_id, avg_product_return_rate, avg_product_refund FROM exposure
