SELECT product_id, count(return_id)::BIGINT AS product_return_count, avg(refund_amount) AS avg_refund
FROM shop_returns WHERE product_id IS NOT NULL GROUP BY product_id
