WITH {labels_cte}
SELECT customer_id, return_date, days_to_return, return_status, return_reason,
       coalesce(refund_amount, 0.0) AS refund_amount
FROM shop_returns WHERE customer_id IN (SELECT customer_id FROM watch)
