WITH {first_items_cte}
SELECT order_id, return_reason FROM signals
