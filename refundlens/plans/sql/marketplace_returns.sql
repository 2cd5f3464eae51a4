WITH {first_items_cte}
SELECT 'RET_' || o.order_id AS return_id, o.order_id, o.customer_id, f.product_id,
       o.order_purchase_timestamp + INTERVAL 30 DAY AS return_date, s.return_reason,
       1::INTEGER AS quantity_returned, NULL::DOUBLE AS refund_amount, 'Approved' AS return_status,
       30.0::DOUBLE AS days_to_return, NULL::VARCHAR AS return_shipping_address, NULL::BOOLEAN AS is_fraud
FROM mkt_orders o JOIN signals s ON s.order_id = o.order_id
LEFT JOIN first_items f ON f.order_id = o.order_id
