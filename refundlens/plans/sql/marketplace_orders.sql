WITH {first_items_cte}
SELECT o.order_id, o.customer_id, f.product_id, o.order_purchase_timestamp AS order_date,
       o.order_delivered_customer_date AS delivery_date, f.order_item_id AS quantity, f.price AS unit_price,
       f.price * f.order_item_id::DOUBLE AS total_amount, NULL::VARCHAR AS shipping_address,
       NULL::VARCHAR AS ip_address
FROM mkt_orders o LEFT JOIN first_items f ON f.order_id = o.order_id
