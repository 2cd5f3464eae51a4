SELECT o.order_id, r.return_id, o.order_date, r.return_date,
       floor((epoch_us(r.return_date) - epoch_us(o.order_date)) / 86400000000.0)::DOUBLE AS derived_days
FROM shop_orders o JOIN shop_returns r ON r.order_id = o.order_id
