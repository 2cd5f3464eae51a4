SELECT order_id, 'Order canceled' AS return_reason FROM mkt_orders WHERE order_status = 'canceled'
