-- Each order's first non-null item value per column, in order_item_id order.
first_items AS (
  SELECT order_id, min(order_item_id)::INTEGER AS order_item_id,
         arg_min(product_id, order_item_id) FILTER (WHERE product_id IS NOT NULL) AS product_id,
         arg_min(seller_id, order_item_id) FILTER (WHERE seller_id IS NOT NULL) AS seller_id,
         arg_min(price, order_item_id) FILTER (WHERE price IS NOT NULL) AS price
  FROM mkt_order_items GROUP BY order_id
),
signals AS (
  SELECT order_id, CASE WHEN bool_or(neg) THEN 'Negative review' ELSE 'Order canceled' END AS return_reason
  FROM (SELECT order_id, true AS neg FROM mkt_reviews WHERE review_score <= 2
        UNION ALL SELECT order_id, false AS neg FROM mkt_orders WHERE order_status = 'canceled') s
  GROUP BY order_id
)
