WITH {first_items_cte}
SELECT order_id, order_item_id, product_id, seller_id, price FROM first_items
