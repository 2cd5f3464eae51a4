SELECT order_id, 'Negative review' AS return_reason FROM mkt_reviews WHERE review_score <= 2
