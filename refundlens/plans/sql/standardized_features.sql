WITH {order_facts_cte},
{standardized_features_cte}
SELECT customer_id, [x0, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14] AS scaled FROM scaled
