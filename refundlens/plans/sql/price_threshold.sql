WITH cut AS (SELECT quantile_cont(price, 0.75) AS t FROM shop_products WHERE price IS NOT NULL)
SELECT (SELECT t FROM cut) AS price_threshold,
       (SELECT count(*) FROM shop_products WHERE price >= (SELECT t FROM cut))::BIGINT AS expensive_products
