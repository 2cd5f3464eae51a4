WITH canonical AS (
  SELECT unnest(['Electronics', 'Fashion', 'Home & Garden', 'Sports', 'Books', 'Beauty', 'Jewelry', 'Automotive', 'Toys',
                 'Health', 'Defective item', 'Wrong size', 'Not as described', 'Changed mind', 'Damaged in shipping',
                 'Wrong item sent', 'Quality issues', 'Empty box received', 'Item used/worn', 'Better price found',
                 'Approved', 'Rejected', 'Pending']) AS value
),
products AS (
  SELECT p.* REPLACE (coalesce(c.value, category) AS category), coalesce(c.value != category, false) AS changed
  FROM shop_products p LEFT JOIN canonical c ON lower(c.value) = lower(regexp_replace(category, '^\s+|\s+$', '', 'g'))
),
returns AS (
  SELECT r.* REPLACE (coalesce(a.value, return_reason) AS return_reason, coalesce(b.value, return_status) AS return_status),
         coalesce(a.value != return_reason, false) OR coalesce(b.value != return_status, false) AS changed
  FROM shop_returns r
  LEFT JOIN canonical a ON lower(a.value) = lower(regexp_replace(return_reason, '^\s+|\s+$', '', 'g'))
  LEFT JOIN canonical b ON lower(b.value) = lower(regexp_replace(return_status, '^\s+|\s+$', '', 'g'))
),
kept AS (SELECT DISTINCT * EXCLUDE (changed) FROM returns),
counts AS (
  SELECT 'shop_customers' AS "table", (SELECT count(*) FROM shop_customers) AS rows, 0 AS respelled, 0 AS quarantined,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS written
  UNION ALL
  SELECT 'shop_products', (SELECT count(*) FROM products), (SELECT count(*) FROM products WHERE changed), 0,
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (changed) FROM products))
  UNION ALL
  SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), 0, 0, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
  UNION ALL
  SELECT 'shop_returns', (SELECT count(*) FROM returns), (SELECT count(*) FROM returns WHERE changed),
         (SELECT count(*) FROM kept ANTI JOIN shop_orders USING (order_id)),
         (SELECT count(*) FROM kept SEMI JOIN shop_orders USING (order_id))
)
SELECT "table", rows, respelled, rows - quarantined - written AS copies, quarantined, written FROM counts
