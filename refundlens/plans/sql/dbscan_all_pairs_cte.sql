-- Exact density classification by comparing every pair of customers (eps 0.5, min_samples 5).
neighbours AS (
  SELECT a.customer_id, count(*) AS n
  FROM scaled a JOIN scaled b ON (a.x0 - b.x0) * (a.x0 - b.x0) + (a.x1 - b.x1) * (a.x1 - b.x1) + (a.x2 - b.x2) * (a.x2 - b.x2) + (a.x3 - b.x3) * (a.x3 - b.x3) + (a.x4 - b.x4) * (a.x4 - b.x4) + (a.x5 - b.x5) * (a.x5 - b.x5) + (a.x6 - b.x6) * (a.x6 - b.x6) + (a.x7 - b.x7) * (a.x7 - b.x7) + (a.x8 - b.x8) * (a.x8 - b.x8) + (a.x9 - b.x9) * (a.x9 - b.x9) + (a.x10 - b.x10) * (a.x10 - b.x10) + (a.x11 - b.x11) * (a.x11 - b.x11) + (a.x12 - b.x12) * (a.x12 - b.x12) + (a.x13 - b.x13) * (a.x13 - b.x13) + (a.x14 - b.x14) * (a.x14 - b.x14) <= 0.25
  GROUP BY a.customer_id
),
core AS (SELECT customer_id FROM neighbours WHERE n >= 5),
border AS (
  SELECT DISTINCT a.customer_id
  FROM scaled a JOIN scaled b ON (a.x0 - b.x0) * (a.x0 - b.x0) + (a.x1 - b.x1) * (a.x1 - b.x1) + (a.x2 - b.x2) * (a.x2 - b.x2) + (a.x3 - b.x3) * (a.x3 - b.x3) + (a.x4 - b.x4) * (a.x4 - b.x4) + (a.x5 - b.x5) * (a.x5 - b.x5) + (a.x6 - b.x6) * (a.x6 - b.x6) + (a.x7 - b.x7) * (a.x7 - b.x7) + (a.x8 - b.x8) * (a.x8 - b.x8) + (a.x9 - b.x9) * (a.x9 - b.x9) + (a.x10 - b.x10) * (a.x10 - b.x10) + (a.x11 - b.x11) * (a.x11 - b.x11) + (a.x12 - b.x12) * (a.x12 - b.x12) + (a.x13 - b.x13) * (a.x13 - b.x13) + (a.x14 - b.x14) * (a.x14 - b.x14) <= 0.25
  WHERE b.customer_id IN (SELECT customer_id FROM core)
    AND a.customer_id NOT IN (SELECT customer_id FROM core)
),
types AS (
  SELECT s.customer_id,
         CASE WHEN s.customer_id IN (SELECT customer_id FROM core) THEN 'core'
              WHEN s.customer_id IN (SELECT customer_id FROM border) THEN 'border'
              ELSE 'noise' END AS point_type
  FROM scaled s
)
