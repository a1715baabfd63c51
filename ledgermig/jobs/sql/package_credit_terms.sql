-- Per-resource credit terms of each package.
WITH pkg AS (
  SELECT p.rec_id AS package_id, p.package_name, l.rec_id AS resource, l.credit_floor, l.credit_limit,
         l.credit_thresholds, l.credit_thresholds_fixed
  FROM packages p JOIN credit_limits l ON p.rec_id = l.rec_id2
)
SELECT * FROM pkg
