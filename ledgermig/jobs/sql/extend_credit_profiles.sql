-- Profiles plus new ones for uncovered term sets.
WITH pkg AS (
  SELECT p.rec_id AS package_id, p.package_name, l.rec_id AS resource, l.credit_floor, l.credit_limit,
         l.credit_thresholds, l.credit_thresholds_fixed
  FROM packages p JOIN credit_limits l ON p.rec_id = l.rec_id2
), missing AS (
  SELECT DISTINCT credit_floor, credit_limit, credit_thresholds, credit_thresholds_fixed FROM pkg t
  WHERE NOT EXISTS (SELECT 1 FROM credit_profiles c WHERE coalesce(c.credit_floor, 0) = coalesce(t.credit_floor, 0)
                    AND c.credit_limit = t.credit_limit AND c.credit_thresholds = t.credit_thresholds)
), ext AS (
  SELECT obj_id0, rec_id, credit_floor, credit_limit, credit_thresholds, credit_thresholds_fixed FROM credit_profiles
  UNION ALL
  SELECT 201 AS obj_id0,
         (SELECT coalesce(max(rec_id), 0) FROM credit_profiles)
           + row_number() OVER (ORDER BY credit_floor NULLS LAST, credit_limit NULLS LAST, credit_thresholds NULLS LAST,
                                credit_thresholds_fixed NULLS LAST) AS rec_id,
         credit_floor, credit_limit, credit_thresholds, credit_thresholds_fixed
  FROM missing
)
SELECT * FROM ext
