-- Chosen profile merged into headers, then default and forced profiles.
WITH pkg AS (
  SELECT p.rec_id AS package_id, p.package_name, l.rec_id AS resource, l.credit_floor, l.credit_limit,
         l.credit_thresholds, l.credit_thresholds_fixed
  FROM packages p JOIN credit_limits l ON p.rec_id = l.rec_id2
), gdn AS (
  SELECT DISTINCT g.poid_id0 AS obj_id0, d.name AS deal_name
  FROM balance_groups g JOIN purchases p ON g.account_obj_id0 = p.account_obj_id0
  JOIN deals d ON p.deal_obj_id0 = d.poid_id0
  WHERE g.poid_db >= 1 AND p.status = 1
), gct AS (
  SELECT gdn.obj_id0, pkg.package_id, pkg.resource, pkg.credit_floor, pkg.credit_limit, pkg.credit_thresholds,
         pkg.credit_thresholds_fixed
  FROM gdn JOIN pkg ON pkg.package_name = gdn.deal_name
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
), matches AS (
  SELECT t.obj_id0, t.resource, t.credit_floor AS term_floor, p.rec_id AS profile_id
  FROM gct t JOIN ext p
    ON coalesce(t.credit_floor, -99.99) = coalesce(p.credit_floor, -99.99)
   AND t.credit_limit = coalesce(p.credit_limit, 10)
   AND t.credit_thresholds = p.credit_thresholds
   AND '|' || coalesce(t.credit_thresholds_fixed, '') = p.credit_thresholds_fixed
), best AS (
  SELECT obj_id0, resource, profile_id FROM (
    SELECT *, row_number() OVER (PARTITION BY obj_id0, resource ORDER BY term_floor DESC NULLS FIRST, profile_id) AS rn
    FROM matches) WHERE rn = 1
), merged AS (
  SELECT h.obj_id0, h.rec_id, CASE WHEN b.obj_id0 IS NOT NULL THEN b.profile_id ELSE h.credit_profile END AS credit_profile
  FROM balance_headers h LEFT JOIN best b ON h.obj_id0 = b.obj_id0 AND h.rec_id = b.resource
), dflt AS (
  SELECT obj_id0, rec_id,
         CASE WHEN credit_profile = 0 AND rec_id NOT IN (840, 764) AND CAST(rec_id AS VARCHAR) LIKE '1%' THEN 2
              ELSE credit_profile END AS credit_profile
  FROM merged
)
SELECT obj_id0, rec_id, CASE WHEN rec_id = 764 AND credit_profile IS NOT NULL THEN 4 ELSE credit_profile END AS credit_profile
FROM dflt
