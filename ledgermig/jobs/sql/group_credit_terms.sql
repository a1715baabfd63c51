-- Credit terms each live group is entitled to.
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
)
SELECT * FROM gct
