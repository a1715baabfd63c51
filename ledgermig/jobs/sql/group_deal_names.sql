-- Distinct deal names of live groups' active purchases.
WITH gdn AS (
  SELECT DISTINCT g.poid_id0 AS obj_id0, d.name AS deal_name
  FROM balance_groups g JOIN purchases p ON g.account_obj_id0 = p.account_obj_id0
  JOIN deals d ON p.deal_obj_id0 = d.poid_id0
  WHERE g.poid_db >= 1 AND p.status = 1
)
SELECT * FROM gdn
