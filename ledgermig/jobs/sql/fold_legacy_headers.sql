-- Lone 765 headers renamed to 764; other 765 headers deleted.
WITH lone AS (
  SELECT obj_id0 FROM balance_headers WHERE rec_id = 765 AND obj_id0 IS NOT NULL
  EXCEPT SELECT obj_id0 FROM balance_headers WHERE rec_id = 764
), renamed AS (
  SELECT h.obj_id0, CASE WHEN h.rec_id = 765 AND l.obj_id0 IS NOT NULL THEN 764 ELSE h.rec_id END AS rec_id,
         h.credit_profile
  FROM balance_headers h LEFT JOIN lone l ON h.obj_id0 = l.obj_id0
)
SELECT * FROM renamed WHERE rec_id IS NULL OR rec_id <> 765
