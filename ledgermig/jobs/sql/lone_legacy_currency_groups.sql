-- Groups with a 765 header and no 764 header.
SELECT obj_id0 FROM balance_headers WHERE rec_id = 765 AND obj_id0 IS NOT NULL
EXCEPT
SELECT obj_id0 FROM balance_headers WHERE rec_id = 764
