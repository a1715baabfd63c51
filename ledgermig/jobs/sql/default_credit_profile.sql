-- Unassigned headers of 1-prefixed resources (not 840 or 764) get profile 2.
SELECT obj_id0, rec_id,
       CASE WHEN credit_profile = 0 AND rec_id NOT IN (840, 764) AND CAST(rec_id AS VARCHAR) LIKE '1%' THEN 2
            ELSE credit_profile END AS credit_profile
FROM balance_headers
