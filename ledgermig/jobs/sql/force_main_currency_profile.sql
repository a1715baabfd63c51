-- Main currency 764 headers get profile 4; NULL stays NULL.
SELECT obj_id0, rec_id, CASE WHEN rec_id = 764 AND credit_profile IS NOT NULL THEN 4 ELSE credit_profile END AS credit_profile
FROM balance_headers
