-- Far-future expiry becomes open ended (0).
SELECT obj_id0, rec_id, rec_id2, current_bal, valid_from,
       CASE WHEN valid_to = 2114380800 THEN 0 ELSE valid_to END AS valid_to, subtype
FROM balance_buckets
