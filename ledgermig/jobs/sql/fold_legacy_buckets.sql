-- Legacy currency 765 buckets move to 764 with subtype 1 and ids from 1000.
SELECT obj_id0, CASE WHEN rec_id2 = 765 THEN rec_id + 999 ELSE rec_id END AS rec_id,
       CASE WHEN rec_id2 = 765 THEN 764 ELSE rec_id2 END AS rec_id2, current_bal, valid_from, valid_to,
       CASE WHEN rec_id2 = 765 THEN 1 WHEN rec_id2 IS NOT NULL THEN 0 ELSE subtype END AS subtype
FROM balance_buckets
