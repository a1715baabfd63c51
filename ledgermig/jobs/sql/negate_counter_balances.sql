-- Positive balances of counter resources (ids above 20000000) become negative.
SELECT obj_id0, rec_id, rec_id2,
       CASE WHEN rec_id2 > 20000000 AND current_bal > 0 THEN -current_bal ELSE current_bal END AS current_bal,
       valid_from, valid_to, subtype
FROM balance_buckets
