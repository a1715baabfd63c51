-- Highest profile id, profile count and the next id.
SELECT coalesce(max(rec_id), 0) AS max_rec_id, count(*) AS profiles, coalesce(max(rec_id), 0) + 1 AS next_id
FROM credit_profiles
