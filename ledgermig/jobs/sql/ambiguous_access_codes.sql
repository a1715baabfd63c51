-- Numeric keys spelled by more than one access key row.
SELECT kind, CAST(trim(access_code) AS BIGINT) AS key_value, count(*) AS rows, count(DISTINCT access_code) AS spellings,
       count(DISTINCT bal_grp_obj_id0) AS groups
FROM access_keys WHERE regexp_full_match(trim(access_code), '[0-9]+') AND TRY_CAST(trim(access_code) AS BIGINT) IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
