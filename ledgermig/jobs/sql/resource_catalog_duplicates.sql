-- Resources listed more than once in the catalog.
SELECT r.rec_id, count(*) AS copies, count(DISTINCT r.name) AS names,
       (SELECT count(DISTINCT legacy_id) FROM code_map m WHERE m.feed = 'balance' AND m.brm_id = r.rec_id) AS balance_codes
FROM resource_catalog r GROUP BY r.rec_id HAVING count(*) >= 2
