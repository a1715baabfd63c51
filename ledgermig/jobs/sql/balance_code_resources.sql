-- Balance code mappings with scaling and catalog multiplicity.
SELECT m.legacy_id, m.brm_id, m.rounding, m.legacy_id IN (2000, 2200, 2500, 2501, 2502, 2503, 2505, 2509, 2510, 2511, 2512, 2513, 2520) AS scaled,
       (SELECT count(*) FROM resource_catalog r WHERE r.rec_id = m.brm_id) AS catalog_rows
FROM code_map m WHERE m.feed = 'balance'
