-- Bucket pairs without a header and header pairs without a bucket.
WITH b AS (SELECT obj_id0, rec_id2 AS resource, count(*) AS rows FROM balance_buckets GROUP BY ALL),
     h AS (SELECT obj_id0, rec_id AS resource, count(*) AS rows FROM balance_headers GROUP BY ALL)
SELECT 'bucket' AS side, b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.obj_id0 = b.obj_id0 AND h.resource = b.resource)
UNION ALL
SELECT 'header' AS side, h.* FROM h WHERE NOT EXISTS (SELECT 1 FROM b WHERE h.obj_id0 = b.obj_id0 AND h.resource = b.resource)
