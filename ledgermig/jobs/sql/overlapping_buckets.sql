-- Overlapping pairs of bucket rows per group and resource.
WITH b AS (SELECT *, row_number() OVER () AS rid FROM balance_buckets),
p AS (
  SELECT a.obj_id0, a.rec_id2, a.rec_id AS ra, a.valid_from AS fa, a.valid_to AS ta, c.rec_id AS rb, c.valid_from AS fb,
         c.valid_to AS tb
  FROM b a JOIN b c ON a.obj_id0 = c.obj_id0 AND a.rec_id2 = c.rec_id2 AND a.rid < c.rid
  WHERE (coalesce(c.valid_to, 0) = 0 OR a.valid_from < c.valid_to) AND (coalesce(a.valid_to, 0) = 0 OR c.valid_from < a.valid_to)
), o AS (
  SELECT *, (ra > rb OR (ra = rb AND (fa > fb OR (fa = fb AND coalesce(ta, -1) > coalesce(tb, -1))))) AS sw FROM p
)
SELECT obj_id0, rec_id2, CASE WHEN sw THEN rb ELSE ra END AS rec_id_a, CASE WHEN sw THEN ra ELSE rb END AS rec_id_b,
       CASE WHEN sw THEN fb ELSE fa END AS from_a, CASE WHEN sw THEN tb ELSE ta END AS to_a,
       CASE WHEN sw THEN fa ELSE fb END AS from_b, CASE WHEN sw THEN ta ELSE tb END AS to_b
FROM o
