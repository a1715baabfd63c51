-- Data lines delivered more than once across chosen files.
WITH files AS (
  SELECT path, string_split(path, '/') AS p FROM (SELECT DISTINCT path FROM feed_lines)
), f AS (
  SELECT path, p[2] AS batch,
         CASE WHEN regexp_full_match(p[3], '[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS shard,
         p[len(p)] AS file_name,
         CASE WHEN ends_with(p[len(p)], '-TC_ACCOUNT_BALANCE.unl') THEN 'balance'
              WHEN ends_with(p[len(p)], '-CBE_SUBSCRIBER_CUM.unl') THEN 'accumulator' END AS feed,
         (len(p) = 5 AND p[4] = 'valid') AS valid,
         (len(p) = 4 OR (len(p) = 5 AND p[4] = 'valid')) AS well_formed
  FROM files
), g AS (
  SELECT * FROM f WHERE feed IS NOT NULL AND shard IS NOT NULL AND well_formed
), chosen AS (
  SELECT g.path, g.batch, g.shard, g.feed, g.valid FROM g
  JOIN (SELECT batch, shard, file_name, bool_or(valid) AS has_valid FROM g GROUP BY ALL) h
    USING (batch, shard, file_name)
  WHERE g.valid = h.has_valid
)
SELECT c.feed, l.line, count(*) AS copies, count(DISTINCT l.path) AS files
FROM feed_lines l JOIN chosen c USING (path) WHERE l.line_no <> 1 AND l.line <> ''
GROUP BY ALL HAVING count(*) > 1
