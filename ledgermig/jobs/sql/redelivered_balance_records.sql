-- Balance record ids staged more than once.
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
), pb_lines AS (
  SELECT l.path, l.line_no, l.line, c.batch, c.shard, c.feed
  FROM feed_lines l JOIN chosen c USING (path)
  WHERE c.feed = 'balance' AND l.line_no <> 1 AND l.line <> ''
), pb_d1 AS (
  SELECT *, CASE WHEN ends_with(line, '010000000000000') THEN left(line, length(line) - 15) || '1|0' ELSE line END AS d1
  FROM pb_lines
), pb_d AS (
  SELECT *, CASE WHEN ends_with(d1, '000000000000000') THEN left(d1, length(d1) - 15) || '0|0' ELSE d1 END AS d
  FROM pb_d1
), pb_raw AS (
  SELECT path, line_no, batch, shard, feed, line, len(fs) AS n_fields,
         NULLIF(fs[1], '') AS t_acctbalanceid,
         NULLIF(fs[2], '') AS t_applytime,
         NULLIF(fs[3], '') AS t_expiretime,
         NULLIF(fs[4], '') AS t_accountkey,
         NULLIF(fs[5], '') AS t_amount0,
         NULLIF(fs[6], '') AS t_amount1,
         NULLIF(fs[7], '') AS t_acctbalancetype,
         NULLIF(fs[8], '') AS t_homecbp,
         NULLIF(fs[9], '') AS t_interflagset,
         NULLIF(fs[10], '') AS t_brm_res_id
  FROM (SELECT *, string_split(d, '|') AS fs FROM pb_d)
), pb AS (
  SELECT path, line_no, batch, shard, feed, line,
         CASE WHEN regexp_full_match(t_acctbalanceid, '-?[0-9]+') THEN TRY_CAST(t_acctbalanceid AS BIGINT) END AS acctbalanceid, t_applytime AS applytime, t_expiretime AS expiretime, CASE WHEN regexp_full_match(t_accountkey, '-?[0-9]+') THEN TRY_CAST(t_accountkey AS BIGINT) END AS accountkey, CASE WHEN regexp_full_match(t_amount0, '-?[0-9]+(\.[0-9]+)?') AND length(ltrim(regexp_extract(t_amount0, '^-?([0-9]+)', 1), '0')) <= 20 AND length(rtrim(regexp_extract(t_amount0, '\.([0-9]+)$', 1), '0')) <= 8 THEN TRY_CAST(t_amount0 AS DECIMAL(28,8)) END AS amount0, CASE WHEN regexp_full_match(t_amount1, '-?[0-9]+(\.[0-9]+)?') AND length(ltrim(regexp_extract(t_amount1, '^-?([0-9]+)', 1), '0')) <= 20 AND length(rtrim(regexp_extract(t_amount1, '\.([0-9]+)$', 1), '0')) <= 8 THEN TRY_CAST(t_amount1 AS DECIMAL(28,8)) END AS amount1, CASE WHEN regexp_full_match(t_acctbalancetype, '-?[0-9]+') THEN TRY_CAST(t_acctbalancetype AS BIGINT) END AS acctbalancetype, CASE WHEN regexp_full_match(t_homecbp, '-?[0-9]+') THEN TRY_CAST(t_homecbp AS BIGINT) END AS homecbp, CASE WHEN regexp_full_match(t_interflagset, '-?[0-9]+') THEN TRY_CAST(t_interflagset AS BIGINT) END AS interflagset, CASE WHEN regexp_full_match(t_brm_res_id, '-?[0-9]+') THEN TRY_CAST(t_brm_res_id AS BIGINT) END AS brm_res_id,
         CASE WHEN regexp_full_match(t_applytime, '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?') THEN CAST(epoch(try_strptime(regexp_extract(t_applytime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 1) || ' ' || regexp_extract(t_applytime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 2), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS valid_from,
         CASE WHEN regexp_full_match(t_expiretime, '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?') THEN CAST(epoch(try_strptime(regexp_extract(t_expiretime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 1) || ' ' || regexp_extract(t_expiretime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 2), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS valid_to,
         CASE WHEN n_fields > 10 THEN 'too_many_fields'
              WHEN (t_acctbalanceid IS NOT NULL AND CASE WHEN regexp_full_match(t_acctbalanceid, '-?[0-9]+') THEN TRY_CAST(t_acctbalanceid AS BIGINT) END IS NULL) OR (t_accountkey IS NOT NULL AND CASE WHEN regexp_full_match(t_accountkey, '-?[0-9]+') THEN TRY_CAST(t_accountkey AS BIGINT) END IS NULL) OR (t_amount0 IS NOT NULL AND CASE WHEN regexp_full_match(t_amount0, '-?[0-9]+(\.[0-9]+)?') AND length(ltrim(regexp_extract(t_amount0, '^-?([0-9]+)', 1), '0')) <= 20 AND length(rtrim(regexp_extract(t_amount0, '\.([0-9]+)$', 1), '0')) <= 8 THEN TRY_CAST(t_amount0 AS DECIMAL(28,8)) END IS NULL) OR (t_amount1 IS NOT NULL AND CASE WHEN regexp_full_match(t_amount1, '-?[0-9]+(\.[0-9]+)?') AND length(ltrim(regexp_extract(t_amount1, '^-?([0-9]+)', 1), '0')) <= 20 AND length(rtrim(regexp_extract(t_amount1, '\.([0-9]+)$', 1), '0')) <= 8 THEN TRY_CAST(t_amount1 AS DECIMAL(28,8)) END IS NULL) OR (t_acctbalancetype IS NOT NULL AND CASE WHEN regexp_full_match(t_acctbalancetype, '-?[0-9]+') THEN TRY_CAST(t_acctbalancetype AS BIGINT) END IS NULL) OR (t_homecbp IS NOT NULL AND CASE WHEN regexp_full_match(t_homecbp, '-?[0-9]+') THEN TRY_CAST(t_homecbp AS BIGINT) END IS NULL) OR (t_interflagset IS NOT NULL AND CASE WHEN regexp_full_match(t_interflagset, '-?[0-9]+') THEN TRY_CAST(t_interflagset AS BIGINT) END IS NULL) OR (t_brm_res_id IS NOT NULL AND CASE WHEN regexp_full_match(t_brm_res_id, '-?[0-9]+') THEN TRY_CAST(t_brm_res_id AS BIGINT) END IS NULL) THEN 'bad_number'
              WHEN length(t_applytime) > 20 OR length(t_expiretime) > 20 THEN 'too_long'
              WHEN (t_applytime IS NOT NULL AND CASE WHEN regexp_full_match(t_applytime, '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?') THEN CAST(epoch(try_strptime(regexp_extract(t_applytime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 1) || ' ' || regexp_extract(t_applytime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 2), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END IS NULL) OR (t_expiretime IS NOT NULL AND CASE WHEN regexp_full_match(t_expiretime, '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?') THEN CAST(epoch(try_strptime(regexp_extract(t_expiretime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 1) || ' ' || regexp_extract(t_expiretime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 2), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END IS NULL) THEN 'bad_time'
         END AS reason
  FROM pb_raw
)
SELECT acctbalanceid, count(*) AS copies,
       count(DISTINCT (acctbalanceid, applytime, expiretime, accountkey, amount0, amount1, acctbalancetype, homecbp,
                       interflagset, brm_res_id)) AS versions,
       count(DISTINCT batch) AS batches, min(batch) AS first_batch
FROM pb WHERE (reason IS NULL OR reason = 'bad_time') AND acctbalanceid IS NOT NULL
GROUP BY acctbalanceid HAVING count(*) > 1
