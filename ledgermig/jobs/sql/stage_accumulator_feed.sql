-- Typed accumulator staging rows of the chosen files.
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
), pa_lines AS (
  SELECT l.path, l.line_no, l.line, c.batch, c.shard, c.feed
  FROM feed_lines l JOIN chosen c USING (path)
  WHERE c.feed = 'accumulator' AND l.line_no <> 1 AND l.line <> ''
), pa_d AS (
  SELECT *, replace(replace(line, '|010000000000000|', '|1|'), '|000000000000000|', '|0|') AS d
  FROM pa_lines
), pa_raw AS (
  SELECT path, line_no, batch, shard, feed, line, len(fs) AS n_fields,
         NULLIF(fs[1], '') AS t_subskey,
         NULLIF(fs[2], '') AS t_cumulateid,
         NULLIF(fs[3], '') AS t_applytime,
         NULLIF(fs[4], '') AS t_expiretime,
         NULLIF(fs[5], '') AS t_amount,
         NULLIF(fs[6], '') AS t_preamount,
         NULLIF(fs[7], '') AS t_interflagset,
         NULLIF(fs[8], '') AS t_homecpb,
         NULLIF(fs[9], '') AS t_brm_res_id
  FROM (SELECT *, string_split(d, '|') AS fs FROM pa_d)
), pa AS (
  SELECT path, line_no, batch, shard, feed, line,
         CASE WHEN regexp_full_match(t_subskey, '-?[0-9]+') THEN TRY_CAST(t_subskey AS BIGINT) END AS subskey, CASE WHEN regexp_full_match(t_cumulateid, '-?[0-9]+') THEN TRY_CAST(t_cumulateid AS BIGINT) END AS cumulateid, t_applytime AS applytime, t_expiretime AS expiretime, CASE WHEN regexp_full_match(t_amount, '-?[0-9]+(\.[0-9]+)?') AND length(ltrim(regexp_extract(t_amount, '^-?([0-9]+)', 1), '0')) <= 20 AND length(rtrim(regexp_extract(t_amount, '\.([0-9]+)$', 1), '0')) <= 8 THEN TRY_CAST(t_amount AS DECIMAL(28,8)) END AS amount, CASE WHEN regexp_full_match(t_preamount, '-?[0-9]+(\.[0-9]+)?') AND length(ltrim(regexp_extract(t_preamount, '^-?([0-9]+)', 1), '0')) <= 20 AND length(rtrim(regexp_extract(t_preamount, '\.([0-9]+)$', 1), '0')) <= 8 THEN TRY_CAST(t_preamount AS DECIMAL(28,8)) END AS preamount, CASE WHEN regexp_full_match(t_interflagset, '-?[0-9]+') THEN TRY_CAST(t_interflagset AS BIGINT) END AS interflagset, CASE WHEN regexp_full_match(t_homecpb, '-?[0-9]+') THEN TRY_CAST(t_homecpb AS BIGINT) END AS homecpb, CASE WHEN regexp_full_match(t_brm_res_id, '-?[0-9]+') THEN TRY_CAST(t_brm_res_id AS BIGINT) END AS brm_res_id,
         CASE WHEN regexp_full_match(t_applytime, '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?') THEN CAST(epoch(try_strptime(regexp_extract(t_applytime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 1) || ' ' || regexp_extract(t_applytime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 2), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS valid_from,
         CASE WHEN regexp_full_match(t_expiretime, '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?') THEN CAST(epoch(try_strptime(regexp_extract(t_expiretime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 1) || ' ' || regexp_extract(t_expiretime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 2), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS valid_to,
         CASE WHEN n_fields > 9 THEN 'too_many_fields'
              WHEN (t_subskey IS NOT NULL AND CASE WHEN regexp_full_match(t_subskey, '-?[0-9]+') THEN TRY_CAST(t_subskey AS BIGINT) END IS NULL) OR (t_cumulateid IS NOT NULL AND CASE WHEN regexp_full_match(t_cumulateid, '-?[0-9]+') THEN TRY_CAST(t_cumulateid AS BIGINT) END IS NULL) OR (t_amount IS NOT NULL AND CASE WHEN regexp_full_match(t_amount, '-?[0-9]+(\.[0-9]+)?') AND length(ltrim(regexp_extract(t_amount, '^-?([0-9]+)', 1), '0')) <= 20 AND length(rtrim(regexp_extract(t_amount, '\.([0-9]+)$', 1), '0')) <= 8 THEN TRY_CAST(t_amount AS DECIMAL(28,8)) END IS NULL) OR (t_preamount IS NOT NULL AND CASE WHEN regexp_full_match(t_preamount, '-?[0-9]+(\.[0-9]+)?') AND length(ltrim(regexp_extract(t_preamount, '^-?([0-9]+)', 1), '0')) <= 20 AND length(rtrim(regexp_extract(t_preamount, '\.([0-9]+)$', 1), '0')) <= 8 THEN TRY_CAST(t_preamount AS DECIMAL(28,8)) END IS NULL) OR (t_interflagset IS NOT NULL AND CASE WHEN regexp_full_match(t_interflagset, '-?[0-9]+') THEN TRY_CAST(t_interflagset AS BIGINT) END IS NULL) OR (t_homecpb IS NOT NULL AND CASE WHEN regexp_full_match(t_homecpb, '-?[0-9]+') THEN TRY_CAST(t_homecpb AS BIGINT) END IS NULL) OR (t_brm_res_id IS NOT NULL AND CASE WHEN regexp_full_match(t_brm_res_id, '-?[0-9]+') THEN TRY_CAST(t_brm_res_id AS BIGINT) END IS NULL) THEN 'bad_number'
              WHEN length(t_applytime) > 20 OR length(t_expiretime) > 20 THEN 'too_long'
              WHEN (t_applytime IS NOT NULL AND CASE WHEN regexp_full_match(t_applytime, '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?') THEN CAST(epoch(try_strptime(regexp_extract(t_applytime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 1) || ' ' || regexp_extract(t_applytime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 2), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END IS NULL) OR (t_expiretime IS NOT NULL AND CASE WHEN regexp_full_match(t_expiretime, '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?') THEN CAST(epoch(try_strptime(regexp_extract(t_expiretime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 1) || ' ' || regexp_extract(t_expiretime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 2), '%Y-%m-%d %H:%M:%S')) AS BIGINT) END IS NULL) THEN 'bad_time'
         END AS reason
  FROM pa_raw
)
SELECT shard, subskey, cumulateid, applytime, expiretime, amount, preamount, interflagset, homecpb, brm_res_id
FROM pa WHERE reason IS NULL OR reason = 'bad_time'
