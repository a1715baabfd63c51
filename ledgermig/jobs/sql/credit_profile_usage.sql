-- Headers per credit profile after the accumulator load, and unused profiles.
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
), kg_svc AS (
  SELECT CAST(trim(a.access_code) AS BIGINT) AS legacy_key, g.poid_id0 AS obj_id0, g.account_obj_id0
  FROM access_keys a JOIN balance_groups g ON a.bal_grp_obj_id0 = g.poid_id0
  WHERE a.kind = 'service' AND regexp_full_match(trim(a.access_code), '[0-9]+')
    AND TRY_CAST(trim(a.access_code) AS BIGINT) IS NOT NULL
), arows AS (
  SELECT pa.shard, pa.subskey, kg.obj_id0, m.brm_id AS rec_id2, pa.valid_from, pa.valid_to,
         CAST(pa.amount AS DECIMAL(28,8)) AS current_bal
  FROM (SELECT * FROM pa WHERE reason IS NULL) pa
  JOIN kg_svc kg ON pa.subskey = kg.legacy_key
  JOIN code_map m ON m.feed = 'accumulator' AND m.legacy_id = pa.cumulateid AND (m.type IS NULL OR m.type = 'Master')
), ahin AS (SELECT DISTINCT shard, obj_id0, rec_id2 AS rec_id FROM arows), pkg AS (
  SELECT p.rec_id AS package_id, p.package_name, l.rec_id AS resource, l.credit_floor, l.credit_limit,
         l.credit_thresholds, l.credit_thresholds_fixed
  FROM packages p JOIN credit_limits l ON p.rec_id = l.rec_id2
), gdn AS (
  SELECT DISTINCT g.poid_id0 AS obj_id0, d.name AS deal_name
  FROM balance_groups g JOIN purchases p ON g.account_obj_id0 = p.account_obj_id0
  JOIN deals d ON p.deal_obj_id0 = d.poid_id0
  WHERE g.poid_db >= 1 AND p.status = 1
), gct AS (
  SELECT gdn.obj_id0, pkg.package_id, pkg.resource, pkg.credit_floor, pkg.credit_limit, pkg.credit_thresholds,
         pkg.credit_thresholds_fixed
  FROM gdn JOIN pkg ON pkg.package_name = gdn.deal_name
), missing AS (
  SELECT DISTINCT credit_floor, credit_limit, credit_thresholds, credit_thresholds_fixed FROM pkg t
  WHERE NOT EXISTS (SELECT 1 FROM credit_profiles c WHERE coalesce(c.credit_floor, 0) = coalesce(t.credit_floor, 0)
                    AND c.credit_limit = t.credit_limit AND c.credit_thresholds = t.credit_thresholds)
), ext AS (
  SELECT obj_id0, rec_id, credit_floor, credit_limit, credit_thresholds, credit_thresholds_fixed FROM credit_profiles
  UNION ALL
  SELECT 201 AS obj_id0,
         (SELECT coalesce(max(rec_id), 0) FROM credit_profiles)
           + row_number() OVER (ORDER BY credit_floor NULLS LAST, credit_limit NULLS LAST, credit_thresholds NULLS LAST,
                                credit_thresholds_fixed NULLS LAST) AS rec_id,
         credit_floor, credit_limit, credit_thresholds, credit_thresholds_fixed
  FROM missing
), matches AS (
  SELECT t.obj_id0, t.resource, t.credit_floor AS term_floor, p.rec_id AS profile_id
  FROM gct t JOIN ext p
    ON coalesce(t.credit_floor, -99.99) = coalesce(p.credit_floor, -99.99)
   AND t.credit_limit = coalesce(p.credit_limit, 10)
   AND t.credit_thresholds = p.credit_thresholds
   AND '|' || coalesce(t.credit_thresholds_fixed, '') = p.credit_thresholds_fixed
), best AS (
  SELECT obj_id0, resource, profile_id FROM (
    SELECT *, row_number() OVER (PARTITION BY obj_id0, resource ORDER BY term_floor DESC NULLS FIRST, profile_id) AS rn
    FROM matches) WHERE rn = 1
), ahr AS (
  SELECT *, row_number() OVER (PARTITION BY obj_id0, rec_id ORDER BY shard) AS rn FROM ahin
), atbl AS (
  SELECT obj_id0, rec_id, credit_profile FROM balance_headers
  UNION ALL
  SELECT obj_id0, rec_id, 0 FROM ahr WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM balance_headers h WHERE h.obj_id0 = ahr.obj_id0 AND h.rec_id = ahr.rec_id)
), amerged AS (
  SELECT h.obj_id0, h.rec_id, CASE WHEN b.obj_id0 IS NOT NULL THEN b.profile_id ELSE h.credit_profile END AS credit_profile
  FROM atbl h LEFT JOIN best b ON h.obj_id0 = b.obj_id0 AND h.rec_id = b.resource
), adflt AS (
  SELECT obj_id0, rec_id,
         CASE WHEN credit_profile = 0 AND rec_id NOT IN (840, 764) AND CAST(rec_id AS VARCHAR) LIKE '1%' THEN 2
              ELSE credit_profile END AS credit_profile
  FROM amerged
), afinal AS (
  SELECT obj_id0, rec_id, CASE WHEN rec_id = 764 AND credit_profile IS NOT NULL THEN 4 ELSE credit_profile END AS credit_profile
  FROM adflt
),
u AS (SELECT credit_profile, count(*) AS headers FROM afinal GROUP BY credit_profile),
ids AS (SELECT DISTINCT rec_id FROM ext)
SELECT coalesce(u.credit_profile, ids.rec_id) AS credit_profile, coalesce(u.headers, 0) AS headers, ids.rec_id IS NOT NULL AS known
FROM u FULL JOIN ids ON u.credit_profile = ids.rec_id
