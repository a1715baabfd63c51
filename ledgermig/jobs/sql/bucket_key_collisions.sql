-- Incoming bucket keys repeated among themselves or present in the target.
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
), kg_acc AS (
  SELECT CAST(trim(a.access_code) AS BIGINT) AS legacy_key, g.poid_id0 AS obj_id0, g.account_obj_id0
  FROM access_keys a JOIN balance_groups g ON a.bal_grp_obj_id0 = g.poid_id0
  WHERE a.kind = 'account' AND regexp_full_match(trim(a.access_code), '[0-9]+')
    AND TRY_CAST(trim(a.access_code) AS BIGINT) IS NOT NULL
), brows AS (
  SELECT pb.batch, pb.shard, pb.accountkey, pb.acctbalanceid, kg.obj_id0, m.brm_id AS rec_id2, pb.valid_from, pb.valid_to,
         CAST(CASE WHEN m.rounding = -8 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), -8) AS DECIMAL(38,12)) WHEN m.rounding = -7 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), -7) AS DECIMAL(38,12)) WHEN m.rounding = -6 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), -6) AS DECIMAL(38,12)) WHEN m.rounding = -5 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), -5) AS DECIMAL(38,12)) WHEN m.rounding = -4 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), -4) AS DECIMAL(38,12)) WHEN m.rounding = -3 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), -3) AS DECIMAL(38,12)) WHEN m.rounding = -2 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), -2) AS DECIMAL(38,12)) WHEN m.rounding = -1 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), -1) AS DECIMAL(38,12)) WHEN m.rounding = 0 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 0) AS DECIMAL(38,12)) WHEN m.rounding = 1 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 1) AS DECIMAL(38,12)) WHEN m.rounding = 2 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 2) AS DECIMAL(38,12)) WHEN m.rounding = 3 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 3) AS DECIMAL(38,12)) WHEN m.rounding = 4 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 4) AS DECIMAL(38,12)) WHEN m.rounding = 5 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 5) AS DECIMAL(38,12)) WHEN m.rounding = 6 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 6) AS DECIMAL(38,12)) WHEN m.rounding = 7 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 7) AS DECIMAL(38,12)) WHEN m.rounding = 8 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 8) AS DECIMAL(38,12)) WHEN m.rounding = 9 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 9) AS DECIMAL(38,12)) WHEN m.rounding = 10 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 10) AS DECIMAL(38,12)) WHEN m.rounding = 11 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 11) AS DECIMAL(38,12)) WHEN m.rounding = 12 THEN CAST(round((CASE WHEN pb.interflagset = 0 THEN -a0 WHEN pb.interflagset = 1 THEN -a1 END), 12) AS DECIMAL(38,12)) END AS DECIMAL(28,8)) AS current_bal
  FROM (SELECT *, CASE WHEN acctbalancetype IN (2000, 2200, 2500, 2501, 2502, 2503, 2505, 2509, 2510, 2511, 2512, 2513, 2520) THEN amount0 * CAST(0.0001 AS DECIMAL(5,4)) ELSE CAST(amount0 AS DECIMAL(38,12)) END AS a0,
                  CASE WHEN acctbalancetype IN (2000, 2200, 2500, 2501, 2502, 2503, 2505, 2509, 2510, 2511, 2512, 2513, 2520) THEN amount1 * CAST(0.0001 AS DECIMAL(5,4)) ELSE CAST(amount1 AS DECIMAL(38,12)) END AS a1
        FROM pb WHERE reason IS NULL) pb
  JOIN kg_acc kg ON pb.accountkey = kg.legacy_key
  JOIN code_map m ON m.feed = 'balance' AND m.legacy_id = pb.acctbalancetype
  JOIN resource_catalog r ON r.rec_id = m.brm_id
), tb AS (
  SELECT shard, obj_id0,
       row_number() OVER (PARTITION BY shard, accountkey, rec_id2
                          ORDER BY acctbalanceid NULLS LAST, valid_from NULLS LAST, valid_to NULLS LAST,
                                   current_bal NULLS LAST, obj_id0 NULLS LAST) AS rec_id,
       rec_id2, current_bal, valid_from, valid_to
  FROM brows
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
), ta AS (
  SELECT shard, obj_id0,
       row_number() OVER (PARTITION BY shard, subskey, rec_id2
                          ORDER BY valid_from NULLS LAST, valid_to NULLS LAST, current_bal NULLS LAST,
                                   obj_id0 NULLS LAST) AS rec_id,
       rec_id2, current_bal, valid_from, valid_to
  FROM arows
), inc AS (
  SELECT 'balance' AS feed, obj_id0, CASE WHEN rec_id2 = 765 THEN 764 ELSE rec_id2 END AS rec_id2,
         CASE WHEN rec_id2 = 765 THEN rec_id + 999 ELSE rec_id END AS rec_id FROM tb
  UNION ALL SELECT 'accumulator', obj_id0, rec_id2, rec_id FROM ta
), c AS (SELECT feed, obj_id0, rec_id2, rec_id, count(*) AS incoming FROM inc GROUP BY ALL),
e AS (SELECT obj_id0, rec_id2, rec_id, count(*) AS existing FROM balance_buckets GROUP BY ALL)
SELECT c.feed, c.obj_id0, c.rec_id2, c.rec_id, c.incoming, coalesce(e.existing, 0) AS existing
FROM c LEFT JOIN e USING (obj_id0, rec_id2, rec_id) WHERE c.incoming > 1 OR e.existing > 0
