-- Packages whose name equals no deal name, with near matches.
SELECT p.rec_id AS package_id, p.package_name,
       (SELECT count(*) FROM deals d
        WHERE upper(regexp_replace(d.name, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(p.package_name, '^\s+|\s+$', '', 'g'))) AS near_deals
FROM packages p WHERE NOT EXISTS (SELECT 1 FROM deals d WHERE d.name = p.package_name)
