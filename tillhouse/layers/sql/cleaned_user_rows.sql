SELECT * REPLACE (
           if(trim(country_code, ' ') <> '', upper(trim(country_code, ' ')), 'ZZ') AS country_code,
           if(regexp_full_match(vip_level, ' *[+-]?\d+ *'),
              ifnull(try_cast(vip_level AS INTEGER), 0), 0) AS vip_level,
           CASE WHEN regexp_full_match(registered_at, ' *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d *')
                THEN try_cast(trim(registered_at) AS TIMESTAMP) END AS registered_at,
           regexp_full_match(ifnull(is_active, ''), '(?i) *(1|t|true|y|yes) *') AS is_active)
FROM (SELECT * FROM raw_users UNION ALL BY NAME SELECT DISTINCT * FROM raw_user_changes)
