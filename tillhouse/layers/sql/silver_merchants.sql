SELECT * REPLACE (
           if(trim(category, ' ') <> '', lower(trim(category, ' ')), 'unknown') AS category,
           if(trim(country_code, ' ') <> '', upper(trim(country_code, ' ')), 'ZZ') AS country_code,
           CASE WHEN regexp_full_match(created_at, ' *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d *')
                THEN try_cast(trim(created_at) AS TIMESTAMP) END AS created_at,
           regexp_full_match(ifnull(is_active, ''), '(?i) *(1|t|true|y|yes) *') AS is_active)
FROM raw_merchants
