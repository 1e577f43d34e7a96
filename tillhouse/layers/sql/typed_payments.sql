SELECT *,
       CASE WHEN regexp_full_match(created_at, ' *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)? *')
            THEN try_cast(trim(created_at) AS TIMESTAMP) END AS created_time,
       CASE WHEN regexp_full_match(paid_at, ' *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)? *')
            THEN try_cast(trim(paid_at) AS TIMESTAMP) END AS paid_time,
       CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END AS amount_value,
       lower(trim(status, ' ')) AS status_word
FROM raw_payments
