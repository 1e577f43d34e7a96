WITH objects AS (
    SELECT DISTINCT message_id, published_at,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN (payload ->> '$.payment_id') <> '' THEN payload END
           END AS body
    FROM payment_messages
), fields AS (
    SELECT *,
           body ->> ['payment_id', 'order_id', 'user_id', 'merchant_id'] AS ids,
           [trim(v, ' ') FOR v IN (body ->> ['country_code', 'currency', 'amount'])] AS codes,
           [lower(trim(v, ' ')) FOR v IN (body ->> ['status', 'payment_method'])] AS words,
           [if(length(trim(v)) = 19, try_cast(trim(v) AS TIMESTAMP), NULL)
            FOR v IN (body ->> ['created_at', 'paid_at'])] AS times
    FROM objects
)
SELECT message_id, published_at,
       body IS NOT NULL AS accepted,
       ifnull(published_at <= times[1] + INTERVAL 1 HOUR, false) AS on_time,
       ids[1] AS payment_id, ids[2] AS order_id, ids[3] AS user_id, ids[4] AS merchant_id,
       if(codes[1] <> '', upper(codes[1]), if(accepted, 'ZZ', NULL)) AS country_code,
       upper(codes[2]) AS currency,
       if(accepted, ifnull(try_cast(codes[3] AS DECIMAL(18, 2)), 0), NULL) AS amount,
       CASE WHEN words[1] IN ('pending', 'success') THEN words[1]
            WHEN words[1] IN ('refunded', 'refund', 'chargeback') THEN 'refunded'
            WHEN accepted THEN 'failed' END AS status,
       if(accepted, ifnull(words[2], 'unknown'), NULL) AS payment_method,
       times[1] AS created_at,
       if(times[2] < times[1], times[1], times[2]) AS paid_at
FROM fields
