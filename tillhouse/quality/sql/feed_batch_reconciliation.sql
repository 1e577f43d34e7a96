WITH feed AS (
    SELECT DISTINCT ON (payment_id) *, count(*) OVER (PARTITION BY payment_id) AS messages
    FROM stream_feed_landing
    WHERE accepted
    ORDER BY published_at, message_id
)
SELECT payment_id,
       CASE WHEN b.status IS NULL THEN 'missing_in_batch'
            WHEN f.status IS NULL THEN if(b.created_at >= '2024-04-01', 'missing_in_feed', NULL)
            WHEN b.status <> f.status OR b.amount <> f.amount
                 OR b.currency IS DISTINCT FROM f.currency THEN 'values_differ'
            WHEN messages > 1 THEN 'repeated_in_feed' END AS break_type,
       ifnull(messages, 0) AS feed_messages,
       b.status AS batch_status, f.status AS feed_status,
       b.amount AS batch_amount, f.amount AS feed_amount
FROM silver_payments AS b FULL JOIN feed AS f USING (payment_id)
WHERE break_type IS NOT NULL
