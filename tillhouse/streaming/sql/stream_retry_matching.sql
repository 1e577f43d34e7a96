SELECT f.message_id AS failed_message_id, s.message_id AS success_message_id, f.order_id,
       f.created_at AS failed_at, s.created_at AS success_at
FROM live_events AS f
LEFT JOIN (SELECT * FROM live_events WHERE status = 'success') AS s
    ON s.order_id = f.order_id
    AND s.created_at BETWEEN f.created_at AND f.created_at + INTERVAL 30 MINUTE
WHERE f.status = 'failed' AND f.order_id <> ''
