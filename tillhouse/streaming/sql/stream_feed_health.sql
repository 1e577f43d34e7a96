SELECT date_trunc('hour', published_at) AS hour_start,
       sum(copies)::BIGINT AS deliveries,
       count(*) AS messages,
       count(*) FILTER (NOT accepted) AS rejected_messages,
       count(*) FILTER (accepted AND created_at IS NULL) AS undated_messages,
       count(*) FILTER (published_at > created_at + INTERVAL 1 HOUR) AS late_messages,
       count(*) FILTER (on_time) AS on_time_messages,
       on_time_messages < 0.95 * messages AS alert
FROM stream_feed_landing
JOIN (SELECT message_id, count(*) AS copies FROM payment_messages GROUP BY ALL) USING (message_id)
GROUP BY hour_start
