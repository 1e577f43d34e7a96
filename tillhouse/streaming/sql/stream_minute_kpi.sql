SELECT date_trunc('minute', created_at) AS minute_start,
       count(*) AS total_payments,
       count(*) FILTER (status = 'success') AS success_payments,
       count(*) FILTER (status = 'failed') AS failed_payments,
       count(*) FILTER (status = 'refunded') AS refund_payments,
       round((success_payments / total_payments)::DECIMAL(38, 12), 4)::DOUBLE AS success_rate,
       ifnull(sum(amount_usd) FILTER (status = 'success'), 0) AS gmv_usd,
       gmv_usd - ifnull(sum(amount_usd) FILTER (status = 'refunded'), 0) AS net_gmv_usd
FROM live_events
GROUP BY minute_start
