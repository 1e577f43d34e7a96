SELECT *, sum(net_gmv_usd) OVER (PARTITION BY merchant_id ORDER BY booked_on) AS balance_usd
FROM (
    SELECT merchant_id, ifnull(paid_at, created_at)::DATE AS booked_on,
           count(*) AS entries,
           count(*) - count(amount_usd) AS unrated_entries,
           ifnull(sum(earned), 0) AS gmv_usd,
           ifnull(sum(returned), 0) AS refund_amount_usd,
           gmv_usd - refund_amount_usd AS net_gmv_usd
    FROM priced_payments SEMI JOIN silver_merchants USING (merchant_id)
    WHERE status IN ('success', 'refunded') AND booked_on IS NOT NULL
    GROUP BY merchant_id, booked_on
)
