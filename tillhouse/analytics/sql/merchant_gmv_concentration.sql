SELECT merchant_id,
       rank() OVER largest_first AS rank_no,
       gmv_usd,
       sum(gmv_usd) OVER largest_first AS cumulative_gmv_usd,
       sum(gmv_usd) OVER largest_first / nullif(sum(gmv_usd) OVER (), 0) AS cumulative_share
FROM (
    SELECT merchant_id, ifnull(sum(earned), 0) AS gmv_usd
    FROM dim_merchant LEFT JOIN priced_payments USING (merchant_id)
    GROUP BY ALL
)
WINDOW largest_first AS (ORDER BY gmv_usd DESC, merchant_id)
