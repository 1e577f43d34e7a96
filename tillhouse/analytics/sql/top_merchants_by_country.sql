SELECT country_code,
       (rank() OVER (PARTITION BY country_code ORDER BY net_gmv_usd DESC, merchant_id))::INTEGER
           AS rank_no,
       * EXCLUDE country_code
FROM (
    SELECT p.country_code, merchant_id, merchant_name, category,
           count(*) AS payments,
           ifnull(sum(earned), 0) - ifnull(sum(returned), 0) AS net_gmv_usd
    FROM priced_payments AS p JOIN dim_merchant USING (merchant_id)
    GROUP BY ALL
)
QUALIFY rank_no <= 10
